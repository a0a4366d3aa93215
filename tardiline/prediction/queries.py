"""Queries that plan and predict a data folder's journey requests using the records in the same folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.model.encoding import CATEGORICAL_FEATURES, encoded, mean_codes
from tardiline.network.routes import build_stop_lists
from tardiline.network.schedule import Schedule
from tardiline.operators.concurrent import run_concurrently
from tardiline.operators.scratch import materialize, create_scratch_dir
from tardiline.prediction.journeys import (
    explode_hops,
    build_route_index,
    resolve_requests,
    group_hops_by_direction,
    plan_hops,
    read_requests,
)
from tardiline.prediction.lookups import RouteLookups
from tardiline.schemas import DAILY_ROUTES, DELAY_LOG, EDGE_KEY, EVENT_WEATHER, STOPS
from tardiline.segments.records import TripRecords, build_ground_truth
from tardiline.sources.landing import REQUESTS, read_landing
from tardiline.sources.tables import read_table
from tardiline.warehouse.cleaning import winter_delays


def resolve_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's direction and origin and destination positions, or its rejection reason."""
    schedule = Schedule.read(spark, folder)
    routes = build_route_index(build_stop_lists(schedule.stop_times, schedule.trips))
    resolved_requests = resolve_requests(read_requests(spark, folder), routes)
    return resolved_requests.select(
        "request_id", "error", "direction_id", "origin_pos", "dest_pos"
    )


def journey_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hops of every accepted journey, with their scheduled minutes, prior and prior weight."""
    hops = _build_requested_hops(spark, folder, _build_lookups(spark, folder))
    return hops.select(
        "request_id",
        "hop_no",
        *EDGE_KEY,
        "sched_hop_min",
        "prior_rate",
        "prior_n",
        "alpha",
    )


def inference_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model features for every requested hop."""
    return _build_requested_hops(spark, folder, _build_lookups(spark, folder)).select(
        "request_id",
        "hop_no",
        *EDGE_KEY,
        "hour",
        "is_rush",
        "dow",
        "is_weekend",
        *EVENT_WEATHER,
        "sched_hop_min",
        "distance_km",
        "headway_min",
        "lag1_inc_sec",
        "origin_dep_delay_sec",
        "edge_hist_rate_mean",
    )


def target_encoding_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode the categorical features of every requested hop by mean delay rate."""
    records = TripRecords.read(spark, folder)
    segments = records.stored_segments
    encoder, hops = run_concurrently(
        spark,
        lambda: mean_codes(segments),
        lambda: _build_requested_hops(
            spark, folder, RouteLookups.learn(records.schedule, segments)
        ),
    )
    return encoder.encode(hops).select(
        "request_id", "hop_no", *map(encoded, CATEGORICAL_FEATURES)
    )


def _build_lookups(spark: SparkSession, folder: str) -> RouteLookups:
    records = TripRecords.read(spark, folder)
    return RouteLookups.learn(records.schedule, records.segments())


def _build_requested_hops(
    spark: SparkSession, folder: str, lookups: RouteLookups
) -> DataFrame:
    routes = build_route_index(group_hops_by_direction(lookups.onward_hops()))
    return explode_hops(
        plan_hops(resolve_requests(read_requests(spark, folder), routes)), "request_id"
    )
