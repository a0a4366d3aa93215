"""Queries over the stop events and schedule in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.operators.concurrent import run_concurrently
from tardiline.operators.medians import exact_median
from tardiline.operators.scratch import materialize
from tardiline.operators.selection import first_n_rows, sample_exactly
from tardiline.schemas import EDGE_KEY, STOP_EVENTS, STOP_TIMES, STOPS, TRIPS
from tardiline.segments import features, priors
from tardiline.segments.observed import SEGMENT_KEY, join_schedule, with_calendar
from tardiline.segments.records import (
    TRAINING_COLUMNS,
    TripRecords,
    build_ground_truth,
    build_training_table,
)
from tardiline.sources.tables import read_table


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's timestamp, hour, day of week, and weekend and rush-hour flags."""
    events = with_calendar(read_table(spark, folder, STOP_EVENTS))
    return events.select("event_no", "event_ts", "hour", "dow", "is_weekend", "is_rush")


def events_with_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event with its route, direction, stop sequence and scheduled times."""
    tables = (
        read_table(spark, folder, table) for table in (STOP_EVENTS, TRIPS, STOP_TIMES)
    )
    return join_schedule(*tables).select(
        "event_no",
        "stop_sequence",
        "trip_id",
        "stop_id",
        "route_id",
        "direction_id",
        "arrival_time",
        "departure_time",
        "arrival_delay_sec",
        "departure_delay_sec",
    )


def ordered_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the first `n` joined events, ordered by trip and stop sequence."""
    order_by = ("trip_id", "stop_sequence", "event_no")
    events = events_with_schedule(spark, folder)
    return first_n_rows(
        events.select(
            *order_by, "stop_id", "route_id", "direction_id", "arrival_delay_sec"
        ),
        order_by,
        n,
    )


def observed_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's consecutive observed stop pairs, with their current and lagged incremental delays."""
    delay_cols = ("inc_delay_sec", "lag1_inc_sec", "origin_dep_delay_sec")
    return _load_segments(spark, folder).select(
        *SEGMENT_KEY,
        "origin_event_no",
        *EDGE_KEY,
        "origin_seq",
        "dest_seq",
        *delay_cols
    )


def sample_segments(
    spark: SparkSession, folder: str, n: int = 300, seed: int = 7
) -> DataFrame:
    """Return a reproducible random sample of exactly `n` segments."""
    return sample_exactly(
        _load_segments(spark, folder).select(*SEGMENT_KEY, *EDGE_KEY, "inc_delay_sec"),
        SEGMENT_KEY,
        n,
        seed,
    )


def segment_sched_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's scheduled duration in minutes, the source of that duration, and its delay rate."""
    segments = TripRecords.read(spark, folder).rated_segments()
    return segments.select(*SEGMENT_KEY, "sched_hop_min", "hop_source", features.TARGET)


def segment_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the great-circle distance between each segment's stops."""
    distances = features.with_distance(
        _load_segments(spark, folder), read_table(spark, folder, STOPS)
    )
    return distances.select(
        *SEGMENT_KEY, "origin_stop_id", "dest_stop_id", "distance_km"
    )


def headway_within_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's headway: the minutes since the same trip last departed from its origin stop."""
    records = TripRecords.read(spark, folder)
    headways = features.with_headway(
        records.segments(), features.TRIP_HEADWAY_KEY, records.trip_sizes
    )
    return headways.select(*SEGMENT_KEY, "origin_stop_id", "headway_min")


def headway_across_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each segment's headway: the minutes since any trip on its route last departed from its origin stop."""
    departures = _load_segments(spark, folder).select(
        *SEGMENT_KEY, *features.ROUTE_HEADWAY_KEY, "event_ts"
    )
    return features.with_headway(
        materialize(departures, "departures"), features.ROUTE_HEADWAY_KEY
    ).drop("event_ts")


def edge_history_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean delay rate of preceding segments on each segment's edge, ordered by hour of day."""
    history = features.with_history_by_hour(
        _materialize_targets(spark, folder, "hour", "origin_seq")
    )
    return history.select(*SEGMENT_KEY, "n_earlier", "edge_hist_rate_mean")


def edge_history_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean delay rate of preceding segments on each segment's edge, ordered by event time."""
    history = features.with_history_by_time(
        _materialize_targets(spark, folder, "event_ts")
    )
    return history.select(*SEGMENT_KEY, "event_ts", "n_earlier", "edge_hist_rate_mean")


def segment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training table: one row per segment with all features and the target."""
    stops = read_table(spark, folder, STOPS)
    return build_training_table(
        TripRecords.read(spark, folder).stored_segments, stops
    ).select(*TRAINING_COLUMNS)


def segment_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backtest table: each segment's actual incremental delay and the features known at departure."""
    return build_ground_truth(materialize(_load_segments(spark, folder), "segments"))


def global_rate_median(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact median delay rate over all segments."""
    rates = materialize(
        priors.compute_segment_rates(_load_segments(spark, folder)).select("rate"),
        "rates",
    )
    return rates.agg(
        F.lit(exact_median(rates, "rate")).cast("double").alias("global_rate_med"),
        F.count("rate").alias("n_rates"),
        F.count("*").alias("n_segments"),
    )


def global_rate_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median delay rate over all segments, within a rank error of 0.1%."""
    return priors.estimate_global_rate(
        priors.compute_segment_rates(_load_segments(spark, folder))
    )


def edge_rate_baseline_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the edge priors with approximate medians, each within a rank error of 1%."""
    return priors.estimate_edge_rates(
        priors.compute_segment_rates(_load_segments(spark, folder))
    )


def worst_edges_per_route(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return the `k` edges with the highest median delay rate on each route."""
    records = TripRecords.read(spark, folder)
    edges, edge_minutes = run_concurrently(
        spark,
        lambda: priors.edge_rates(priors.compute_rate_counts(records.segments())),
        lambda: records.schedule.edge_minutes,
    )
    return priors.get_worst_edges(edges, edge_minutes, k)


def _load_segments(spark: SparkSession, folder: str) -> DataFrame:
    return TripRecords.read(spark, folder).segments()


def _materialize_targets(
    spark: SparkSession, folder: str, *extra_cols: str
) -> DataFrame:
    segments = TripRecords.read(spark, folder).rated_segments()
    return materialize(
        segments.select(*SEGMENT_KEY, *EDGE_KEY, features.TARGET, *extra_cols),
        "targets",
    )
