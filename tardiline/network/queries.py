"""Queries over the trips and stop times in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.network.routes import (
    ROUTE_DIRECTION_KEY,
    STOP_ORDER,
    build_stop_lists,
    generate_random_journeys,
    write_stop_lists,
)
from tardiline.network.schedule import Schedule
from tardiline.network.timetable import (
    EDGE_MINUTES,
    build_timetable,
    build_scheduled_hops,
    parse_stop_times,
    aggregate_edge_minutes,
)
from tardiline.operators.scratch import create_scratch_dir
from tardiline.schemas import STOP_TIMES
from tardiline.sources.sinks import write_csv
from tardiline.sources.tables import read_table


def schedule_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stop times in seconds since midnight."""
    return parse_stop_times(read_table(spark, folder, STOP_TIMES))


def scheduled_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pair of consecutive stops in a trip, with its scheduled running time."""
    schedule = Schedule.read(spark, folder)
    return build_scheduled_hops(build_timetable(schedule.stop_times), schedule.trips)


def edge_hop_minutes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each edge's typical scheduled running time and write it as CSV under `output` or a scratch directory."""
    output_path = (
        f"{output or create_scratch_dir(spark, 'network')}/{EDGE_MINUTES.name}"
    )
    return write_csv(aggregate_edge_minutes(scheduled_hops(spark, folder)), output_path)


def route_stop_order(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each route direction's ordered stops and write them as JSON under `output` or a scratch directory."""
    stop_lists_df = Schedule.read(spark, folder).stop_lists
    write_stop_lists(
        stop_lists_df, f"{output or create_scratch_dir(spark, 'network')}/{STOP_ORDER}"
    )
    return stop_lists_df.select(
        *ROUTE_DIRECTION_KEY,
        F.posexplode("stops").alias("stop_pos", "stop_id"),
        "trip_id",
    )


def sample_journeys(
    spark: SparkSession, folder: str, k: int = 4, seed: int = 7
) -> DataFrame:
    """Generate reproducible random journeys along the routes, for use as model test inputs."""
    schedule = Schedule.read(spark, folder)
    return generate_random_journeys(
        build_stop_lists(schedule.stop_times, schedule.trips), k, seed
    )
