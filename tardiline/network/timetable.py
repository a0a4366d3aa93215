"""Scheduled hops between consecutive stops and their travel time statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardiline.functions.delays import HOP_MINUTES_RANGE
from tardiline.functions.numbers import clip
from tardiline.functions.times import schedule_seconds
from tardiline.operators.medians import describe_groups
from tardiline.operators.ordered import next_row, scan_groups
from tardiline.schemas import EDGE_KEY, TableSchema, columns_of_type

EDGE_MINUTES = TableSchema(
    "edge_hop_minutes",
    {
        **columns_of_type("string", *EDGE_KEY),
        **columns_of_type("double", "hop_min_med", "hop_min_mean"),
    },
)


def parse_stop_times(stop_times: DataFrame) -> DataFrame:
    """Parse the time strings into `arrival_sec` and `departure_sec`, in seconds since midnight."""
    return stop_times.select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        schedule_seconds(F.col("arrival_time")).alias("arrival_sec"),
        schedule_seconds(F.col("departure_time")).alias("departure_sec"),
    )


def build_timetable(parsed_stop_times: DataFrame) -> DataFrame:
    """Add the next stop (`next_seq`, `next_stop_id`) and minutes to it (`hop_min`) to `parse_stop_times` output."""
    scans = {"next": next_row("stop_sequence", "stop_id", "arrival_sec")}
    with_next_stop = scan_groups(
        parsed_stop_times, ["trip_id"], ["stop_sequence"], scans
    )
    return with_next_stop.withColumns(
        {
            "next_seq": F.col("next.stop_sequence"),
            "next_stop_id": F.col("next.stop_id"),
            "hop_min": (F.col("next.arrival_sec") - F.col("departure_sec")) / 60,
        }
    ).drop("next")


def build_scheduled_hops(timetable: DataFrame, trips: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive scheduled stops, with its edge key and unclipped travel time."""
    return (
        timetable.filter(F.col("next_seq").isNotNull())
        .join(trips, "trip_id", "left")
        .select(
            "trip_id",
            F.col("stop_sequence").alias("origin_seq"),
            F.col("next_seq").alias("dest_seq"),
            "route_id",
            "direction_id",
            F.col("stop_id").alias("origin_stop_id"),
            F.col("next_stop_id").alias("dest_stop_id"),
            "hop_min",
        )
    )


def aggregate_edge_minutes(hops: DataFrame) -> DataFrame:
    """Compute the median and mean travel time per edge, then clip them. Hops with a null key column are dropped."""
    return describe_groups(hops.dropna(subset=EDGE_KEY), EDGE_KEY, "hop_min").select(
        *EDGE_KEY,
        clip(F.col("median"), HOP_MINUTES_RANGE).alias("hop_min_med"),
        clip(F.col("mean"), HOP_MINUTES_RANGE).alias("hop_min_mean"),
    )
