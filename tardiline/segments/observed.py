"""Build segments from observed stop events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardiline.functions.delays import DELAY_SECONDS_RANGE
from tardiline.functions.numbers import clip, finite
from tardiline.functions.times import calendar_columns, parse_wall_time
from tardiline.operators.joins import join_salted
from tardiline.operators.ordered import (
    GroupSizeEstimate,
    estimate_group_sizes,
    next_row,
    position,
    previous_row,
    scan_groups,
)
from tardiline.schemas import EVENT_MEASURES

SEGMENT_KEY = ("trip_id", "segment_no")

_MEASUREMENT_COLUMNS = ("arrival_delay_sec", "departure_delay_sec", *EVENT_MEASURES)
_ORIGIN_COLUMN_RENAMES = {
    "event_no": "origin_event_no",
    "stop_id": "origin_stop_id",
    "stop_sequence": "origin_seq",
}


def with_calendar(events: DataFrame) -> DataFrame:
    """Replace the `event_time` string with `event_ts`, `hour`, `dow`, `is_weekend` and `is_rush`."""
    parsed = events.withColumn("event_ts", parse_wall_time(F.col("event_time")))
    return parsed.withColumns(calendar_columns(F.col("event_ts"))).drop("event_time")


def join_schedule(
    events: DataFrame, trips: DataFrame, stop_times: DataFrame, salted: bool = False
) -> DataFrame:
    """Left join events to stop times and trips, and replace non-finite measurements with null.

    If a trip visits a stop more than once, an event at that stop yields one row per visit, unless `events` has
    a `stop_sequence` column. Trips are joined last so the result stays partitioned by trip; `salted` gives up
    that partitioning to spread the events of skewed trips across partitions.
    """
    stop_time_keys = [
        name
        for name in ("trip_id", "stop_id", "stop_sequence")
        if name in events.columns
    ]
    joined = events.withColumns(
        {name: finite(F.col(name)) for name in _MEASUREMENT_COLUMNS}
    )
    for lookup, join_keys in ((stop_times, stop_time_keys), (trips, ["trip_id"])):
        is_hot_key = (
            estimate_group_sizes(events, join_keys).is_large if salted else None
        )
        joined = join_salted(joined, lookup, join_keys, is_hot_key, by="event_no")
    return joined


def pair_consecutive_stops(
    events: DataFrame, trip_sizes: GroupSizeEstimate | None = None
) -> DataFrame:
    """Pair each stop event with the next one in its trip, ordered by `stop_sequence` and then `event_no`.

    Each segment keeps the origin event's columns and adds `segment_no`, the destination's stop ID, sequence and
    scheduled arrival, the incremental delay (`inc_delay_sec`), the previous segment's incremental delay
    (`lag1_inc_sec`) and the departure delay (`origin_dep_delay_sec`). A segment may span unobserved stops.
    """
    window_exprs = {
        "segment_no": position(),
        "before": previous_row("departure_delay_sec"),
        "dest": next_row(
            "stop_id", "stop_sequence", "arrival_sec", "arrival_delay_sec"
        ),
    }
    paired = scan_groups(
        events, ["trip_id"], ["stop_sequence", "event_no"], window_exprs, trip_sizes
    )
    prev_inc_delay = F.col("arrival_delay_sec") - F.col("before.departure_delay_sec")
    segment_cols = {
        "segment_no": F.col("segment_no").cast("int"),
        "dest_stop_id": F.col("dest.stop_id"),
        "dest_seq": F.col("dest.stop_sequence"),
        "dest_arrival_sec": F.col("dest.arrival_sec"),
        "inc_delay_sec": F.col("dest.arrival_delay_sec") - F.col("departure_delay_sec"),
        "lag1_inc_sec": F.when(F.isnull("before"), 0.0).otherwise(
            clip(prev_inc_delay, DELAY_SECONDS_RANGE)
        ),
        "origin_dep_delay_sec": clip(F.col("departure_delay_sec"), DELAY_SECONDS_RANGE),
    }
    return (
        paired.filter(F.col("dest").isNotNull())
        .withColumns(segment_cols)
        .withColumnsRenamed(_ORIGIN_COLUMN_RENAMES)
        .drop(
            "before", "dest", "arrival_sec", "arrival_delay_sec", "departure_delay_sec"
        )
    )
