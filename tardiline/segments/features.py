"""Segment feature engineering. Each transform adds columns and preserves all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardiline.functions.delays import (
    DEFAULT_HEADWAY_MINUTES,
    HEADWAY_MINUTES_RANGE,
    delay_rate,
    hop_minutes,
)
from tardiline.functions.geo import great_circle_km
from tardiline.functions.numbers import clip, finite, to_flag
from tardiline.functions.times import minutes_between
from tardiline.operators.joins import join_null_safe
from tardiline.operators.medians import exact_median
from tardiline.operators.ordered import (
    GroupSizeEstimate,
    estimate_group_sizes,
    previous_row,
    scan_groups,
    sum_before,
)
from tardiline.schemas import EDGE_KEY
from tardiline.segments.observed import SEGMENT_KEY

TARGET = "target_rate_sec_per_min"

# Partition keys for headway: departures from the same stop by the same trip, or by the same route.
TRIP_HEADWAY_KEY = ("trip_id", "origin_stop_id")
ROUTE_HEADWAY_KEY = ("route_id", "origin_stop_id")

FALLBACK_DISTANCE_KM = 0.5
MIN_HISTORY = 5


def with_target(segments: DataFrame, edge_minutes: DataFrame) -> DataFrame:
    """Add `sched_hop_min`, `hop_source` and the model's target, the delay rate.

    The segments must be built from a timetable. The duration is the trip's scheduled time to the next stop if
    its sequence number is consecutive, falling back to the edge median and then to the default.
    """
    trip_minutes = F.when(
        F.col("next_seq") == F.col("origin_seq").cast("bigint") + 1, F.col("hop_min")
    )
    edge_median = F.col("hop_min_med")
    source = (
        F.when(trip_minutes.isNotNull(), "schedule")
        .when(edge_median.isNotNull(), "edge")
        .otherwise("default")
    )
    return (
        segments.join(
            edge_minutes.select(*EDGE_KEY, "hop_min_med"), list(EDGE_KEY), "left"
        )
        .withColumns(
            {
                "sched_hop_min": hop_minutes(trip_minutes, edge_median),
                "hop_source": source,
            }
        )
        .withColumn(TARGET, delay_rate(F.col("inc_delay_sec"), F.col("sched_hop_min")))
        .drop("next_seq", "next_stop_id", "hop_min", "hop_min_med")
    )


def with_distance(segments: DataFrame, stops: DataFrame) -> DataFrame:
    """Add `distance_km` between the origin and destination stops.

    Uses `FALLBACK_DISTANCE_KM` if either latitude is missing. Otherwise, a missing longitude yields null.
    """
    for endpoint in ("origin", "dest"):
        stop_locations = stops.select(
            F.col("stop_id").alias(f"{endpoint}_stop_id"),
            finite(F.col("stop_lat")).alias(f"{endpoint}_lat"),
            finite(F.col("stop_lon")).alias(f"{endpoint}_lon"),
        )
        segments = segments.join(stop_locations, f"{endpoint}_stop_id", "left")
    coordinates = ("origin_lat", "origin_lon", "dest_lat", "dest_lon")
    is_lat_missing = F.isnull("origin_lat") | F.isnull("dest_lat")
    distance = F.when(is_lat_missing, FALLBACK_DISTANCE_KM).otherwise(
        great_circle_km(*map(F.col, coordinates))
    )
    return segments.withColumn("distance_km", distance).drop(*coordinates)


def with_headway(
    segments: DataFrame,
    keys: Sequence[str],
    group_sizes: GroupSizeEstimate | None = None,
) -> DataFrame:
    """Add `headway_min`, the minutes since the previous departure with the same `keys`.

    `keys` is either `TRIP_HEADWAY_KEY` or `ROUTE_HEADWAY_KEY`.
    """
    lagged = scan_groups(
        segments,
        keys,
        ["event_ts", *SEGMENT_KEY],
        {"last_departure": previous_row("event_ts")},
        group_sizes,
    )
    gap = clip(
        minutes_between(F.col("last_departure.event_ts"), F.col("event_ts")),
        HEADWAY_MINUTES_RANGE,
    )
    headway = F.coalesce(gap, F.lit(DEFAULT_HEADWAY_MINUTES))
    return lagged.withColumn("headway_min", headway).drop("last_departure")


def with_history_by_hour(segments: DataFrame) -> DataFrame:
    """Add the expanding mean of the target per edge, ordered by hour of day regardless of date.

    `edge_hist_rate_mean` falls back to the global median target when `n_earlier` is below `MIN_HISTORY`.
    This feature leaks future data; `with_history_by_time` does not. The input is scanned three times.
    """
    target = F.col(TARGET)
    running_totals = {
        "n_earlier": sum_before(to_flag(target.isNotNull())),
        "earlier_sum": sum_before(target),
    }
    fallback = F.lit(exact_median(segments, TARGET)).cast("double")
    return (
        scan_groups(
            segments, EDGE_KEY, ["hour", "origin_seq", *SEGMENT_KEY], running_totals
        )
        .withColumn("edge_hist_rate_mean", F.coalesce(_history_mean(), fallback))
        .drop("earlier_sum")
    )


def with_history_by_time(segments: DataFrame) -> DataFrame:
    """Add the mean target of strictly earlier segments on the same edge, or null if fewer than `MIN_HISTORY`.

    Segments are pre-aggregated by timestamp, so ties are excluded from each other's history and take up only
    one row in the scan.
    """
    timestamped = segments.filter(F.col("event_ts").isNotNull())
    totals_by_ts = timestamped.groupBy(*EDGE_KEY, "event_ts").agg(
        F.count(TARGET).alias("n"), F.sum(TARGET).alias("total")
    )
    running_totals = {
        "n_earlier": sum_before(F.col("n")),
        "earlier_sum": sum_before(F.col("total")),
    }
    history = scan_groups(
        totals_by_ts,
        EDGE_KEY,
        ["event_ts"],
        running_totals,
        estimate_group_sizes(timestamped, EDGE_KEY),
    ).drop("n", "total")
    return (
        join_null_safe(segments, history, [*EDGE_KEY, "event_ts"])
        .fillna({"n_earlier": 0})
        .withColumn("edge_hist_rate_mean", _history_mean())
        .drop("earlier_sum")
    )


def _history_mean() -> Column:
    return F.when(
        F.col("n_earlier") >= MIN_HISTORY, F.col("earlier_sum") / F.col("n_earlier")
    )
