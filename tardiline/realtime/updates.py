"""Flatten and deduplicate the stop-time updates in feed snapshots.

Each snapshot is a single row, so its updates are flattened and deduplicated within that row, without a shuffle.
Per-update processing favors built-in array functions, which support code generation, over higher-order
functions with lambdas, which do not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardiline.schemas import REPORTED_DELAYS

STOP_KEY = ("trip_id", "stop_sequence")


def explode_updates(snapshots: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per update, including duplicates.

    Each row has `keep_cols`, `update_no` (in message order) and the stop record columns.
    """
    entries = F.posexplode(F.arrays_zip("trip_id", "update")).alias("place", "entry")
    return (
        _extract_update_arrays(snapshots, *keep_cols)
        .select(*keep_cols, "feed_epoch", entries)
        .filter(F.col("entry.update").isNotNull())
        .select(
            *keep_cols,
            (F.col("place") + 1).alias("update_no"),
            *_record(F.col("entry")),
        )
    )


def get_latest_stop_updates(snapshots: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the last update per snapshot and stop key, with `keep_cols` and the full stop record."""
    stop_sequences = F.transform(
        "update",
        lambda update: F.when(
            update.isNotNull(), F.coalesce(update["stop_sequence"], F.lit(0))
        ),
    )
    positions = F.sequence(F.lit(1), F.size("update"))
    sorted_entries = F.sort_array(
        F.arrays_zip("trip_id", "stop_sequence", positions.alias("place"), "update")
    )
    next_keys = (
        F.slice(F.col("entry")[name], 2, F.size("entry")).alias(f"next_{name}")
        for name in STOP_KEY
    )
    same_trip, same_sequence = (
        F.col("entry")[name].eqNullSafe(F.col(f"next_{name}")) for name in STOP_KEY
    )
    return (
        _extract_update_arrays(snapshots, *keep_cols)
        .withColumn("stop_sequence", stop_sequences)
        .withColumn("entry", sorted_entries)
        .select(*keep_cols, "feed_epoch", F.inline(F.arrays_zip("entry", *next_keys)))
        .filter(F.col("entry.update").isNotNull() & ~(same_trip & same_sequence))
        .select(*keep_cols, *_record(F.col("entry")))
    )


def _extract_update_arrays(snapshots: DataFrame, *keep_cols: str) -> DataFrame:
    """Return non-corrupt snapshots with parallel `update` and `trip_id` arrays, in message order."""
    trips = F.filter(
        "entities.trip_update", lambda trip: trip["stop_time_updates"].isNotNull()
    )
    trip_ids = F.transform(
        "trips",
        lambda trip: F.array_repeat(
            F.coalesce(trip["trip_id"], F.lit("")), F.size(trip["stop_time_updates"])
        ),
    )
    arrays = F.flatten(trip_ids).alias("trip_id"), F.flatten(
        "trips.stop_time_updates"
    ).alias("update")
    return (
        snapshots.filter(~F.col("is_corrupt"))
        .withColumn("trips", trips)
        .select(*keep_cols, "feed_epoch", *arrays)
    )


def _record(entry: Column) -> list[Column]:
    """Return the stop record columns. Unset IDs and timestamps use the protobuf defaults (empty string and 0)."""
    update = entry["update"]
    estimates = (
        update[event][field]
        for event in ("arrival", "departure")
        for field in ("delay", "uncertainty")
    )
    return [
        entry["trip_id"].alias("trip_id"),
        F.coalesce(update["stop_sequence"], F.lit(0)).alias("stop_sequence"),
        F.coalesce(update["stop_id"], F.lit("")).alias("stop_id"),
        *(estimate.alias(name) for estimate, name in zip(estimates, REPORTED_DELAYS)),
        F.coalesce("feed_epoch", F.lit(0)).alias("feed_epoch"),
    ]
