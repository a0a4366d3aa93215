"""Detect stop completions, which occur when a stop disappears from the feed.

A feed lists a stop until the vehicle has departed from it, so the stop's last record before it disappears
holds the actual delay.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardiline.functions.times import utc_time
from tardiline.operators.ordered import next_row, position, scan_groups
from tardiline.operators.scratch import materialize
from tardiline.realtime.updates import STOP_KEY, get_latest_stop_updates
from tardiline.schemas import STOP_RECORD_COLUMNS, TableSchema, columns_of_type

FEED_ORDER = ("feed_date", "snapshot_path")

COMPLETED_STOPS = TableSchema(
    "completed_stops",
    {
        **columns_of_type("string", "snapshot_path", "feed"),
        "event_time": "timestamp_ntz",
        **STOP_RECORD_COLUMNS,
    },
)

# Stops are tracked in blocks of this many snapshots, which bounds the window partition size regardless of how
# long a key stays in the feed or how often it reappears.
_SNAPSHOTS_PER_BLOCK = 128

_SNAPSHOT_KEY = ["feed", "snapshot_no"]


def feed_sort_key() -> Column:
    """Return a struct sort key that orders the snapshots within a feed."""
    return F.struct(*FEED_ORDER)


def sequence_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add each snapshot's `snapshot_no` within its feed and the date and path of the `next` snapshot."""
    return scan_groups(
        snapshots,
        ["feed"],
        FEED_ORDER,
        {"snapshot_no": position(), "next": next_row(*FEED_ORDER)},
    )


def detect_completions(
    snapshots: DataFrame, skip_corrupt: bool = False, close_open: bool = False
) -> DataFrame:
    """Return one row per stop completion, with `COMPLETED_STOPS` columns, `detected_on`, `detected_by` and `reason`.

    `detected_on` and `detected_by` are the archive date and path of the first snapshot missing the stop.
    A corrupt snapshot is empty and therefore completes every active stop, unless `skip_corrupt` excludes it.
    Stops in a feed's last snapshot stay open, unless `close_open` emits them with reason `end_of_feed`.
    """
    if skip_corrupt:
        snapshots = snapshots.filter(~F.col("is_corrupt"))
    snapshot_order, observations = track_stops(snapshots)
    has_next = F.col("next").isNotNull()
    return (
        observations.filter(~F.col("stays"))
        .join(snapshot_order, _SNAPSHOT_KEY)
        .filter(has_next | F.lit(close_open))
        .withColumns(
            {
                "event_time": utc_time(F.col("feed_epoch")),
                "trip_id": F.nullif("trip_id", F.lit("")),
                "stop_id": F.nullif("stop_id", F.lit("")),
                "detected_on": F.col("next.feed_date"),
                "detected_by": F.col("next.snapshot_path"),
                "reason": F.when(has_next, "left_feed").otherwise("end_of_feed"),
            }
        )
        .select(*COMPLETED_STOPS.columns, "detected_on", "detected_by", "reason")
    )


def detect_completions_between(
    snapshots: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return completions detected in an inclusive date range, using its snapshots and one preceding snapshot per feed."""
    feed_date = F.col("feed_date")
    preceding_snapshots = last_snapshots(snapshots.filter(feed_date < start_date))
    return detect_completions(
        snapshots.filter(feed_date.between(start_date, end_date)).unionByName(
            preceding_snapshots
        )
    )


def last_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each feed's latest snapshot, aggregating only the key columns to find it."""
    latest_keys = (
        snapshots.groupBy("feed")
        .agg(F.max(feed_sort_key()).alias("place"))
        .select("place.*")
    )
    return snapshots.join(
        materialize(latest_keys, "last-snapshots"), list(FEED_ORDER), "semi"
    )


def diff_consecutive_snapshots(snapshots: DataFrame) -> DataFrame:
    """Count the stops removed, retained and added between each pair of consecutive snapshots."""
    snapshot_order, observations = track_stops(snapshots)
    counts = observations.groupBy(*_SNAPSHOT_KEY).agg(
        F.count("*").alias("n_live"), F.count_if("stays").alias("n_kept")
    )
    counts = materialize(counts, "stop-counts")
    next_counts = counts.select("feed", F.col("snapshot_no") - 1, "n_live").toDF(
        *_SNAPSHOT_KEY, "n_live_after"
    )
    return (
        snapshot_order.filter(F.col("next").isNotNull())
        .join(counts, _SNAPSHOT_KEY, "left")
        .join(next_counts, _SNAPSHOT_KEY, "left")
        .fillna(0)
        .select(
            "snapshot_path",
            "feed",
            F.col("next.snapshot_path").alias("next_snapshot_path"),
            (F.col("n_live") - F.col("n_kept")).alias("n_left"),
            "n_kept",
            (F.col("n_live_after") - F.col("n_kept")).alias("n_entered"),
        )
    )


def track_stops(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized snapshot order and each snapshot's active stops, with `stays` true if also in the next.

    Every snapshot repeats all active stops, so this is the largest shuffle in the warehouse. Rows carry only the
    snapshot number through it; the path can be joined back for the few stops that complete.
    """
    snapshot_order = materialize(
        sequence_snapshots(snapshots.select("feed", *FEED_ORDER)), "snapshot-order"
    )
    snapshot_no = F.col("snapshot_no")
    block_id = F.floor(snapshot_no / _SNAPSHOTS_PER_BLOCK)
    # Copy each block's first snapshot into the previous block so that `lead` works across the boundary.
    block_ids = F.sequence(F.floor((snapshot_no - 1) / _SNAPSHOTS_PER_BLOCK), block_id)
    stop_window = Window.partitionBy(*STOP_KEY, "feed", "stretch").orderBy(snapshot_no)
    numbered_snapshots = snapshots.join(
        snapshot_order.select("snapshot_path", snapshot_no), "snapshot_path"
    )
    observations = (
        get_latest_stop_updates(numbered_snapshots, *_SNAPSHOT_KEY)
        .withColumn("stretch", F.explode(block_ids))
        .withColumn(
            "stays", F.lead(snapshot_no).over(stop_window).eqNullSafe(snapshot_no + 1)
        )
        .filter(F.col("stretch") == block_id)
    )
    return snapshot_order, observations
