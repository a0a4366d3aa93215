"""Detect completed stops and build delay facts from a stream of snapshots.

A stop is completed when it disappears from the feed, but Spark does not invoke keyed state functions for absent keys.
Instead, each feed's last snapshot, which holds exactly its live stops, is carried over to the next batch and
compared as usual.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardiline import files
from tardiline.operators.concurrent import run_concurrently
from tardiline.operators.ordered import max_before, scan_groups
from tardiline.operators.scratch import materialize
from tardiline.realtime.completions import (
    COMPLETED_STOPS,
    FEED_ORDER,
    detect_completions,
    feed_sort_key,
    last_snapshots,
)
from tardiline.schemas import (
    FEED_SNAPSHOTS,
    RAW_FILES,
    WEATHER_HOURS,
    TableSchema,
    columns_of_type,
)
from tardiline.sources.landing import REALTIME, find_archives, landing_from_raw_files
from tardiline.sources.snapshots import (
    PROBLEMS,
    decode_archives,
    select_problems,
    select_snapshots,
)
from tardiline.sources.tables import read_table
from tardiline.streaming.folder_watch import REOPEN_SECONDS, FolderWatcher
from tardiline.streaming.runner import Handler, list_inbox, list_landing, run_in_order
from tardiline.streaming.stores import BatchLog, Handover
from tardiline.warehouse.cleaning import (
    stops_to_delays,
    filter_winter,
    drop_missing_trip_ids,
)
from tardiline.warehouse.facts import FACTS, join_facts
from tardiline.warehouse.versions import COMPLETE, ScheduleVersions

DETECTED_STOPS = TableSchema(
    COMPLETED_STOPS.name, {**COMPLETED_STOPS.columns, "detected_by": "string"}
)
ARRIVALS = TableSchema(
    "snapshot_arrivals",
    {**columns_of_type("string", "snapshot_path", "feed"), "is_late": "boolean"},
)
LATE_SNAPSHOTS = TableSchema("late_snapshots", FEED_SNAPSHOTS.columns)
UNSCHEDULED_DATES = TableSchema(
    "dates_without_schedule", {"date": "date", "status": "string", "n_delays": "bigint"}
)

ARRIVAL_ORDER_COLUMNS = ("landed_at", "snapshot_path")
MAX_SNAPSHOTS_PER_BATCH = 100_000
_ARCHIVE_SUFFIXES = (".zip", ".7z")


def stream_completed_stops(
    spark: SparkSession,
    inbox: str,
    output: str,
    by_arrival: bool = False,
    batch_snapshots: int = MAX_SNAPSHOTS_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Append the completed stops detected in each batch of snapshots to `DETECTED_STOPS`.

    A snapshot that sorts before one from an earlier batch can no longer be compared and is written to
    `LATE_SNAPSHOTS`. With `by_arrival`, snapshots that arrive out of order within a batch are also treated as late,
    which makes the result independent of batch boundaries.
    """
    process_batch = partial(
        _process_snapshot_batch,
        output,
        BatchLog(spark, output, DETECTED_STOPS).append,
        by_arrival=by_arrival,
    )
    order_by = ARRIVAL_ORDER_COLUMNS if by_arrival else FEED_ORDER
    return _start_snapshot_stream(
        spark, inbox, order_by, batch_snapshots, output, process_batch, every
    )


def stream_archives(
    spark: SparkSession,
    inbox: str,
    output: str,
    batch_archives: int = 256,
    every: str | None = None,
    reopen_seconds: int = REOPEN_SECONDS,
) -> StreamingQuery:
    """Detect completed stops like `stream_completed_stops`, reading daily zip or 7z archives from a landing area.

    Archives arrive either as individual files or inside new files of the `raw_files.parquet` directory. A directory
    of individual files is listed again when it changes, or otherwise after `reopen_seconds`. Use
    `read_archive_problems` to list unreadable archives and corrupt snapshots.
    """
    has_raw_files_table = files.exists(spark, RAW_FILES.location(inbox))
    if has_raw_files_table:
        landing = list_inbox(spark, RAW_FILES.location(inbox), RAW_FILES, "file_path")
    else:
        landing = list_landing(
            FolderWatcher(spark, inbox, REALTIME, output, reopen_seconds)
        )

    def process_batch(archives: DataFrame, batch_id: int) -> None:
        archives = landing_from_raw_files(archives) if has_raw_files_table else archives
        decoded_df = materialize(
            decode_archives(archives, _ARCHIVE_SUFFIXES), "snapshots"
        )
        BatchLog(spark, output, PROBLEMS).append(select_problems(decoded_df), batch_id)
        snapshots = select_snapshots(decoded_df).withColumn(
            "landed_at", F.localtimestamp()
        )
        _process_snapshot_batch(
            output, BatchLog(spark, output, DETECTED_STOPS).append, snapshots, batch_id
        )

    listing = landing.narrowed(
        lambda entries: find_archives(entries, REALTIME, _ARCHIVE_SUFFIXES)
    )
    return run_in_order(
        listing,
        ["feed_date", "file_path"],
        batch_archives,
        output,
        process_batch,
        every,
    )


def read_archive_problems(spark: SparkSession, output: str) -> DataFrame:
    """Read the corrupt snapshots and the archives without snapshots that `stream_archives` recorded."""
    return BatchLog(spark, output, PROBLEMS).rows().distinct()


def stream_daily_facts(
    spark: SparkSession,
    inbox: str,
    output: str,
    tables: str,
    batch_snapshots: int = MAX_SNAPSHOTS_PER_BATCH,
    every: str | None = None,
) -> StreamingQuery:
    """Append the winter delay facts of each batch of snapshots to `FACTS`, partitioned by date.

    Schedule and weather are reloaded from the `tables` directory for each batch, and only for that batch's dates.
    Dates without a complete schedule produce no facts and are recorded in `UNSCHEDULED_DATES`.
    """
    facts_log = BatchLog(spark, output, FACTS, ["date"])
    unscheduled_log = BatchLog(spark, output, UNSCHEDULED_DATES)

    def write_facts(completed_stops: DataFrame, batch_id: int) -> None:
        delays = materialize(
            filter_winter(
                drop_missing_trip_ids(
                    stops_to_delays(completed_stops, F.col("event_time"))
                )
            ),
            "delays",
        )
        dates = [day for (day,) in delays.select("date").distinct().collect()]
        versions = ScheduleVersions.read(spark, tables).on_dates(dates)
        facts = join_facts(
            versions.joinable(delays),
            versions,
            read_table(spark, tables, WEATHER_HOURS),
        )
        unscheduled_dates = versions.availability(delays).filter(
            F.col("status") != COMPLETE
        )
        run_concurrently(
            spark,
            lambda: facts_log.append(facts, batch_id),
            lambda: unscheduled_log.append(unscheduled_dates, batch_id),
        )

    process_batch = partial(_process_snapshot_batch, output, write_facts)
    return _start_snapshot_stream(
        spark, inbox, FEED_ORDER, batch_snapshots, output, process_batch, every
    )


def read_arrival_audit(spark: SparkSession, output: str) -> DataFrame:
    """Return every snapshot processed by `stream_completed_stops` with its late flag and completed stop count."""
    stops = BatchLog(spark, output, DETECTED_STOPS).rows()
    counts = stops.groupBy(F.col("detected_by").alias("snapshot_path")).agg(
        F.count("*").alias("n_completed")
    )
    arrivals = (
        BatchLog(spark, output, ARRIVALS).rows().join(counts, "snapshot_path", "left")
    )
    n_completed = F.when(~F.col("is_late"), F.col("n_completed"))
    return arrivals.withColumn("n_completed", F.coalesce(n_completed, F.lit(0)))


def _start_snapshot_stream(
    spark: SparkSession,
    inbox: str,
    order_by: Sequence[str],
    batch_size: int,
    output: str,
    handler: Handler,
    every: str | None,
) -> StreamingQuery:
    listing = list_inbox(
        spark, inbox, FEED_SNAPSHOTS, "snapshot_path", "feed_date", "landed_at"
    )
    return run_in_order(
        listing, [*order_by, "inbox_file"], batch_size, output, handler, every
    )


def _process_snapshot_batch(
    output: str,
    store: Callable[[DataFrame, int], None],
    batch: DataFrame,
    batch_id: int,
    by_arrival: bool = False,
) -> None:
    """Pass the batch's completed stops to `store` and save each feed's last snapshot as state for the next batch."""
    spark = batch.sparkSession
    state_store = Handover(spark, output, FEED_SNAPSHOTS)
    previous_snapshots = state_store.left_for(batch_id)
    arrivals = materialize(
        _flag_late_snapshots(batch, previous_snapshots, by_arrival), "arrivals"
    )
    late_df = arrivals.filter("is_late")
    in_order_df = (
        batch.join(late_df, "snapshot_path", "anti")
        .select(*previous_snapshots.columns)
        .unionByName(previous_snapshots)
    )
    run_concurrently(
        spark,
        lambda: store(detect_completions(in_order_df), batch_id),
        lambda: state_store.leave(last_snapshots(in_order_df), batch_id),
        lambda: BatchLog(spark, output, ARRIVALS).append(arrivals, batch_id),
        lambda: BatchLog(spark, output, LATE_SNAPSHOTS).append(
            batch.join(late_df, "snapshot_path", "semi"), batch_id
        ),
    )


def _flag_late_snapshots(
    batch: DataFrame, previous_snapshots: DataFrame, by_arrival: bool
) -> DataFrame:
    """Build a batch's `ARRIVALS` rows. A snapshot is late if its sort key is at or below its feed's high-water mark."""
    listing = batch.select("feed", "landed_at", *FEED_ORDER)
    high_water_mark = F.col("carried")
    if by_arrival:
        listing = scan_groups(
            listing,
            ["feed"],
            ARRIVAL_ORDER_COLUMNS,
            {"in_batch": max_before(feed_sort_key())},
        )
        high_water_mark = F.greatest("carried", "in_batch")
    joined_df = listing.join(
        previous_snapshots.select("feed", feed_sort_key().alias("carried")),
        "feed",
        "left",
    )
    return joined_df.select(
        "snapshot_path",
        "feed",
        (feed_sort_key() <= high_water_mark).eqNullSafe(True).alias("is_late"),
    )
