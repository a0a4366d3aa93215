"""Queries over the landing area of a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tardiline.operators.scratch import materialize
from tardiline.realtime.completions import sequence_snapshots
from tardiline.realtime.updates import explode_updates
from tardiline.sources.csv_files import profile_headers
from tardiline.sources.landing import (
    EVENTS,
    REALTIME,
    SCHEDULE,
    list_archives,
    plan_backfill,
    read_landing,
)
from tardiline.sources.snapshots import (
    select_archives_without_snapshots,
    decode_archives,
    select_snapshots,
)


def archive_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the daily realtime and schedule archives, matched by file name and numbered by date."""
    return list_archives(read_landing(spark, folder, REALTIME, SCHEDULE))


def archive_backfill_plan(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2023, 10, 26),
    end_date: date = date(2024, 5, 7),
) -> DataFrame:
    """Report which archives in a date range are present and which need to be backfilled."""
    return plan_backfill(
        read_landing(spark, folder, REALTIME, SCHEDULE), start_date, end_date
    )


def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each feed's snapshots with their sequence number and status, plus any archives without snapshots."""
    decoded = materialize(
        decode_archives(read_landing(spark, folder, REALTIME)).drop("entities"),
        "manifest",
    )
    numbered = sequence_snapshots(select_snapshots(decoded))
    manifest = numbered.unionByName(
        select_archives_without_snapshots(decoded), allowMissingColumns=True
    )
    return manifest.select(
        "feed", "feed_date", "member_path", "snapshot_no", "status", "n_updates"
    )


def trip_updates_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the realtime archives into one row per stop-time update per snapshot."""
    return explode_updates(
        decode_archives(read_landing(spark, folder, REALTIME)),
        "feed",
        "feed_date",
        "member_path",
    )
