"""Read the landing area as a table with one row per file, and find the archives in it.

Each row has `file_path` and `size_bytes`, plus either the inline `file_bytes` or, for an external file, the
`location` that a task streams it from.
"""

from collections.abc import Iterator
from datetime import date
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardiline import files
from tardiline.functions.times import parse_date
from tardiline.operators.joins import get_shuffle_partitions
from tardiline.schemas import RAW_FILES, TableSchema
from tardiline.sources.delivered import open_stored
from tardiline.sources.listing import list_files
from tardiline.sources.tables import read_table

# The subfolders of a landing area.
REALTIME = "realtime"
SCHEDULE = "schedule"
WEATHER = "weather"
EVENTS = "events"
REQUESTS = "requests"
GTFS = "gtfs"

Suffix = str | tuple[str, ...]

_FILES_PER_BATCH = 64

# Path template for each archive kind, without the suffix. The placeholders are the feed name and date.
_ARCHIVE_PATH_TEMPLATES = {
    REALTIME: "realtime/%s-TripUpdates-%s",
    SCHEDULE: "schedule/GTFS-%s-%s",
}
_FEED_AND_DATE_PATTERNS = ("([a-z0-9]+)", r"(\d{4}-\d\d-\d\d)")


def read_landing(
    spark: SparkSession, folder: str, *subfolders: str, table: TableSchema = RAW_FILES
) -> DataFrame:
    """Read the folder's raw files table if it exists, otherwise list the subfolders, skipping any that are missing."""
    if files.exists(spark, table.location(folder)):
        return landing_from_raw_files(read_table(spark, folder, table))
    listing = list_files(spark, folder, subfolders)
    return landing_from_listing(
        listing.repartition(get_shuffle_partitions(listing), "file_path"), folder
    )


def landing_from_raw_files(raw_files: DataFrame) -> DataFrame:
    """Convert rows of `file_path` and `file_bytes` to a landing table."""
    size = F.length("file_bytes").cast("bigint")
    location = F.lit(None).cast("string")
    return raw_files.select(
        "file_path", size.alias("size_bytes"), "file_bytes", location.alias("location")
    )


def landing_from_listing(listing: DataFrame, folder: str) -> DataFrame:
    """Convert a folder listing of `file_path` and `size_bytes` to a landing table without opening any files."""
    encoded_segments = F.transform(
        F.split("file_path", "/"),
        lambda segment: F.replace(F.url_encode(segment), F.lit("+"), F.lit("%20")),
    )
    location = F.concat_ws(
        "/",
        F.lit(files.resolve_pyarrow_uri(listing.sparkSession, folder)),
        encoded_segments,
    )
    return listing.withColumns(
        {"file_bytes": F.lit(None).cast("binary"), "location": location}
    )


def load_file_contents(landing: DataFrame, most_bytes: int) -> DataFrame:
    """Return `file_path` and `file_bytes`, loading external files. Those larger than `most_bytes` get null contents."""

    def load_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            sub_batch
            for batch in batches
            for sub_batch in pa.table(batch).to_batches(_FILES_PER_BATCH)
        ):
            contents = [
                location and _read_file_bytes(location)
                for location in rows["location"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "file_path": rows["file_path"],
                    "file_bytes": pa.array(contents, pa.binary()),
                }
            )

    if "location" not in landing.columns:
        return landing.select(*RAW_FILES.columns)
    inline_files = landing.filter(F.isnull("location")).select(*RAW_FILES.columns)
    location_to_load = F.when(
        F.col("size_bytes") <= most_bytes, F.col("location")
    ).alias("location")
    return inline_files.union(
        landing.dropna(subset="location")
        .select("file_path", location_to_load)
        .mapInArrow(load_batches, RAW_FILES.ddl)
    )


def filter_files(landing: DataFrame, subfolder: str, suffix: Suffix) -> DataFrame:
    """Return the files under `subfolder` that end with `suffix`, which may be a tuple of alternatives."""
    path = F.col("file_path")
    suffix_conditions = map(
        path.endswith, [suffix] if isinstance(suffix, str) else suffix
    )
    return landing.filter(
        path.startswith(f"{subfolder}/") & reduce(or_, suffix_conditions)
    )


def parse_archive_path(kind: str) -> dict[str, Column]:
    """Return columns that extract `feed` and `feed_date` from `file_path`. The date is null for non-matching paths."""
    pattern = rf"\A{_ARCHIVE_PATH_TEMPLATES[kind] % _FEED_AND_DATE_PATTERNS}\.\w+\z"
    return {
        "feed": F.regexp_extract("file_path", pattern, 1),
        "feed_date": parse_date(F.regexp_extract("file_path", pattern, 2)),
    }


def find_archives(landing: DataFrame, kind: str, suffix: Suffix = ".zip") -> DataFrame:
    """Return the daily archives of one kind, adding `kind`, `feed` and `feed_date`."""
    candidates = filter_files(landing, kind, suffix).withColumns(
        {"kind": F.lit(kind), **parse_archive_path(kind)}
    )
    return candidates.filter(F.col("feed_date").isNotNull())


def list_archives(landing: DataFrame, realtime_suffix: str = ".zip") -> DataFrame:
    """List all daily archives with their size, numbered by date within each kind and feed."""
    archives = find_archives(landing, REALTIME, realtime_suffix).unionByName(
        find_archives(landing, SCHEDULE)
    )
    feed_window = Window.partitionBy("kind", "feed").orderBy("feed_date")
    return archives.select(
        "file_path",
        "kind",
        "feed",
        "feed_date",
        "size_bytes",
        F.row_number().over(feed_window).alias("archive_no"),
    )


def plan_backfill(
    landing: DataFrame, start_date: date, end_date: date, realtime_suffix: str = ".zip"
) -> DataFrame:
    """Mark the archive for each known feed, kind and date in the inclusive range as present or missing."""
    archives = list_archives(landing, realtime_suffix).select(
        "feed", "kind", "feed_date", "file_path"
    )
    date_range = F.when(
        F.lit(start_date <= end_date), F.sequence(F.lit(start_date), F.lit(end_date))
    )
    expected_archives = (
        archives.select("feed")
        .distinct()
        .withColumn("kind", F.explode(F.lit([REALTIME, SCHEDULE])))
        .withColumn("feed_date", F.explode(date_range))
    )
    template = F.when(
        F.col("kind") == REALTIME, _ARCHIVE_PATH_TEMPLATES[REALTIME] + realtime_suffix
    ).otherwise(_ARCHIVE_PATH_TEMPLATES[SCHEDULE] + ".zip")
    return (
        expected_archives.join(archives, ["feed", "kind", "feed_date"], "left")
        .withColumn(
            "status", F.when(F.isnull("file_path"), "missing").otherwise("present")
        )
        .withColumn(
            "file_path", F.printf(template, "feed", F.col("feed_date").cast("string"))
        )
        .withColumn(
            "status_total",
            F.count("*").over(Window.partitionBy("feed", "kind", "status")),
        )
    )


def _read_file_bytes(location: str) -> bytes:
    with open_stored(location) as stream:
        return stream.read()
