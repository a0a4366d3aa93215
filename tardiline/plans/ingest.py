"""Jobs that ingest raw files into tables."""

import re
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline import files
from tardiline.operators.concurrent import run_concurrently
from tardiline.operators.scratch import materialize
from tardiline.plans.job import Outcome, count_by, job
from tardiline.realtime.completions import (
    COMPLETED_STOPS,
    detect_completions_between,
    detect_completions,
)
from tardiline.schemas import DELAY_LOG, FEED_SNAPSHOTS, WEATHER_HOURS
from tardiline.sources.deliveries import (
    SCHEDULE_TABLES,
    VERSION,
    chunk_schedules,
    read_weather_files,
    schedule_tables,
)
from tardiline.sources.landing import REALTIME, SCHEDULE, WEATHER, read_landing
from tardiline.sources.sinks import (
    empty_table,
    read_csv,
    read_parquet,
    replace_partitions,
    write_csv,
    write_json_lines,
    write_parquet,
)
from tardiline.sources.snapshots import (
    PROBLEMS,
    decode_archives,
    select_problems,
    select_snapshots,
)
from tardiline.sources.tables import read_table

_BATCH_COMMIT_MARKER = "_WHOLE"


@job
def extract_completed_stops(
    spark: SparkSession, source: str, output: str, suffix: str = ".zip"
) -> Outcome:
    """Convert the realtime archives into a CSV log of the last reported delay for each completed stop.

    Overwrites `completed_stops` on each run, and lists unreadable archives and corrupt snapshots in
    `realtime_problems`.
    """
    decoded_df = materialize(
        decode_archives(read_landing(spark, source, REALTIME), suffix), "snapshots"
    )

    def write_stops() -> DataFrame:
        stops_df = detect_completions(select_snapshots(decoded_df)).select(
            "feed", *DELAY_LOG.columns
        )
        return write_csv(stops_df, f"{output}/{COMPLETED_STOPS.name}")

    def report_problems() -> dict[str, int]:
        write_json_lines(select_problems(decoded_df), f"{output}/{PROBLEMS.name}")
        return count_by(decoded_df, "status")

    stops_df, status_counts = run_concurrently(spark, write_stops, report_problems)
    return Outcome(stops_df, {"statuses": status_counts})


@job
def backfill_completed_stops(
    spark: SparkSession, source: str, output: str, first: date, last: date
) -> Outcome:
    """Recompute the completed stops detected from `first` to `last` inclusive and overwrite only those partitions.

    Returns the full `completed_stops.parquet` table, which is partitioned by `detected_on`.
    """
    table_path = COMPLETED_STOPS.location(output)
    detected_df = detect_completions_between(
        read_table(spark, source, FEED_SNAPSHOTS), first, last
    )
    stops_df = materialize(
        detected_df.select("detected_on", *COMPLETED_STOPS.columns), "backfill"
    )
    partitions = [
        (first + timedelta(offset),) for offset in range((last - first).days + 1)
    ]
    replace_partitions(stops_df, table_path, ["detected_on"], partitions)
    return Outcome(
        read_parquet(spark, table_path, stops_df.schema),
        {"n_days": len(partitions), "n_rows": stops_df.count()},
    )


def append_log_batch(stops_df: DataFrame, log_dir: str, batch_name: str) -> None:
    """Append completed stops to a CSV log as a named batch. Reusing a batch name overwrites that batch."""
    if not re.fullmatch(r"\w[\w.-]*", batch_name):
        raise ValueError(
            f"a batch name may hold letters, digits, dots and dashes only, not {batch_name!r}"
        )
    write_csv(stops_df.select(*DELAY_LOG.columns), f"{log_dir}/batch-{batch_name}")
    files.touch(
        stops_df.sparkSession, f"{log_dir}/batch-{batch_name}/{_BATCH_COMMIT_MARKER}"
    )


@job
def publish_delay_log(spark: SparkSession, source: str, output: str) -> Outcome:
    """Publish the committed batches of the CSV log at `source` as the input table for cleaning."""
    batch_dirs = [
        f"{source}/{name}"
        for name in files.list_subdirs_with_file(spark, source, _BATCH_COMMIT_MARKER)
    ]
    log_df = (
        read_csv(spark, batch_dirs, DELAY_LOG.ddl)
        if batch_dirs
        else empty_table(spark, DELAY_LOG.ddl)
    )
    published_df = write_parquet(log_df.replace("", None), DELAY_LOG.location(output))
    return Outcome(
        published_df, {"n_batches": len(batch_dirs), "n_rows": published_df.count()}
    )


@job
def store_schedules(spark: SparkSession, source: str, output: str) -> Outcome:
    """Extract the schedule archives into string-typed trips, routes and stop times, one version per date and feed.

    A rerun overwrites the versions in its input and keeps the others. Unreadable or incomplete archives are
    skipped and reported in `schedule_archives`. Returns the versions written by this run.
    """
    chunks_df = materialize(
        chunk_schedules(read_landing(spark, source, SCHEDULE)), "schedule-chunks"
    )
    archives_df = chunks_df.select(
        *VERSION, F.coalesce("problem", F.lit("stored")).alias("status")
    ).distinct()
    archives_df = write_json_lines(archives_df, f"{output}/schedule_archives")
    versions_df = archives_df.filter(F.col("status") == "stored").select(*VERSION)
    versions = [tuple(row) for row in versions_df.collect()]
    write_actions = (
        partial(
            replace_partitions, df, _get_schedule_path(output, table), VERSION, versions
        )
        for table, df in schedule_tables(chunks_df).items()
    )
    run_concurrently(spark, *write_actions)
    return Outcome(versions_df, {"statuses": count_by(archives_df, "status")})


def read_stored_schedules(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the tables written by `store_schedules`, with only the columns common to all versions."""
    schemas = {
        table: ", ".join(
            ["feed string, feed_date date", *(f"{name} string" for name in columns)]
        )
        for table, columns in SCHEDULE_TABLES.items()
    }
    return {
        table: read_parquet(spark, _get_schedule_path(output, table), ddl)
        for table, ddl in schemas.items()
    }


def union_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables by column name, tagging each row with its `table_name`. Missing columns are filled with null."""
    tagged_dfs = (
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


@job
def convert_weather(spark: SparkSession, source: str, output: str) -> Outcome:
    """Convert the stations' hourly CSV files into one typed weather table, overwriting the existing one."""
    weather_df = write_parquet(
        read_weather_files(read_landing(spark, source, WEATHER)),
        WEATHER_HOURS.location(output),
    )
    undated_count = F.count_if(F.isnull("obs_date") | F.isnull("hod")).alias(
        "n_undated"
    )
    return Outcome(
        weather_df,
        weather_df.agg(F.count("*").alias("n_rows"), undated_count).first().asDict(),
    )


def _get_schedule_path(output: str, table: str) -> str:
    return f"{output}/daily_{table}.parquet"
