"""Jobs that build the warehouse of daily delay facts."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tardiline.operators.concurrent import run_concurrently
from tardiline.operators.scratch import materialize
from tardiline.plans.ingest import (
    extract_completed_stops,
    read_stored_schedules,
    store_schedules,
)
from tardiline.plans.job import Outcome, count_by, job
from tardiline.schemas import DELAY_LOG, WEATHER_HOURS, TableSchema, columns_of_type
from tardiline.sources.sinks import read_parquet, write_json_lines, write_parquet
from tardiline.sources.tables import read_table
from tardiline.warehouse import adherence
from tardiline.warehouse.cleaning import (
    parse_delay_log,
    filter_winter,
    select_malformed_rows,
    drop_missing_trip_ids,
)
from tardiline.warehouse.daily_store import fingerprint_dates
from tardiline.warehouse.facts import FACTS, hourly_weather, join_facts
from tardiline.warehouse.profiles import count_nulls, count_seasons
from tardiline.warehouse.refresh import DateChange, update_facts, update_from_tables
from tardiline.warehouse.versions import COMPLETE, MISSING, PARTIAL, ScheduleVersions

DATE_REPORT = TableSchema(
    "date_report",
    {
        "date": "date",
        **columns_of_type("string", "status", "reason"),
        "n_rows": "bigint",
    },
)
DATE_CHANGES = TableSchema(
    "date_changes",
    {
        "date": "date",
        "status": "string",
        **columns_of_type(
            "bigint",
            "n_before",
            "n_after",
            "n_temperature_before",
            "n_temperature_after",
        ),
    },
)


@job
def clean_history(spark: SparkSession, source: str, output: str) -> Outcome:
    """Clean the delay log and filter it to the winter season.

    Overwrites `clean_delays.parquet`, `winter_delays.parquet` and `quarantine.parquet` (rows with a malformed
    timestamp), and reports null and season counts. Returns the winter delays.
    """
    delay_log = read_table(spark, source, DELAY_LOG)
    parsed_log = parse_delay_log(delay_log)

    def write_and_count_seasons() -> tuple[DataFrame, list[dict]]:
        clean_df, winter_df = _write_delays(drop_missing_trip_ids(parsed_log), output)
        return winter_df, _collect_as_dicts(count_seasons(clean_df))

    (winter_df, season_counts), null_counts, n_quarantined = run_concurrently(
        spark,
        write_and_count_seasons,
        lambda: _collect_as_dicts(count_nulls(parsed_log)),
        lambda: write_parquet(
            select_malformed_rows(delay_log), f"{output}/quarantine.parquet"
        ).count(),
    )
    return Outcome(
        winter_df,
        {
            "n_quarantined": n_quarantined,
            "nulls": null_counts,
            "seasons": season_counts,
        },
    )


@job
def build_daily_facts(
    spark: SparkSession,
    source: str,
    output: str,
    before: date | None = None,
    zone: str | None = None,
) -> Outcome:
    """Incrementally build daily facts by joining winter delays to each date's schedule and weather.

    Dates already written are skipped unless their input has changed. `before` defers later dates to another run. Dates
    and hours are UTC unless `zone` gives the time zone of the schedule and weather. Returns all facts; use
    `read_date_report` for the status of each date.
    """
    return _write_date_report(
        spark,
        update_from_tables(spark, source, output, before, zone),
        output,
        FACTS.ddl,
    )


@job
def refresh_daily_facts(
    spark: SparkSession, source: str, output: str, zone: str | None = None
) -> Outcome:
    """Merge late-arriving delays, weather and schedules into the stored facts, rewriting only the affected dates.

    Late rows arrive as new or replaced files in the source tables. A date with an incomplete schedule is deferred
    rather than failed. Overwrites and returns `date_changes.parquet`, which lists every date with delays, its status
    (added, rewritten, unchanged, no schedule or failed) and its fact counts before and after the refresh.
    """

    def to_report_row(change: DateChange) -> tuple:
        before, after = change.before, change.after
        if change.schedule != COMPLETE:
            status = "no_schedule"
        elif change.failure:
            status = "failed"
        else:
            status = (
                "added"
                if before.fingerprint is None
                else "unchanged" if before == after else "rewritten"
            )
        return (
            change.date,
            status,
            before.n_rows,
            after.n_rows,
            before.n_temperature,
            after.n_temperature,
        )

    changes = update_from_tables(spark, source, output, zone=zone)
    return _write_report(spark, list(map(to_report_row, changes)), DATE_CHANGES, output)


@job
def build_warehouse(
    spark: SparkSession, source: str, output: str, suffix: str = ".zip"
) -> Outcome:
    """Build daily delay facts end to end from realtime archives, schedule archives and hourly weather.

    All intermediate tables are written to the output folder. Each feed is joined to its own schedule, and dates
    on which a feed has none are listed in `days_without_schedule`. A completed date is rewritten only if its
    delays, schedules or weather have changed, so the result matches a full rebuild however the input arrived.
    """
    weather = read_table(spark, source, WEATHER_HOURS)
    stops_result, schedules_result = run_concurrently(
        spark,
        lambda: extract_completed_stops(spark, source, output, suffix),
        lambda: store_schedules(spark, source, output),
    )
    log_rows = stops_result.table.withColumn(
        "event_time", F.col("event_time").cast("string")
    )
    delay_log = write_parquet(log_rows, DELAY_LOG.location(output))
    _, winter_df = _write_delays(
        drop_missing_trip_ids(parse_delay_log(delay_log, "feed")), output
    )

    versions = ScheduleVersions.of(
        **read_stored_schedules(spark, output), per_feed=True
    )
    join_keys = list(versions.key)
    scheduled_days = schedules_result.table.withColumnRenamed("feed_date", "date")
    feed_days = winter_df.groupBy(*join_keys).agg(F.count("*").alias("n_delays"))
    feed_days = materialize(
        feed_days.join(
            scheduled_days.withColumn("status", F.lit(COMPLETE)), join_keys, "left"
        ),
        "feed-days",
    )
    write_json_lines(
        feed_days.where(F.isnull("status")), f"{output}/days_without_schedule"
    )
    status_by_date = dict(
        feed_days.groupBy("date")
        .agg(F.coalesce(F.max("status"), F.lit(MISSING)))
        .collect()
    )

    delays = winter_df.join(scheduled_days, join_keys, "semi")
    build_facts = partial(join_facts, versions=versions, weather=weather)
    lookups = (
        hourly_weather(weather),
        versions.trips,
        versions.routes,
        versions.stop_times,
    )
    changes = update_facts(
        spark,
        output,
        status_by_date,
        fingerprint_dates(delays, *lookups),
        lambda _: (delays, build_facts),
    )
    facts_result = _write_date_report(
        spark, changes, output, build_facts(delays).schema
    )
    return replace(
        facts_result,
        report={
            "realtime": stops_result.report,
            "schedule": schedules_result.report,
            **facts_result.report,
        },
    )


@job
def measure_adherence(spark: SparkSession, source: str, output: str) -> Outcome:
    """Compare each scheduled run with the delay log to measure its coverage and its start and end delays.

    Overwrites `run_adherence.parquet`, including unobserved runs, and reports unmatched log row counts by reason.
    """
    versions = ScheduleVersions.read(spark, source)
    calls = materialize(adherence.scheduled_calls(versions), "calls")
    runs = materialize(adherence.scheduled_runs(calls), "runs")
    reports = materialize(
        adherence.assign_reports(read_table(spark, source, DELAY_LOG), runs, calls),
        "reports",
    )
    adherence_df = write_parquet(
        adherence.summarize_runs(runs, reports, versions),
        f"{output}/run_adherence.parquet",
    )
    return Outcome(adherence_df, {"log_rows": count_by(reports, "verdict")})


def read_date_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the last run's report: the `status`, failure `reason` and stored `n_rows` for each `date`."""
    return spark.read.parquet(DATE_REPORT.location(output))


def _write_delays(clean_df: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    stored_df = write_parquet(clean_df, f"{output}/clean_delays.parquet")
    return stored_df, write_parquet(
        filter_winter(stored_df), f"{output}/winter_delays.parquet"
    )


def _write_date_report(
    spark: SparkSession,
    changes: Sequence[DateChange],
    output: str,
    schema: StructType | str,
) -> Outcome:
    """Write the `DATE_REPORT` and return all facts."""

    def to_report_row(change: DateChange) -> tuple:
        reason = (
            "the schedule lacks a table"
            if change.schedule == PARTIAL
            else change.failure
        )
        if change.schedule == MISSING:
            status = "no_schedule"
        else:
            status = (
                "failed"
                if reason
                else "skipped" if change.before == change.after else "written"
            )
        return change.date, status, reason, change.after.n_rows

    result = _write_report(
        spark, list(map(to_report_row, changes)), DATE_REPORT, output
    )
    return replace(result, table=read_parquet(spark, FACTS.location(output), schema))


def _write_report(
    spark: SparkSession, rows: Sequence[tuple], table: TableSchema, output: str
) -> Outcome:
    """Write one row per date and count the rows by `status`."""
    records = [dict(zip(table.columns, row)) for row in rows]
    report_df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(table.ddl)))
    )
    status_counts = dict(Counter(record["status"] for record in records))
    return Outcome(
        write_parquet(report_df.coalesce(1), table.location(output)),
        {"dates": status_counts},
        "failed" in status_counts,
    )


def _collect_as_dicts(small_df: DataFrame) -> list[dict]:
    return [row.asDict() for row in small_df.collect()]
