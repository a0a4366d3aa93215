"""Incrementally refresh the fact table by rewriting only the date partitions whose input has changed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import Self
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.operators.scratch import create_scratch_dir
from tardiline.schemas import (
    DAILY_ROUTES,
    DAILY_STOP_TIMES,
    DAILY_TRIPS,
    DELAY_LOG,
    WEATHER_HOURS,
)
from tardiline.sources.manifest import DatedTable, Manifest
from tardiline.sources.sinks import write_parquet
from tardiline.warehouse.cleaning import winter_delays, exclude_days
from tardiline.warehouse.daily_store import finished_notes, read_dates, write_dates
from tardiline.warehouse.facts import FACTS, hourly_weather, join_facts
from tardiline.warehouse.versions import COMPLETE, MISSING, PARTIAL, ScheduleVersions

# Delays for the requested dates (and possibly others), plus a function that builds facts from any subset of them.
FactSource = tuple[DataFrame, Callable[[DataFrame], DataFrame]]

_SCHEDULE_TABLES = (DAILY_TRIPS, DAILY_ROUTES, DAILY_STOP_TIMES)


@dataclass(frozen=True)
class StoredDate:
    """A date partition's input fingerprint, row count and non-null temperature count. Defaults to no stored data."""

    fingerprint: str | None = None
    n_rows: int = 0
    n_temperature: int = 0

    @classmethod
    def from_note(cls, note: str) -> Self:
        n_rows, n_temperature, fingerprint = note.split("_", 2)
        return cls(fingerprint, int(n_rows), int(n_temperature))

    def note(self) -> str:
        return f"{self.n_rows}_{self.n_temperature}_{self.fingerprint}"


@dataclass(frozen=True)
class DateChange:
    """Refresh result for a date with delays: `schedule` status, state before and after, and any write error."""

    date: date
    schedule: str
    before: StoredDate
    after: StoredDate
    failure: str | None


def update_from_tables(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    cutoff_date: date | None = None,
    zone: str | None = None,
) -> list[DateChange]:
    """Run `update_facts` on the tables in a data directory.

    New files are scanned to index their dates. Already indexed files are read only for dates that need rewriting.
    """
    inputs = [
        DatedTable(DELAY_LOG, partial(winter_delays, zone=zone)),
        DatedTable(WEATHER_HOURS, hourly_weather),
        *(
            DatedTable(table, lambda df: df.withColumnRenamed("feed_date", "date"))
            for table in _SCHEDULE_TABLES
        ),
    ]
    # Keep one manifest per time zone, since the dates a file covers depend on the zone.
    manifest = Manifest.update(
        spark,
        f"{output_dir}/input_manifest/{quote(zone or 'UTC', safe='')}",
        source_dir,
        inputs,
    )
    entries_by_date = {
        day: entry
        for day, entry in manifest.dates().items()
        if DELAY_LOG.name in entry.tables and (cutoff_date is None or day < cutoff_date)
    }

    def get_schedule_status(day: date) -> str:
        present = [
            table.name in entries_by_date[day].tables for table in _SCHEDULE_TABLES
        ]
        return COMPLETE if all(present) else PARTIAL if any(present) else MISSING

    def load_source(stale_dates: Sequence[date]) -> FactSource:
        tables = manifest.read(stale_dates)
        # A local day can overlap the adjacent UTC days.
        required_dates = {
            day + timedelta(offset)
            for day in stale_dates
            for offset in ((-1, 0, 1) if zone else (0,))
        }
        delays = winter_delays(
            exclude_days(
                tables[DELAY_LOG.name], entries_by_date.keys() - required_dates
            ),
            zone=zone,
        )
        versions = ScheduleVersions.of(
            *(tables[table.name] for table in _SCHEDULE_TABLES)
        ).on_dates(list(stale_dates))
        return delays, partial(
            join_facts, versions=versions, weather=tables[WEATHER_HOURS.name]
        )

    fingerprints = {day: entry.fingerprint for day, entry in entries_by_date.items()}
    return update_facts(
        spark,
        output_dir,
        {day: get_schedule_status(day) for day in entries_by_date},
        fingerprints,
        load_source,
    )


def update_facts(
    spark: SparkSession,
    output_dir: str,
    schedule_statuses: Mapping[date, str],
    fingerprints: Mapping[date, str],
    load_source: Callable[[Sequence[date]], FactSource],
) -> list[DateChange]:
    """Write the date partitions that have a complete schedule and a missing or outdated fingerprint.

    A fingerprint is committed only after its partition is fully written, so the next run retries unfinished dates.
    """
    location = FACTS.location(output_dir)

    def read_partition_states() -> dict[date, StoredDate]:
        notes = finished_notes(spark, location)
        return {
            day: StoredDate.from_note(notes[day]) if day in notes else StoredDate()
            for day in sorted(schedule_statuses)
        }

    def build_commit_notes(days: Sequence[date]) -> dict[date, str]:
        counts_df = (
            read_dates(spark, location, days, FACTS.ddl)
            .groupBy("date")
            .agg(F.count("*"), F.count("temperature"))
        )
        return {
            day: StoredDate(fingerprints[day], *counts).note()
            for day, *counts in counts_df.collect()
        }

    before, failures = read_partition_states(), {}
    stale_dates = [
        day
        for day in before
        if schedule_statuses[day] == COMPLETE
        and before[day].fingerprint != fingerprints[day]
    ]
    if stale_dates:
        delays, build_facts = load_source(stale_dates)

        def build_facts_from_staged_delays() -> DataFrame:
            pending_delays = delays.filter(F.col("date").isin(stale_dates))
            return build_facts(
                write_parquet(
                    pending_delays,
                    create_scratch_dir(spark, "pending-delays"),
                    ["date"],
                )
            )

        failures = write_dates(
            build_facts(delays),
            location,
            stale_dates,
            build_commit_notes,
            build_facts_from_staged_delays,
        )
    return [
        DateChange(day, schedule_statuses[day], before[day], after, failures.get(day))
        for day, after in read_partition_states().items()
    ]
