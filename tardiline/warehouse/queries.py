"""Queries over the delay log, daily schedule and weather tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tardiline.operators.scratch import create_scratch_dir
from tardiline.schemas import DAILY_STOP_TIMES, DELAY_LOG, WEATHER_HOURS
from tardiline.sources.sinks import write_parquet
from tardiline.sources.tables import read_table
from tardiline.warehouse.cleaning import (
    parse_delay_log,
    localize_delays,
    winter_delays,
    drop_missing_trip_ids,
)
from tardiline.warehouse.facts import (
    audit_join_matches,
    join_by_sequence,
    build_weighted_facts,
)
from tardiline.warehouse.profiles import (
    count_nulls,
    count_seasons,
    count_trip_stops,
    compute_date_coverage,
    approx_count_trip_stops,
)
from tardiline.warehouse.reports import summarize_delays_by_weather, profile_route_hours
from tardiline.warehouse.versions import ScheduleVersions, cast_stop_times


def distinct_trip_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct (trip, stop) pairs in the delay log."""
    return count_trip_stops(read_table(spark, data_dir, DELAY_LOG))


def distinct_trip_stops_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct (trip, stop) pairs in the cleaned delays, per month and overall."""
    return approx_count_trip_stops(
        drop_missing_trip_ids(parse_delay_log(read_table(spark, data_dir, DELAY_LOG)))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column, before and after dropping delays without a trip ID."""
    return count_nulls(parse_delay_log(read_table(spark, data_dir, DELAY_LOG)))


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delays inside and outside the snow season, before and after the season filter."""
    return count_seasons(
        drop_missing_trip_ids(parse_delay_log(read_table(spark, data_dir, DELAY_LOG)))
    )


def local_time_delays(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Return every logged delay with its local time, date and hour."""
    return localize_delays(read_table(spark, data_dir, DELAY_LOG), zone)


def typed_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the daily stop times to typed columns and flag rows with unparseable values."""
    return cast_stop_times(read_table(spark, data_dir, DAILY_STOP_TIMES))


def schedule_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a schedule version is available for each date with winter delays."""
    return ScheduleVersions.read(spark, data_dir).availability(
        winter_delays(read_table(spark, data_dir, DELAY_LOG))
    )


def schedule_join_by_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich winter delays with the route and distance from the same day's schedule, without join fan-out."""
    versions = ScheduleVersions.read(spark, data_dir)
    delays = versions.joinable(
        winter_delays(read_table(spark, data_dir, DELAY_LOG), "stop_sequence")
    )
    return join_by_sequence(
        delays.select("date", "hod", "trip_id", "stop_id", "stop_sequence", "delay"),
        versions,
    )


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize winter delays by transport mode and by freezing, precipitation and snow cover flags."""
    return summarize_delays_by_weather(
        build_weighted_facts(*_load_fact_inputs(spark, data_dir))
    )


def route_hour_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count winter delays in each severity band by route and hour of day."""
    return profile_route_hours(
        build_weighted_facts(*_load_fact_inputs(spark, data_dir))
    )


def join_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the delays with no schedule or weather match and those that fan out in the join."""
    return audit_join_matches(*_load_fact_inputs(spark, data_dir))


def date_coverage(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Report daily delay, schedule and weather coverage over a date range, by default the full range of the data."""
    delays = drop_missing_trip_ids(
        parse_delay_log(read_table(spark, data_dir, DELAY_LOG))
    )
    weather = read_table(spark, data_dir, WEATHER_HOURS)
    return compute_date_coverage(
        delays, ScheduleVersions.read(spark, data_dir), weather, start, end
    )


def _load_fact_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ScheduleVersions, DataFrame]:
    versions = ScheduleVersions.read(spark, data_dir)
    delays = versions.joinable(winter_delays(read_table(spark, data_dir, DELAY_LOG)))
    return delays, versions, read_table(spark, data_dir, WEATHER_HOURS)
