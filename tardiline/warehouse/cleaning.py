"""Parse and clean the completed-stops log into delay records."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardiline.functions.times import is_winter, local_time, parse_log_time

DELAY_COLUMNS = ("trip_id", "stop_id", "delay", "date", "hod")


def stops_to_delays(stops: DataFrame, timestamp: Column, *keep: str) -> DataFrame:
    """Project completed stops to `DELAY_COLUMNS` and `keep`, with the arrival delay and `timestamp`'s date and hour."""
    return stops.select(
        "trip_id",
        "stop_id",
        F.col("actual_arrival_delay").alias("delay"),
        timestamp.cast("date").alias("date"),
        F.hour(timestamp).alias("hod"),
        *keep,
    )


def select_malformed_rows(log: DataFrame) -> DataFrame:
    """Return log rows whose event time is non-null but unparseable, such as header lines left by a rerun."""
    return log.filter(_is_malformed())


def parse_delay_log(log: DataFrame, *keep: str) -> DataFrame:
    """Convert log rows to delays, dropping malformed rows. A null event time gives a null date."""
    return stops_to_delays(log.filter(~_is_malformed()), _parse_event_time(), *keep)


def drop_missing_trip_ids(delays: DataFrame) -> DataFrame:
    """Clean the delays by dropping rows with a null `trip_id`. Rows with a null `delay` or `stop_id` are kept."""
    return delays.filter(F.col("trip_id").isNotNull())


def filter_winter(delays: DataFrame) -> DataFrame:
    """Keep only the delays in the winter season."""
    return delays.filter(is_winter(F.col("date")))


def winter_delays(log: DataFrame, *keep: str, zone: str | None = None) -> DataFrame:
    """Return the log's clean winter delays, in UTC or the given time `zone`. Rows with malformed times are dropped."""
    timestamp = (
        F.convert_timezone(F.lit("UTC"), F.lit(zone), _parse_event_time())
        if zone
        else _parse_event_time()
    )
    return filter_winter(drop_missing_trip_ids(stops_to_delays(log, timestamp, *keep)))


def exclude_days(log: DataFrame, days: Collection[date]) -> DataFrame:
    """Drop log rows on the given UTC days. Unless `days` is empty, rows with a null event time are dropped too.

    The filter compares the raw string column, so predicate pushdown can skip whole Parquet row groups.
    """
    one_day = timedelta(1)
    event_time = F.col("event_time")
    range_starts = sorted(str(day) for day in days if day - one_day not in days)
    range_ends = sorted(str(day + one_day) for day in days if day + one_day not in days)
    for start, end in zip(range_starts, range_ends):
        log = log.filter((event_time < start) | (event_time >= end))
    return log


def localize_delays(log: DataFrame, zone: str) -> DataFrame:
    """Return every log row's delay with its feed timestamp converted to the local time, date and hour in `zone`."""
    local_timestamp = F.col("local_time")
    return log.select(
        "trip_id",
        "stop_id",
        F.col("actual_arrival_delay").alias("delay"),
        "feed_epoch",
        local_time(F.col("feed_epoch"), zone).alias("local_time"),
    ).withColumns(
        {
            "local_date": local_timestamp.cast("date"),
            "local_hod": F.hour(local_timestamp),
        }
    )


def _parse_event_time() -> Column:
    return parse_log_time(F.col("event_time"))


def _is_malformed() -> Column:
    return F.col("event_time").isNotNull() & _parse_event_time().isNull()
