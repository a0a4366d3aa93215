"""Column expressions for dates, wall-clock timestamps and schedule times."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardiline.functions.numbers import to_flag

DEFAULT_HOUR = 12
DEFAULT_WEEKDAY = 2
SATURDAY = 5
WINTER_MONTHS = (11, 12, 1, 2, 3, 4)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_LOG_TIME_PATTERN = rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"
_ISO_TIME_PATTERN = rf"\A *({_DATE_PATTERN}(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?|(?= *\z)))(?:Z|[+-]\d\d:\d\d)? *\z"
_HMS_PATTERN = r"\d{1,2}:\d\d:\d\d"
_HM_PATTERN = r"\A *([01]?\d|2[0-3]):[0-5]\d *\z"

# Bounds in epoch seconds: years 1 to 9999 (valid), and 1970 to the start of 2100 (plausible).
_VALID_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
_PLAUSIBLE_EPOCH_RANGE = (0, 4_102_444_800)


def parse_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, allowing surrounding spaces. Returns null if invalid."""
    return F.when(text.rlike(rf"\A *{_DATE_PATTERN} *\z"), text.try_cast("date"))


def parse_log_time(text: Column) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format. Returns null if invalid."""
    return F.when(text.rlike(_LOG_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_wall_time(text: Column) -> Column:
    """Parse an ISO date or datetime as a wall-clock timestamp. A UTC offset is accepted but ignored."""
    return F.nullif(F.regexp_extract(text, _ISO_TIME_PATTERN, 1), F.lit("")).try_cast(
        "timestamp_ntz"
    )


def schedule_seconds(text: Column) -> Column:
    """Parse a schedule time into seconds since midnight.

    Matches `H:MM:SS` anywhere in the string and allows times past 24 hours, as used by overnight trips.
    Falls back to `H:MM` or an ISO timestamp without seconds.
    """
    hhmmss = _time_to_int(F.regexp_substr(text, F.lit(_HMS_PATTERN)))
    hhmm = _time_to_int(text)
    wall_time = parse_wall_time(text)
    return F.coalesce(
        F.floor(hhmmss / 10_000) * 3600
        + F.floor(hhmmss / 100) % 100 * 60
        + hhmmss % 100,
        F.when(text.rlike(_HM_PATTERN), F.floor(hhmm / 100) * 3600 + hhmm % 100 * 60),
        F.hour(wall_time) * 3600 + F.minute(wall_time) * 60,
    ).cast("int")


def _time_to_int(time_str: Column) -> Column:
    return F.replace(time_str, F.lit(":")).try_cast("int")


def utc_time(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC wall-clock timestamp. Returns null outside the years 1 to 9999."""
    return F.when(
        epoch_seconds.between(*_VALID_EPOCH_RANGE), _from_epoch_seconds(epoch_seconds)
    )


def local_time(epoch_seconds: Column, zone: str) -> Column:
    """Convert epoch seconds to wall-clock time in `zone`. Returns null before 1970 or after the start of 2100."""
    local_seconds = F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone)
    )
    return F.when(
        epoch_seconds.between(*_PLAUSIBLE_EPOCH_RANGE),
        _from_epoch_seconds(local_seconds),
    )


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add seconds to a wall-clock timestamp. A date is treated as midnight."""
    return timestamp.cast("timestamp_ntz") + F.expr("INTERVAL 1 SECOND") * seconds


def _from_epoch_seconds(seconds: Column) -> Column:
    return add_seconds(F.expr("DATE '1970-01-01'"), seconds)


def minutes_between(earlier: Column, later: Column) -> Column:
    """Return the fractional minutes between two wall-clock timestamps."""
    return (later - earlier).cast("decimal(18,6)").cast("double") / 60


def is_winter(day: Column) -> Column:
    """Return whether the date is in the snow season (November to April), or null for a null date."""
    return F.month(day).isin(*WINTER_MONTHS)


def rush_flag(hour: Column) -> Column:
    """Return 1 during the morning and afternoon rush hours, otherwise 0."""
    return to_flag(hour.between(7, 9) | hour.between(15, 18))


def weekend_flag(weekday: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0. Weekdays are numbered from Monday = 0."""
    return to_flag(weekday >= SATURDAY)


def calendar_columns(wall_time: Column) -> dict[str, Column]:
    """Derive `hour`, `dow`, `is_weekend` and `is_rush`. A null timestamp defaults to Wednesday noon."""
    hour = F.coalesce(F.hour(wall_time), F.lit(DEFAULT_HOUR))
    weekday = F.coalesce(F.weekday(wall_time), F.lit(DEFAULT_WEEKDAY))
    return {
        "hour": hour,
        "dow": weekday,
        "is_weekend": weekend_flag(weekday),
        "is_rush": rush_flag(hour),
    }
