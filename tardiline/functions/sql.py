"""DuckDB SQL equivalents of the column functions, used in the SQL versions of each package's queries."""

_ISO_TIME_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)"
    r"(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(?:(\.\d{1,6})\d*)?)?(?:Z|[+-]\d\d:\d\d)?)?$"
)
_LOG_TIME_PATTERN = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_HMS_PATTERN = r"(\d\d?):(\d\d):(\d\d)"


def finite_or_null(number: str) -> str:
    return f"(CASE WHEN isfinite({number}) THEN {number} END)"


def clip(number: str, low: float, high: float) -> str:
    return f"(CASE WHEN {number} < {low} THEN {low} WHEN {number} > {high} THEN {high} ELSE {number} END)::DOUBLE"


def parse_integer(text: str) -> str:
    return rf"(CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN try_cast({text} AS INTEGER) END)"


def parse_decimal(text: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return finite_or_null(
        f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END)"
    )


def parse_log_time(text: str) -> str:
    is_valid = f"regexp_full_match({text}, '{_LOG_TIME_PATTERN}') AND {text} >= '0001'"
    return f"(CASE WHEN {is_valid} THEN try_cast({text} AS TIMESTAMP) END)"


def parse_wall_time(text: str) -> str:
    day, hhmm, second, fraction = (
        f"regexp_extract(trim({text}, ' '), '{_ISO_TIME_PATTERN}', {n})"
        for n in (1, 2, 3, 4)
    )
    time_of_day = f"coalesce(nullif({hhmm}, ''), '00:00') || coalesce(nullif({second}, ''), ':00') || {fraction}"
    return f"(CASE WHEN {day} >= '0001' THEN try_cast({day} || ' ' || {time_of_day} AS TIMESTAMP) END)"


def schedule_seconds(text: str) -> str:
    hours, minutes, seconds = (
        f"try_cast(regexp_extract({text}, '{_HMS_PATTERN}', {n}) AS INT)"
        for n in (1, 2, 3)
    )
    return rf"""coalesce(
        {hours} * 3600 + {minutes} * 60 + {seconds},
        CASE WHEN regexp_full_match({text}, ' *([01]?\d|2[0-3]):[0-5]\d *')
             THEN try_cast(split_part({text}, ':', 1) AS INT) * 3600
                  + try_cast(split_part({text}, ':', 2) AS INT) * 60 END,
        epoch({parse_wall_time(text)}::TIME)::INT)"""


def rush_flag(hour: str) -> str:
    return f"({hour} IN (7, 8, 9, 15, 16, 17, 18))::INT"


def r_squared(label: str, prediction: str) -> str:
    ss_total = f"var_pop({label}) * count({label})"
    return f"(CASE WHEN {ss_total} >= 1e-12 THEN 1 - sum(pow({prediction} - {label}, 2)) / ({ss_total}) END)"
