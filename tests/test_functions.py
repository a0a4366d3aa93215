"""Tests for column expressions against hand-computed values. The malformed strings are synthetic."""

import math
import statistics
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tardiline.functions import delays, draws, geo, numbers, times
from tests.support import make_df, values


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper that checks a function against `cases`, a dict of input (scalar or tuple) to expected output."""

    def assert_cases(func, input_types, cases):
        ddl = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(input_types.split()))
        df = make_df(
            spark, ddl, [case if isinstance(case, tuple) else (case,) for case in cases]
        )
        actual = [
            result for (result,) in df.select(func(*map(F.col, df.columns))).collect()
        ]
        expected = {
            case: pytest.approx(value) if isinstance(value, float) else value
            for case, value in cases.items()
        }
        assert dict(zip(cases, actual)) == expected

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_cases
    spark.conf.unset("spark.sql.ansi.enabled")


def test_non_finite_values_become_null(check):
    check(
        numbers.finite,
        "double",
        {1.5: 1.5, math.nan: None, math.inf: None, -math.inf: None, None: None},
    )


def test_clip_preserves_null(check):
    check(
        lambda x: numbers.clip(x, (0.5, 60.0)),
        "double",
        {-1.0: 0.5, 7.0: 7.0, 61.0: 60.0, None: None},
    )


def test_parse_integer_accepts_only_digits_with_optional_sign(check):
    invalid = dict.fromkeys(["2.0", "2a", "", "\t3", "3\n", "2147483648", "٣", None])
    check(numbers.parse_integer, "string", {"04": 4, " -7 ": -7, "+2": 2, **invalid})


def test_parse_decimal_rejects_non_finite_and_malformed_values(check):
    invalid = dict.fromkeys(
        ["NaN", "Infinity", "812,5", "trace", "1e999", "1d", "0x1p3", ".", "", None]
    )
    check(
        numbers.parse_decimal,
        "string",
        {" 1.5 ": 1.5, "-.5": -0.5, "5.": 5.0, "+1E2": 100.0, **invalid},
    )


def test_parse_date_requires_valid_iso_date(check):
    invalid = dict.fromkeys(
        ["2023-02-29", "2024-1-1", "2024-01-01 00:00", "0000-01-01", None]
    )
    check(times.parse_date, "string", {" 2024-02-29 ": date(2024, 2, 29), **invalid})


def test_parse_log_time_requires_exact_format(check):
    invalid = [
        " 2024-03-10 02:30:00",
        "2024-03-10T02:30:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:60",
    ]
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00\n": None,
        "datetime": None,
    }
    check(times.parse_log_time, "string", cases | dict.fromkeys(invalid))


def test_parse_wall_time_ignores_utc_offset(check):
    cases = {
        "2024-01-01T08:00:00+02:00": datetime(2024, 1, 1, 8),
        " 2024-01-01 08:05Z ": datetime(2024, 1, 1, 8, 5),
        "2024-01-01": datetime(2024, 1, 1),
        "2024-01-01 08:00:00.1234569999": datetime(2024, 1, 1, 8, 0, 0, 123456),
    }
    invalid = [
        "2024-01-01Z",
        "2024-01-01T08",
        "2024-02-30 08:00",
        "2024-01-01 08:00.5",
        "08:00",
        "",
        None,
    ]
    check(times.parse_wall_time, "string", cases | dict.fromkeys(invalid))


def test_schedule_seconds_supports_times_past_midnight(check):
    cases = {
        "7:05:09": 25509,
        "25:10:00": 90600,
        "2024-01-01T08:00:00+02:00": 28800,
        "at 123:99:99 sharp": 23 * 3600 + 99 * 60 + 99,
        " 8:05 ": 29100,
        "2024-01-01T08:05+01:00": 29100,
        "2024-01-01": 0,
    }
    check(
        times.schedule_seconds,
        "string",
        cases | dict.fromkeys(["25:10", "8:60", "x", "", None]),
    )


def test_epoch_converts_to_utc_and_local_time(check):
    check(
        times.utc_time,
        "bigint",
        {
            0: datetime(1970, 1, 1),
            1710037800: datetime(2024, 3, 10, 2, 30),
            2**62: None,
        },
    )
    ambiguous = datetime(2023, 10, 29, 2, 30)
    cases = {
        1698539400: ambiguous,
        1698543000: ambiguous,
        4102444800: datetime(2100, 1, 1, 1),
        -1: None,
        2**62: None,
    }
    check(lambda epoch: times.local_time(epoch, "Europe/Berlin"), "bigint", cases)


def test_minutes_between_ignores_dst(check):
    interval = (datetime(2024, 3, 10, 1, 59), datetime(2024, 3, 10, 3, 0, 0, 600_000))
    check(
        times.minutes_between,
        "timestamp_ntz timestamp_ntz",
        {interval: 61.01, (interval[0], None): None},
    )


def test_is_winter_covers_november_through_april(check):
    cases = {
        date(2024, 4, 30): True,
        date(2024, 5, 1): False,
        date(2023, 10, 31): False,
        date(2023, 11, 1): True,
    }
    check(times.is_winter, "date", cases | {None: None})


def test_calendar_defaults_to_wednesday_noon(check):
    cases = {
        datetime(2024, 1, 6, 7): [7, 5, 1, 1],
        datetime(2024, 1, 1, 19): [19, 0, 0, 0],
        None: [12, 2, 0, 0],
    }
    check(
        lambda timestamp: F.array(*times.calendar_columns(timestamp).values()),
        "timestamp_ntz",
        cases,
    )
    check(
        times.rush_flag,
        "int",
        {6: 0, 7: 1, 9: 1, 10: 0, 14: 0, 15: 1, 18: 1, 19: 0, None: 0},
    )


def test_delay_rate_and_rate_blending(check):
    check(
        delays.delay_rate,
        "double double",
        {(20, 4): 5.0, (1000, 0.5): 300.0, (-500, 2): -60.0, (None, 4): None},
    )
    cases = {0: 6.0, 20: 4.0, 60: 3.0, -20: 6.0, None: 6.0}
    check(
        lambda n: delays.blend_rates(delays.prior_weight(n), F.lit(2.0), F.lit(6.0)),
        "bigint",
        cases,
    )


def test_severity_upper_bounds_are_inclusive(check):
    check(
        delays.severity,
        "double",
        {-5: "LOW", 30: "LOW", 30.1: "MED", 180: "MED", 180.1: "HIGH", None: None},
    )


def test_great_circle_distance(check):
    antipodal_km = math.pi * geo.EARTH_RADIUS_KM
    cases = {
        (0, 0, 0, 1): 111.19508,
        (59, 18, 59, 18): 0.0,
        (8, 0, -8, 180): antipodal_km,
        (0, None, 0, 1): None,
    }
    check(geo.great_circle_km, "double double double double", cases)


def test_standard_normal_is_deterministic_per_key_and_seed(spark):
    def draw_sample(n_partitions, seed):
        return values(
            spark.range(0, 20_000, 1, n_partitions).select(
                draws.standard_normal(seed, "id").alias("z")
            ),
            "z",
        )

    sample = draw_sample(1, seed=1)
    assert statistics.fmean(sample) == pytest.approx(0, abs=0.03)
    assert statistics.pstdev(sample) == pytest.approx(1, abs=0.03)
    assert sample == draw_sample(7, seed=1) != draw_sample(1, seed=2)
