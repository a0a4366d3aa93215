"""Tests for reading input tables and writing results."""

from datetime import date

import pytest

from tardiline.schemas import DELAY_LOG, JOURNEY_REQUESTS, STOP_EVENTS
from tardiline.sources.sinks import (
    read_parquet,
    replace_partitions,
    write_csv,
    write_parquet,
)
from tardiline.sources.tables import SchemaError, conform_to_schema
from tests.support import assert_same_rows, get_data_file_mtimes, make_df, values

# Synthetic edge cases for CSV writing and parsing.
EDGE_CASE_TEXTS = [
    *(
        "007",
        " padded ",
        "\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        "back\\slash",
        "ends\\",
        "#note",
        "\\N",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "ends\r",
        "\n",
        "\ufeffmark",
        "Åre é \U0001f68c",
        "nul\0",
        "null",
    ),
    *("text", "x" * 70_000, "", None),
]


def test_schema_error_lists_all_mismatches(spark):
    log_df = make_df(spark, DELAY_LOG, []).drop("trip_id")
    with pytest.raises(
        SchemaError,
        match="delay_log: column trip_id is missing; column stop_id is int, not string",
    ):
        conform_to_schema(log_df.withColumn("stop_id", log_df.stop_sequence), DELAY_LOG)


def test_missing_weather_columns_get_defaults_but_nulls_are_preserved(spark):
    events_df = make_df(spark, STOP_EVENTS, [{"event_no": 1}]).drop(
        "state", "temp_c", "is_rain"
    )
    assert values(
        conform_to_schema(events_df, STOP_EVENTS),
        "state",
        "temp_c",
        "wind_ms",
        "is_rain",
    ) == [("clear", 10, None, 0)]


def test_conform_widens_numeric_types_and_ignores_column_case(spark):
    requests_df = make_df(
        spark, JOURNEY_REQUESTS, [{"request_id": 1, "departure_hour": 8}]
    ).drop("dow", "temp_c")
    conformed_df = conform_to_schema(
        requests_df.withColumn("TEMP_C", requests_df.departure_hour), JOURNEY_REQUESTS
    )
    assert conformed_df.dtypes == list(JOURNEY_REQUESTS.columns.items())
    assert values(conformed_df, "temp_c", "dow") == [(8.0, None)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [(text, i / 7, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, None)
    ]
    df = make_df(spark, "text string, number double, last string", rows)
    assert_same_rows(write_csv(df, str(tmp_path / "csv")), df)


def test_replace_partitions_removes_stale_rows(spark, tmp_path):
    ddl, path = "day date, n int", str(tmp_path)
    days = [date(2024, 1, day_of_month) for day_of_month in range(1, 5)]
    write_parquet(make_df(spark, ddl, [(day, 1) for day in days[:3]]), path, ["day"])
    initial_mtimes = get_data_file_mtimes(tmp_path / "day=2024-01-01")
    replace_partitions(
        make_df(spark, ddl, [(days[1], 2)]), path, ["day"], [(day,) for day in days[1:]]
    )
    assert values(read_parquet(spark, path, ddl)) == [(days[0], 1), (days[1], 2)]
    assert get_data_file_mtimes(tmp_path / "day=2024-01-01") == initial_mtimes


@pytest.mark.parametrize("name", ["notes.txt", "parts.csv", "photos/1.jpg"])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, name):
    unrelated_file = tmp_path / "odd [name]" / name
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep")
    for path in (tmp_path / "odd [name]", unrelated_file):
        with pytest.raises(FileExistsError):
            write_parquet(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep"
