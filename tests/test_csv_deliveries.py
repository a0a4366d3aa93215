"""Tests for ingesting schedule archives, weather files and event batches, using synthetic files and defects."""

import csv
import io
import zipfile
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tardiline.plans import ingest
from tardiline.plans.queries import schedule_archives_to_tables
from tardiline.schemas import DELAY_LOG, RAW_FILES
from tardiline.sources import queries
from tests.feeds import make_zip
from tests.support import (
    connect_duckdb,
    make_df,
    sample_data_dir,
    write_test_table,
    values,
)

SCHEDULE = {
    "trips.txt": "\ufeffroute_id,trip_id,trip_headsign\r\n"
    '01,007,"Old ""Gate"",\r\nnorth"\r\n\r\n02\r\n, x ,,surplus\r\n',
    "routes.txt": "route_id,route_type,Route_ID,feed,odd.name\n01,3,a,b,c\n01,3,a,b,c\n",
    "stop_times.txt": "trip_id,stop_id",
}


def schedule_path(day, feed="007"):
    return f"schedule/GTFS-{feed}-2024-01-{day:02d}.zip"


@pytest.fixture
def schedules(spark, tmp_path):
    nested = {f"gtfs/{name}": text for name, text in SCHEDULE.items()}
    archives = [
        (schedule_path(1), make_zip(SCHEDULE)),
        (schedule_path(2), make_zip(nested)),
        (schedule_path(3), b"PK"),
    ]
    write_test_table(tmp_path / "in", RAW_FILES, archives)
    return str(tmp_path / "in")


def test_schedules_preserve_all_columns_as_strings(spark, schedules, tmp_path):
    result = ingest.store_schedules(spark, schedules, str(tmp_path))
    assert result.report == {
        "statuses": {"stored": 1, "incomplete": 1, "unreadable": 1}
    }
    trips_df = ingest.read_stored_schedules(spark, str(tmp_path))["trips"]
    assert values(trips_df.drop("feed_date")) == [
        ("007", " x ", None, None, None),
        ("007", "007", "01", None, 'Old "Gate",\r\nnorth'),
        ("007", None, "02", None, None),
    ]
    (part_path,) = (tmp_path / "daily_routes.parquet/feed_date=2024-01-01").rglob(
        "part-*"
    )
    routes_file = pq.ParquetFile(part_path)
    assert routes_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert [set(row.values()) for row in routes_file.read().to_pylist()] == [
        {record_no, None, "01", "3", "a", "b", "c"} for record_no in (1, 2)
    ]


def test_rerun_overwrites_only_versions_present_in_input(spark, tmp_path):
    no_trips_zip = make_zip(SCHEDULE | {"trips.txt": "trip_id\n"})
    batches = [
        {schedule_path(1, feed): make_zip(SCHEDULE) for feed in "ab"},
        {schedule_path(1, "a"): no_trips_zip},
    ]
    for batch_id, archives in enumerate(batches):
        write_test_table(tmp_path / str(batch_id), RAW_FILES, archives.items())
        ingest.store_schedules(spark, str(tmp_path / str(batch_id)), str(tmp_path))
    tables = ingest.read_stored_schedules(spark, str(tmp_path))
    assert values(tables["trips"], "feed") == ["b"] * 3
    assert values(tables["routes"], "feed") == ["a", "a", "b", "b"]


def test_sample_schedules_match_stdlib_csv_reader(spark):
    data_dir = sample_data_dir("sf0.01")
    contents = dict(
        connect_duckdb(data_dir)
        .sql("SELECT * FROM raw_files WHERE file_path LIKE 'schedule/%'")
        .fetchall()
    )
    actual_df = schedule_archives_to_tables(spark, data_dir)
    expected = Counter()
    for path, _, feed, day, *_ in (
        queries.archive_listing(spark, data_dir).filter("kind = 'schedule'").collect()
    ):
        try:
            archive = zipfile.ZipFile(io.BytesIO(contents[path]))
            csv_files = {
                name: archive.read(f"{name}.txt")
                for name in ("trips", "routes", "stop_times")
            }
        except (zipfile.BadZipFile, KeyError):
            continue
        for name, csv_bytes in csv_files.items():
            for record in csv.DictReader(
                io.StringIO(csv_bytes.decode("utf-8-sig"), newline="")
            ):
                expected[
                    feed,
                    day,
                    name,
                    *(record.get(column) or None for column in actual_df.columns[3:]),
                ] += 1
    assert Counter(values(actual_df)) == expected


def test_invalid_weather_values_become_null(spark, tmp_path):
    large_csv = "Date,HOD\n" + "".join(f"2024-01-01,{i}\n" for i in range(1, 8193))
    input_files = {
        "weather/a.csv": "HOD,Humidity,Precipitation,Date,Temperature\n+7,80,trace, 2024-01-01 ,-1e1\n\n"
        '7.0,80,"0,4",2024-13-01,NaN\n',
        "weather/long.csv": large_csv,
        "weather/empty.csv": "",
        "weather/a.csv.bak": large_csv,
    }
    write_test_table(
        tmp_path,
        RAW_FILES,
        [(path, text.encode()) for path, text in input_files.items()],
    )
    for _ in range(2):
        result = ingest.convert_weather(spark, str(tmp_path), str(tmp_path / "out"))
    assert result.report == {"n_rows": 8194, "n_undated": 1}
    assert values(
        result.table.filter("file_path = 'weather/a.csv'").drop("file_path")
    ) == [
        (1, date(2024, 1, 1), 7, -10.0, None, None, None),
        (2, None, None, None, None, None, None),
    ]
    assert result.table.filter("record_no = hod").count() == 8192


def test_landing_dir_can_be_used_as_output_dir(spark, tmp_path):
    (tmp_path / "weather").mkdir()
    (tmp_path / "weather/a.csv").write_text("Date,HOD\n2024-01-01,7\n")
    for _ in range(2):
        assert values(
            ingest.convert_weather(spark, str(tmp_path), str(tmp_path)).table, "hod"
        ) == [7]


def test_log_appends_are_idempotent_and_partial_batches_are_ignored(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    batch = [
        {"event_time": "event_time", "trip_id": "trip_id"},
        {"trip_id": "", "stop_id": " 0,\n", "feed_epoch": 0},
    ]
    for batch_name, rows in [("first", batch), ("second", [{}, {}]), ("first", batch)]:
        ingest.append_log_batch(make_df(spark, DELAY_LOG, rows), log_dir, batch_name)
    (tmp_path / "log/batch-cut").mkdir()
    (tmp_path / "log/batch-cut/part-0.csv").write_text("event_time,tr")
    published_df = ingest.publish_delay_log(spark, log_dir, str(tmp_path)).table
    assert values(published_df, "event_time", "trip_id", "stop_id", "feed_epoch") == [
        ("event_time", "trip_id", None, None),
        (None, None, " 0,\n", 0),
        *[(None, None, None, None)] * 2,
    ]
    with pytest.raises(ValueError, match="batch name"):
        ingest.append_log_batch(published_df, log_dir, "../elsewhere")
