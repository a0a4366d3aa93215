"""Tests for cleaning, the daily join and restart behavior, using a synthetic log with deliberately invalid rows."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from tardiline.plans import warehouse
from tardiline.schemas import (
    DAILY_ROUTES,
    DAILY_STOP_TIMES,
    DAILY_TRIPS,
    DELAY_LOG,
    RAW_FILES,
    WEATHER_HOURS,
)
from tardiline.warehouse import queries
from tardiline.warehouse.cleaning import exclude_days
from tardiline.warehouse.sql import WINTER_CTES
from tests.feeds import NEW_YEAR_EPOCH, encode_feed_message, make_zip
from tests.support import (
    get_data_file_mtimes,
    connect_duckdb,
    physical_plan,
    sample_data_dir,
    write_test_table,
    values,
)


def day(day_of_month):
    return date(2024, 1, day_of_month)


def logged(event_time, trip_id, stop_id="loop", sequence=1, delay=60):
    return event_time, trip_id, sequence, stop_id, delay


@pytest.fixture
def source(spark, tmp_path):
    input_dir = tmp_path / "in"
    log_rows = [
        logged("2024-01-01 08:00:00", "t1", sequence=3),
        logged("2024-01-01 09:00:00", "unknown", delay=None),
        logged("2024-01-02 00:11:00", "night", "depot"),
        logged("2024-01-03 08:00:00", "t1"),
        logged("2024-01-04 08:00:00", "t1"),
        logged("2024-05-01 08:00:00", "t1"),
        logged("2024-01-01 08:00:00", None),
        logged(None, ""),
        logged("event_time", "trip_id"),
    ]
    stop_times = [
        (day(1), "t1", "1", "loop", "07:40:00", "07:40:00", "0"),
        (day(1), "t1", " 03", "loop", "07:59:00", "07:59:00", "900.5"),
        (day(1), "night", "1", "depot", "24:10:00", "24:10:00", "0"),
        (day(2), "night", "1", "depot", "24:10:00", "24:10:00", "7"),
    ]
    write_test_table(input_dir, DELAY_LOG, log_rows)
    write_test_table(input_dir, DAILY_STOP_TIMES, stop_times)
    write_test_table(
        input_dir, DAILY_TRIPS, [(day(n), "t1", f"r{n}", "0") for n in (1, 2, 3)]
    )
    write_test_table(
        input_dir, DAILY_ROUTES, [(day(n), 1, "r1", "One", "700") for n in (1, 2, 3)]
    )
    write_test_table(
        input_dir, WEATHER_HOURS, [(day(1), 8, -2.0, 0.4, 12.0, float("nan"))]
    )
    return str(input_dir)


def test_cleaning_quarantines_invalid_rows_and_reports_counts(spark, source, tmp_path):
    for _ in range(2):
        result = warehouse.clean_history(spark, source, str(tmp_path))
    assert values(result.table, "date") == [day(1), day(1), day(2), day(3), day(4)]
    assert values(
        spark.read.parquet(str(tmp_path / "quarantine.parquet")), "event_time"
    ) == ["event_time"]
    assert {"stage": "clean", "n_rows": 7, "may_oct": 1, "nov_apr": 5} in result.report[
        "seasons"
    ]
    assert {
        "stage": "before",
        "column_name": "trip_id",
        "n_null": 1,
        "n_rows": 8,
    } in result.report["nulls"]


def test_restart_writes_only_missing_partitions(spark, source, tmp_path):
    output_dir = str(tmp_path)
    facts_dir = tmp_path / "delay_facts.parquet"
    warehouse.build_daily_facts(spark, source, output_dir, before=day(2))
    initial_mtimes = get_data_file_mtimes(facts_dir)
    (facts_dir / "date=2024-01-02").mkdir()
    (facts_dir / "date=2024-01-02/part-cut.parquet").write_bytes(b"PAR1")

    result = warehouse.build_daily_facts(spark, source, output_dir)
    assert values(
        warehouse.read_date_report(spark, output_dir), "date", "status", "n_rows"
    ) == [
        (day(1), "skipped", 3),
        (day(2), "written", 1),
        (day(3), "failed", 0),
        (day(4), "no_schedule", 0),
    ]
    assert values(result.table) == [
        (day(1), 8, "t1", "loop", 60, "r1", "700", "0", "0", -2.0, 0.4, 12.0, None),
        (day(1), 8, "t1", "loop", 60, "r1", "700", "0", "900.5", -2.0, 0.4, 12.0, None),
        (day(1), 9, "unknown", "loop", *[None] * 9),
        (day(2), 0, "night", "depot", 60, None, None, None, "7", *[None] * 4),
    ]
    restart_mtimes = get_data_file_mtimes(facts_dir)
    assert initial_mtimes.items() < restart_mtimes.items()
    assert {
        pq.read_metadata(facts_dir / part).row_group(0).column(0).compression
        for part in restart_mtimes
    } == {"ZSTD"}

    assert (
        warehouse.build_daily_facts(spark, source, output_dir).report["dates"][
            "skipped"
        ]
        == 2
    )
    assert get_data_file_mtimes(facts_dir) == restart_mtimes


def test_time_zone_assigns_delays_to_local_date(spark, source, tmp_path):
    facts_df = warehouse.build_daily_facts(
        spark, source, str(tmp_path), zone="Atlantic/Azores"
    ).table
    assert values(
        facts_df.filter("trip_id = 'night'"), "date", "hod", "shape_dist_traveled"
    ) == [(day(1), 23, "0")]


def test_dates_with_new_log_rows_are_reprocessed(spark, source, tmp_path):
    log_rows = [logged("2024-01-01 08:00:00", "a"), logged("2024-01-02 08:00:00", "b")]
    for rows in (log_rows, [*log_rows, logged("2024-01-02 09:00:00", "c")]):
        write_test_table(tmp_path / "in", DELAY_LOG, rows)
        result = warehouse.build_daily_facts(spark, source, str(tmp_path))
    assert values(result.table, "trip_id") == ["a", "b", "c"]
    assert result.report == {"dates": {"skipped": 1, "written": 1}}


def test_exclude_days_pushes_filter_down_to_scan(spark, source):
    remaining_df = exclude_days(
        spark.read.parquet(DELAY_LOG.location(source)), {day(1), day(2), day(4)}
    )
    assert [event_time[:10] for event_time in values(remaining_df, "event_time")] == [
        "2024-01-03",
        "2024-05-01",
        "event_time",
    ]
    assert (
        "Or(LessThan(event_time,2024-01-01),GreaterThanOrEqual(event_time,2024-01-03))"
        in physical_plan(remaining_df)
    )


def test_incremental_build_matches_full_build(spark, tmp_path):
    def make_realtime_zip(day_of_month, *snapshots):
        epoch = NEW_YEAR_EPOCH + 86_400 * (day_of_month - 1)
        return make_zip(
            {
                f"{i}.pb": encode_feed_message(epoch, delays)
                for i, delays in enumerate(snapshots)
            }
        )

    schedule_zip = make_zip(
        {"trips.txt": "trip_id,route_id\nA,r\n", "routes.txt": "", "stop_times.txt": ""}
    )
    first_batch = {
        "realtime/a-TripUpdates-2024-01-01.zip": make_realtime_zip(1, {"A": 1}, {}),
        "realtime/a-TripUpdates-2024-01-02.zip": make_realtime_zip(
            2, {"A": 2, "B": 3}, {"B": 3}
        ),
        "realtime/b-TripUpdates-2024-01-02.zip": make_realtime_zip(2, {"A": 4}, {}),
        **{f"schedule/GTFS-a-2024-01-0{n}.zip": schedule_zip for n in (1, 2)},
    }
    second_batch = {
        "realtime/a-TripUpdates-2024-01-03.zip": make_realtime_zip(3, {}),
        "schedule/GTFS-b-2024-01-02.zip": schedule_zip,
    }
    input_dir = tmp_path / "in"
    unchanged_partition = tmp_path / "out/delay_facts.parquet/date=2024-01-01"
    write_test_table(input_dir, WEATHER_HOURS, [])
    write_test_table(input_dir, RAW_FILES, first_batch.items())
    assert values(
        warehouse.build_warehouse(spark, str(input_dir), str(tmp_path / "out")).table,
        "delay",
    ) == [1, 2]
    initial_mtimes = get_data_file_mtimes(unchanged_partition)

    write_test_table(input_dir, RAW_FILES, (first_batch | second_batch).items())
    facts_df = warehouse.build_warehouse(
        spark, str(input_dir), str(tmp_path / "out")
    ).table
    assert values(facts_df, "delay", "feed", "route_id") == [
        (1, "a", "r"),
        (2, "a", "r"),
        (3, "a", None),
        (4, "b", "r"),
    ]
    assert get_data_file_mtimes(unchanged_partition) == initial_mtimes


def test_coverage_includes_delay_dates_outside_schedule_range(spark, source, tmp_path):
    event_dates = ("1970-01-01", "2023-12-31", day(1), day(4))
    write_test_table(
        tmp_path / "in",
        DELAY_LOG,
        [logged(f"{event_date} 08:00:00", "t") for event_date in event_dates],
    )
    write_test_table(
        tmp_path / "in",
        WEATHER_HOURS,
        [(day(n), hour) for n in (1, 2) for hour in range(24)],
    )
    assert values(
        queries.date_coverage(spark, source),
        "date",
        "n_delays",
        "status",
        "status_total",
    ) == [
        (date(2023, 12, 31), 1, "no_schedule+no_weather", 2),
        (day(1), 1, "ready", 1),
        (day(2), 0, "no_delays", 1),
        (day(3), 0, "no_delays+no_schedule+no_weather", 1),
        (day(4), 1, "no_schedule+no_weather", 2),
    ]
    assert values(queries.date_coverage(spark, source, day(4), day(6)), "date") == [
        day(4),
        day(5),
        day(6),
    ]
    assert queries.date_coverage(spark, source, day(6), day(4)).isEmpty()


def test_adherence_compares_scheduled_runs_with_delay_log(spark, source, tmp_path):
    result = warehouse.measure_adherence(spark, source, str(tmp_path))
    assert values(result.table) == [
        (day(1), "night", None, None, 1, 1, 1, None, 60),
        (day(1), "t1", "r1", "0", 2, 1, 1, None, 60),
        (day(2), "night", None, None, 1, 0, 0, None, None),
    ]
    assert result.report == {
        "log_rows": {
            "counted": 2,
            "unreadable_time": 2,
            "no_trip": 1,
            "no_run_nearby": 4,
        }
    }


def test_join_by_sequence_distinguishes_repeated_stop_visits(spark, source):
    joined_df = queries.schedule_join_by_sequence(spark, source)
    assert values(joined_df, "trip_id", "shape_dist_traveled") == [
        ("night", 7.0),
        ("t1", 900.5),
        ("unknown", None),
    ]


def test_each_feed_is_joined_to_its_own_schedule(spark, tmp_path):
    def make_schedule_files(route_id):
        return {
            "trips.txt": f"trip_id,route_id\nA,{route_id}\n",
            "routes.txt": "route_id,route_type\nred,3\n",
            "stop_times.txt": "trip_id,stop_id\n",
        }

    realtime_zip = make_zip(
        {"1.pb": encode_feed_message(NEW_YEAR_EPOCH, {"A": 5, "": 6}), "2.pb": b""}
    )
    raw_files = {
        f"realtime/{feed}-TripUpdates-2024-01-01.zip": realtime_zip
        for feed in ("01", "b", "c")
    }
    raw_files["schedule/GTFS-01-2024-01-01.zip"] = make_zip(make_schedule_files("red"))
    raw_files["schedule/GTFS-b-2024-01-01.zip"] = make_zip(make_schedule_files("blue"))
    raw_files["schedule/GTFS-c-2024-01-02.zip"] = make_zip(make_schedule_files("green"))
    write_test_table(tmp_path / "in", RAW_FILES, raw_files.items())
    write_test_table(tmp_path / "in", WEATHER_HOURS, [(day(1), 0, -2.0)])

    for status in ("written", "skipped"):
        result = warehouse.build_warehouse(spark, str(tmp_path / "in"), str(tmp_path))
        assert result.report["dates"] == {status: 1}
        assert values(
            result.table, "feed", "delay", "route_id", "route_type", "temperature"
        ) == [
            ("01", 5, "red", "3", -2.0),
            ("b", 5, "blue", None, -2.0),
        ]
    assert values(spark.read.json(str(tmp_path / "days_without_schedule")), "feed") == [
        "c"
    ]


def test_approx_distinct_trip_stop_counts_are_within_tolerance(spark):
    data_dir = sample_data_dir("sf0.01")
    exact_counts = connect_duckdb(data_dir).sql(
        f"""WITH {WINTER_CTES},
        periods AS (SELECT *, unnest([coalesce(strftime(date, '%Y-%m'), 'undated'), 'all']) AS period FROM clean)
        SELECT period, count(*), count(DISTINCT [trip_id, stop_id]) FROM periods GROUP BY ALL ORDER BY ALL"""
    )
    expected = [
        (period, n_rows, pytest.approx(n_pairs, rel=0.05, abs=2))
        for period, n_rows, n_pairs in exact_counts.fetchall()
    ]
    assert values(queries.distinct_trip_stops_approx(spark, data_dir)) == expected
