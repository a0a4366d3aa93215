"""Tests for detecting completed stops in parsed snapshots."""

from datetime import date
from itertools import pairwise

import pytest

from tardiline.plans.ingest import backfill_completed_stops
from tardiline.realtime.completions import (
    diff_consecutive_snapshots,
    detect_completions,
)
from tardiline.realtime.updates import get_latest_stop_updates
from tardiline.schemas import FEED_SNAPSHOTS
from tests import feeds
from tests.support import get_data_file_mtimes, make_df, write_test_table, values

COMPLETION_COLUMNS = (
    "snapshot_path",
    "trip_id",
    "stop_sequence",
    "actual_arrival_delay",
)


def collect_completed_stops(spark, snapshots, **options):
    stops_df = detect_completions(make_df(spark, FEED_SNAPSHOTS, snapshots), **options)
    return values(stops_df, "trip_id", "actual_arrival_delay", "reason")


def test_latest_update_overwrites_all_fields(spark):
    duplicates = [
        feeds.entity("A", feeds.update(1, 5, "first")),
        feeds.entity("A", feeds.update(1, None, None)),
    ]
    stops_df = get_latest_stop_updates(
        make_df(spark, FEED_SNAPSHOTS, [feeds.make_snapshot(1, duplicates)])
    )
    assert values(stops_df, "trip_id", "stop_id", "actual_arrival_delay") == [
        ("A", "", None)
    ]


def test_reappearing_stop_completes_again(spark):
    snapshot_delays = [{"A": 10, "B": 20}, {"B": 25}, {"A": 30, "B": 26}, {"B": 27}]
    snapshots = [
        feeds.make_delay_snapshot(i, delays) for i, delays in enumerate(snapshot_delays)
    ]
    assert collect_completed_stops(spark, snapshots) == [
        ("A", 10, "left_feed"),
        ("A", 30, "left_feed"),
    ]


def test_corrupt_snapshot_completes_all_stops_unless_skipped(spark):
    snapshots = [
        feeds.make_delay_snapshot(i, {"A": 10 + i}, corrupt=i == 1) for i in range(3)
    ]
    assert collect_completed_stops(spark, snapshots) == [("A", 10, "left_feed")]
    assert collect_completed_stops(
        spark, snapshots, skip_corrupt=True, close_open=True
    ) == [("A", 12, "end_of_feed")]


@pytest.mark.usefixtures("tiny_blocks")
def test_long_dirty_feeds_match_sequential_replay(spark):
    rows = feeds.make_random_snapshots(700, seed=1)
    rows += [feeds.make_delay_snapshot(i, {"parked": i}, feed="c") for i in range(300)]
    snapshots_df = make_df(spark, FEED_SNAPSHOTS, rows).repartition(7)
    actual = values(detect_completions(snapshots_df), *COMPLETION_COLUMNS)
    assert len(actual) == len(set(actual))
    assert set(actual) == feeds.expected_completions(rows)

    expected_diffs = [
        (
            previous["snapshot_path"],
            current["snapshot_path"],
            len(old - new),
            len(old & new),
            len(new - old),
        )
        for feed in feeds.group_snapshots_by_feed(rows)
        for previous, current in pairwise(feed)
        for old, new in [
            (
                feeds.get_delays_by_stop_key(previous).keys(),
                feeds.get_delays_by_stop_key(current).keys(),
            )
        ]
    ]
    assert values(diff_consecutive_snapshots(snapshots_df).drop("feed")) == sorted(
        expected_diffs
    )


def test_backfills_match_full_run_and_overwrite_only_target_partitions(spark, tmp_path):
    rows = feeds.make_random_snapshots(120, seed=2)
    write_test_table(tmp_path, FEED_SNAPSHOTS, rows)

    def backfill(start, end):
        return backfill_completed_stops(
            spark,
            str(tmp_path),
            str(tmp_path),
            date(2024, 1, start),
            date(2024, 1, end),
        )

    backfill(3, 9)
    backfill(1, 2)
    unaffected_partition = tmp_path / "completed_stops.parquet/detected_on=2024-01-04"
    mtimes_before = get_data_file_mtimes(unaffected_partition)
    actual = values(backfill(2, 3).table, *COMPLETION_COLUMNS)
    assert len(actual) == len(set(actual))
    assert set(actual) == feeds.expected_completions(rows)
    assert get_data_file_mtimes(unaffected_partition) == mtimes_before != {}
