"""Tests for the streaming queries, including restarts between micro-batches and batch replay."""

import os
import random
from datetime import date
from functools import partial

import pytest

from tardiline.operators.key_ranges import build_key_range_filter
from tardiline.schemas import (
    DAILY_ROUTES,
    DAILY_STOP_TIMES,
    DAILY_TRIPS,
    FEED_SNAPSHOTS,
    JOURNEY_REQUESTS,
    STOP_EVENTS,
    STOP_TIMES,
    TRIPS,
    WEATHER_HOURS,
    TableSchema,
)
from tardiline.streaming import live_stops, priors
from tests import feeds
from tests.support import make_df, collect_stage_metrics, write_test_table, values
from tests.trips import calls, add_event_numbers, make_stop_event

COMPLETION_COLUMNS = (
    "snapshot_path",
    "trip_id",
    "stop_sequence",
    "actual_arrival_delay",
)


class StreamHarness:
    """Writes batches to a stream's input directory and runs the query until all available data is processed."""

    def __init__(self, spark, folder, table, start_stream):
        self.inbox = folder / "inbox"
        self.output = str(folder / "output")
        self.table = table
        self.batches = 0
        self.commits = folder / "output/progress/commits"
        self.start = partial(start_stream, spark, str(self.inbox), self.output)

    def deliver(self, rows):
        write_test_table(self.inbox / str(self.batches), self.table, rows)
        self.catch_up()

    def catch_up(self):
        self.start().awaitTermination()
        self.batches += 1

    def crash_before_commit(self):
        """Simulate a crash just before commit by deleting the last batch's commit markers, then restart the query."""
        for commit_file in self.commits.glob(f"*{self.batches - 1}*"):
            commit_file.unlink()
        for marker_file in self.commits.parents[1].glob(
            f"batches/{self.batches - 1}/*"
        ):
            marker_file.unlink()
        restarted_query = self.start()
        restarted_query.awaitTermination()
        assert restarted_query.recentProgress[0].numInputRows > 0


def sort_by_arrival(rows):
    return sorted(rows, key=lambda row: (row["landed_at"], row["snapshot_path"]))


def test_stop_states_are_independent_of_arrival_order(spark, tmp_path):
    rows = feeds.make_random_snapshots(60, seed=5)
    expected = {}
    for feed_snapshots in feeds.group_snapshots_by_feed(rows):
        for row in feed_snapshots:
            for key, delay in feeds.get_delays_by_stop_key(row).items():
                expected[row["feed"], *key] = (
                    row["snapshot_path"],
                    delay,
                    row is feed_snapshots[-1],
                )

    harness = StreamHarness(
        spark, tmp_path, FEED_SNAPSHOTS, live_stops.stream_stop_states
    )
    harness.deliver(rows[57:])
    harness.deliver(rows[:57])
    harness.crash_before_commit()
    columns = (
        "feed",
        "trip_id",
        "stop_sequence",
        "snapshot_path",
        "actual_arrival_delay",
        "is_live",
    )
    states = values(live_stops.read_stop_states(spark, harness.output), *columns)
    assert states == sorted((*key, *state) for key, state in expected.items())


def test_late_event_splits_segment(spark, tmp_path):
    tables_dir = tmp_path / "tables"
    write_test_table(tables_dir, TRIPS, [("t", "r", "0"), ("u", "r", "0")])
    write_test_table(tables_dir, STOP_TIMES, calls("t", "ABC") + calls("u", "ABC"))
    events = add_event_numbers(
        [
            make_stop_event("t", "A"),
            make_stop_event("t", "C", 16),
            make_stop_event("u", "A"),
            make_stop_event("u", "B", 12),
            make_stop_event("t", "B", 4),
        ]
    )
    harness = StreamHarness(
        spark,
        tmp_path,
        STOP_EVENTS,
        partial(priors.stream_edge_priors, tables=str(tables_dir)),
    )

    def collect_edge_priors():
        priors_df = priors.read_edge_priors(spark, harness.output)
        return values(priors_df, "origin_stop_id", "dest_stop_id", "edge_rate_med", "n")

    harness.deliver(events[:4])
    assert collect_edge_priors() == [("A", "B", 3, 1), ("A", "C", 2, 1)]
    harness.deliver(events[4:])
    harness.crash_before_commit()
    assert collect_edge_priors() == [("A", "B", 2, 2), ("B", "C", 3, 1)]


COUNTERS = TableSchema("counters", {"key": "string", "n": "bigint"})


@pytest.mark.parametrize(
    "keys", [[], [None], ["07", "é", None], [f"{i:02d}" for i in (*range(20), 90, 91)]]
)
def test_key_range_filter_matches_all_keys_with_few_false_positives(spark, keys):
    all_keys_df = make_df(
        spark, "key string", [(None,), ("é",), *((f"{i:02d}",) for i in range(100))]
    )
    range_filter = build_key_range_filter(
        make_df(spark, "key string", [(key,) for key in keys * 2]), "key", most_ranges=4
    )
    matched = set(values(all_keys_df.filter(range_filter), "key"))
    assert (
        matched == set(keys)
        if len(keys) < 4
        else set(keys) <= matched <= {f"{i:02d}" for i in range(92)}
    )


@pytest.mark.parametrize(("n_keys", "n_ranges"), [(256, 128), (5000, 1)])
def test_key_range_filter_falls_back_to_single_range_for_large_key_sets(
    spark, n_keys, n_ranges
):
    keys_df = make_df(
        spark, "key bigint", [(None,), *((10 + 2 * i,) for i in range(n_keys))]
    )
    range_filter = build_key_range_filter(keys_df, "key")
    assert keys_df.filter(range_filter).count() == n_keys + 1
    matched = values(spark.range(20_000).toDF("key").filter(range_filter), "key")
    assert (matched[0], matched[-1], len(matched)) == (
        10,
        8 + 2 * n_keys,
        2 * n_keys - n_ranges,
    )


def test_small_batch_reads_stay_bounded_as_history_grows(spark, tmp_path):
    write_test_table(tmp_path / "tables", TRIPS, [])
    write_test_table(tmp_path / "tables", STOP_TIMES, [])
    harness = StreamHarness(
        spark,
        tmp_path,
        STOP_EVENTS,
        partial(priors.stream_edge_priors, tables=str(tmp_path / "tables")),
    )
    trip_ids = [
        str(number) for number in random.Random(1).sample(range(10**6), 101_000)
    ]

    def measure_rows_read(history_trips):
        harness.deliver(
            add_event_numbers(
                [
                    make_stop_event(trip, stop, delay)
                    for trip in history_trips
                    for delay, stop in enumerate([trip, "hub"])
                ]
            )
        )
        late_events = [
            make_stop_event(history_trips[0], "depot", 8) | {"event_no": 10**7}
        ]
        return sum(
            stage.inputRecords()
            for stage in collect_stage_metrics(
                spark, lambda: harness.deliver(late_events)
            )
        )

    small_history_reads = measure_rows_read(trip_ids[:1000])
    large_history_reads = measure_rows_read(trip_ids[1000:])
    assert large_history_reads < 3 * small_history_reads < 10_000
    priors_df = priors.read_edge_priors(spark, harness.output)
    assert values(priors_df.filter("dest_stop_id = 'depot'"), "edge_rate_med", "n") == [
        (2, 2)
    ]


def test_file_backlog_is_split_into_batches_by_size(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        FEED_SNAPSHOTS,
        partial(live_stops.stream_stop_states, batch_bytes=1),
    )
    for i in range(2):
        write_test_table(
            harness.inbox / str(i),
            FEED_SNAPSHOTS,
            [feeds.make_delay_snapshot(i, {"A": i})],
        )
    harness.catch_up()
    assert len(list(harness.commits.glob("[0-9]"))) == 2
    assert values(
        live_stops.read_stop_states(spark, harness.output), "actual_arrival_delay"
    ) == [1]
