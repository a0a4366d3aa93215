"""Tests for segments, segment features and edge priors."""

from collections import defaultdict

import pytest

from tardiline.network.sql import EDGE
from tardiline.schemas import STOPS
from tardiline.segments import features, queries
from tardiline.segments.priors import compute_segment_rates
from tardiline.segments.sql import SEGMENT_CTES
from tests.support import connect_duckdb, make_df, sample_data_dir, values
from tests.trips import calls, make_trip_records, make_stop_event


def test_events_are_paired_by_sequence_then_log_order(spark):
    events = [
        make_stop_event("t", "C", 5000),
        make_stop_event("t", "?", 1),
        make_stop_event("t", "A", 10),
        make_stop_event("t", "A", 20),
        make_stop_event("lone", "A"),
    ]
    segments = make_trip_records(
        spark,
        [*events, make_stop_event(None, "A"), make_stop_event(None, "B")],
        calls("t", "ABC"),
    ).segments()
    columns = (
        "segment_no",
        "origin_stop_id",
        "dest_stop_id",
        "inc_delay_sec",
        "lag1_inc_sec",
        "origin_dep_delay_sec",
    )
    assert values(segments, *columns) == [
        (1, "A", "A", 10, 0, 10),
        (2, "A", "C", 4980, 10, 20),
        (3, "C", "?", -4999, 1800, 1800),
    ]


def test_target_and_prior_rates_differ_for_skipped_stop(spark):
    stop_times = [
        *calls("skips", "ABC", minutes=[0, 4, 10]),
        *calls("gaps", "ABD", [10, 20, 30], [0, 6, 9]),
    ]
    events = [make_stop_event("skips", "A"), make_stop_event("skips", "C", 20)]
    events += [
        make_stop_event("gaps", "A"),
        make_stop_event("gaps", "B", 10),
        make_stop_event("gaps", "?", 17),
    ]
    segments = make_trip_records(spark, events, stop_times).stored_segments
    assert values(
        segments, "dest_stop_id", "hop_source", "sched_hop_min", features.TARGET
    ) == [
        ("?", "default", 3.5, 2),
        ("B", "edge", 5, 2),
        ("C", "schedule", 4, 5),
    ]
    assert ("C", 2) in values(compute_segment_rates(segments), "dest_stop_id", "rate")


def test_headway_by_trip_and_by_route(spark):
    departures = {
        "1": "2024-01-01 08:00:00",
        "2": "2024-01-01T08:00:30",
        "3": "2024-01-01 11:00",
        "4": "soon",
    }
    events = [
        make_stop_event(trip, stop, time=time)
        for trip, time in departures.items()
        for stop in "AB"
    ]
    segments = make_trip_records(
        spark, events, [row for trip in departures for row in calls(trip, "AB")]
    ).segments()
    for partition_key, expected in [
        (features.TRIP_HEADWAY_KEY, [10, 10, 10, 10]),
        (features.ROUTE_HEADWAY_KEY, [10, 1, 120, 10]),
    ]:
        assert values(
            features.with_headway(segments, partition_key), "trip_id", "headway_min"
        ) == list(zip("1234", expected))


def test_historical_mean_rate_by_hour_and_by_time(spark):
    minutes = {"1": 1, "2": 2, "3": 3, "4": 4, "5": 5, "6": 9, "7": 9}
    events = [
        make_stop_event(trip, stop, delay, f"2024-01-01 08:0{minute}")
        for trip, minute in minutes.items()
        for stop, delay in [("A", 0), ("B", 4 * int(trip))]
    ]
    segments = make_trip_records(
        spark, events, [row for trip in minutes for row in calls(trip, "AB")]
    ).stored_segments

    def collect_historical_means(add_history):
        return [
            mean
            for _, mean in values(
                add_history(segments), "trip_id", "edge_hist_rate_mean"
            )
        ]

    assert collect_historical_means(features.with_history_by_hour) == [
        4,
        4,
        4,
        4,
        4,
        3,
        3.5,
    ]
    assert collect_historical_means(features.with_history_by_time) == [
        None,
        None,
        None,
        None,
        None,
        3,
        3,
    ]


def test_distance_without_coordinates(spark):
    stops = [
        ("A", "", 0, 0, 1),
        ("B", "", 0, 1, 2),
        ("no-lat", "", float("nan"), 0, 3),
        ("no-lon", "", 0, None, 4),
    ]
    destinations = ["B", "no-lat", "no-lon", "unknown", None]
    segments = make_df(
        spark,
        "origin_stop_id string, dest_stop_id string",
        [("A", dest) for dest in destinations],
    )
    distances = values(
        features.with_distance(segments, make_df(spark, STOPS, stops)),
        "dest_stop_id",
        "distance_km",
    )
    assert distances == list(
        zip(destinations, [pytest.approx(111.19508), 0.5, None, 0.5, 0.5])
    )


def is_approx_median(estimate, rates, rank_error):
    limit = (0.5 + rank_error) * len(rates)
    return (
        max(
            sum(rate < estimate - 1e-9 for rate in rates),
            sum(rate > estimate + 1e-9 for rate in rates),
        )
        <= limit
    )


def test_approximate_medians_are_within_rank_error(spark):
    data_dir = sample_data_dir("sf0.01")
    rates_by_edge = defaultdict(list)
    for *edge, rate in (
        connect_duckdb(data_dir)
        .sql(f"WITH {SEGMENT_CTES} SELECT {EDGE}, rate FROM segments")
        .fetchall()
    ):
        rates_by_edge[tuple(edge)].append(rate)

    estimates = values(queries.edge_rate_baseline_approx(spark, data_dir))
    assert {row[:4]: row[-1] for row in estimates} == {
        edge: len(rates) for edge, rates in rates_by_edge.items()
    }
    for *edge, estimate, mean, _ in estimates:
        non_null_rates = [
            rate for rate in rates_by_edge[tuple(edge)] if rate is not None
        ]
        assert is_approx_median(estimate, non_null_rates, 0.01)
        assert mean == (
            pytest.approx(sum(non_null_rates) / len(non_null_rates), abs=1e-9)
            if non_null_rates
            else None
        )

    non_null_rates = [
        rate for rates in rates_by_edge.values() for rate in rates if rate is not None
    ]
    n_rates, estimate = queries.global_rate_median_approx(spark, data_dir).first()
    assert n_rates == len(non_null_rates)
    assert is_approx_median(estimate, non_null_rates, 0.001)


def test_sample_is_distinct_subset_of_segments(spark):
    sample_df = queries.sample_segments(spark, sample_data_dir("sf0.001"))
    sampled_rows = set(values(sample_df))
    assert len(sampled_rows) == 300
    assert sampled_rows < set(
        values(
            queries.observed_segments(spark, sample_data_dir("sf0.001")),
            *sample_df.columns,
        )
    )
