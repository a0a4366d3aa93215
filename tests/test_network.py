"""Tests for scheduled running times and stop ordering."""

import json

from tardiline.network.routes import (
    generate_random_journeys,
    read_stop_lists,
    write_stop_lists,
)
from tests.support import make_df, values
from tests.trips import calls, make_schedule


def test_running_times_are_clipped_after_aggregating(spark):
    stop_times = [
        row
        for trip, end in enumerate([0, 12, 14, 300])
        for row in calls(str(trip), "AB", minutes=[10, end])
    ]
    assert values(make_schedule(spark, stop_times).edge_minutes) == [
        ("r", "0", "A", "B", 3.0, 60.0)
    ]


def test_stop_lists_use_trip_with_highest_sequence_per_direction(spark, tmp_path):
    stop_times = [
        *calls("x", "ABC"),
        *calls("z", "FG", [10, 20]),
        *calls("y", "DED", [9, 10, 20]),
    ]
    stop_times += [
        *calls("back", "BA"),
        *calls("aimless", "AB", [98, 99]),
        *calls("unknown", "AB", [98, 99]),
    ]
    trips = [
        *((trip, "007", "0") for trip in "xyz"),
        ("back", "007", "1"),
        ("aimless", "007", None),
    ]
    stop_lists = make_schedule(spark, stop_times, trips).stop_lists
    assert values(stop_lists) == [
        ("007", "0", "y", ["D", "E", "D"]),
        ("007", "1", "back", ["B", "A"]),
    ]

    write_stop_lists(stop_lists, str(tmp_path))
    (part_file,) = tmp_path.glob("part-*")
    assert json.loads(part_file.read_text()) == {
        "007": {"0": ["D", "E", "D"], "1": ["B", "A"]}
    }
    assert values(read_stop_lists(spark, str(tmp_path))) == values(
        stop_lists.drop("trip_id")
    )


def test_random_journeys_cover_valid_range_and_are_reproducible(spark):
    stops = [str(position) for position in range(10)]
    rows = [
        ("000", "0", stops[:3]),
        *((f"{route:03d}", "0", stops) for route in range(1, 700)),
    ]
    stop_lists = make_df(
        spark, "route_id string, direction_id string, stops array<string>", rows
    )
    journeys = values(generate_random_journeys(stop_lists, 600, seed=7))
    assert [route for route, *_ in journeys] == [
        f"{route:03d}" for route in range(1, 601)
    ]
    valid_spans = {
        (start, hops) for start in range(7) for hops in range(3, 8) if start + hops < 10
    }
    assert {row[3:] for row in journeys} == {
        (start, hops, str(start), str(start + hops)) for start, hops in valid_spans
    }
    assert journeys == values(
        generate_random_journeys(stop_lists.repartition(5), 600, seed=7)
    )
    assert journeys != values(generate_random_journeys(stop_lists, 600, seed=8))
