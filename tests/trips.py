"""Helpers for building synthetic schedules and stop events."""

from tardiline.network.schedule import Schedule
from tardiline.network.timetable import parse_stop_times
from tardiline.schemas import STOP_EVENTS, STOP_TIMES, TRIPS
from tardiline.segments.records import TripRecords
from tests.support import make_df


def calls(trip_id, stop_ids, sequences=None, minutes=None):
    """Build stop_times rows for a trip. By default, sequences start at 1 and stops are four minutes apart."""
    sequences = sequences or range(1, len(stop_ids) + 1)
    scheduled_times = [
        f"{8 + minute // 60}:{minute % 60:02d}:00"
        for minute in minutes or range(0, 4 * len(stop_ids), 4)
    ]
    return [
        (trip_id, stop_id, sequence, time, time)
        for stop_id, sequence, time in zip(stop_ids, sequences, scheduled_times)
    ]


def make_stop_event(trip_id, stop_id, delay=0, time=None):
    delays = {"arrival_delay_sec": delay, "departure_delay_sec": delay}
    return {"trip_id": trip_id, "stop_id": stop_id, "event_time": time, **delays}


def add_event_numbers(events):
    return [event | {"event_no": event_no} for event_no, event in enumerate(events)]


def make_schedule(spark, stop_times, trips=None):
    """Build a Schedule. If `trips` is omitted, every trip is assigned to route "r", direction 0."""
    trips = trips or [
        (trip_id, "r", "0") for trip_id in sorted({row[0] for row in stop_times})
    ]
    return Schedule(
        make_df(spark, TRIPS, trips),
        parse_stop_times(make_df(spark, STOP_TIMES, stop_times)),
    )


def make_trip_records(spark, events, stop_times, trips=None):
    return TripRecords(
        make_df(spark, STOP_EVENTS, add_event_numbers(events)),
        make_schedule(spark, stop_times, trips),
    )
