"""Synthetic town dataset with known ground-truth delay rates."""

import json
import math
import random
from datetime import date, datetime, timedelta

from tardiline import schemas
from tests.support import write_test_table
from tests.trips import calls, add_event_numbers, make_stop_event

# Delay rate (seconds per minute) after each stop on the town's only route, and the additional rate in snow.
RATES_BY_STOP = {"01": 2, "02": 10, "03": -3}
SNOW_EFFECT = 6
STOPS = [*RATES_BY_STOP, "04"]
SEGMENT_MINUTES = 4
N_TRIPS = 120


def simulate_trip(day_offset, rng):
    """Yield stop events for the trip that runs on day `day_offset`. Odd offsets have snow."""
    is_snow, delay = day_offset % 2, 0
    for stop_index, stop_id in enumerate(STOPS):
        event_time = datetime(2024, 1, 1, 8) + timedelta(
            days=day_offset, minutes=SEGMENT_MINUTES * stop_index
        )
        weather = {
            "state": "snow" if is_snow else "clear",
            "is_snow": is_snow,
            "is_rain": 0,
        }
        yield make_stop_event(
            f"{day_offset:03d}", stop_id, delay, str(event_time)
        ) | weather
        delay += round(
            SEGMENT_MINUTES
            * (
                RATES_BY_STOP.get(stop_id, 0)
                + SNOW_EFFECT * is_snow
                + rng.gauss(0, 0.5)
            )
        )


def write_town_dataset(data_dir):
    rng = random.Random(6)
    events = [
        event
        for day_offset in range(N_TRIPS)
        for event in simulate_trip(day_offset, rng)
    ]
    holdout_events = [
        event
        for day_offset in range(N_TRIPS, N_TRIPS + 8)
        for event in simulate_trip(day_offset, rng)
    ]
    edge_case_events = [
        make_stop_event(None, "01"),
        make_stop_event("stray", None, time="soon"),
        make_stop_event("stray", "02", math.nan),
        events[3],
    ]
    trip_ids = [f"{day_offset:03d}" for day_offset in range(N_TRIPS + 8)]
    write_test_table(
        data_dir, schemas.STOP_EVENTS, add_event_numbers(events + edge_case_events)
    )
    write_test_table(
        data_dir, schemas.TRIPS, [(trip_id, "007", "0") for trip_id in trip_ids]
    )
    write_test_table(
        data_dir,
        schemas.STOP_TIMES,
        [row for trip_id in trip_ids for row in calls(trip_id, STOPS)],
    )
    write_test_table(
        data_dir,
        schemas.STOPS,
        [
            (stop_id, f"Stop {stop_id}", None, None, line_no)
            for line_no, stop_id in enumerate(STOPS)
        ],
    )

    journeys = [
        ("01", "04", "snow"),
        ("01", "04", "snow"),
        ("01", "04", "clear"),
        ("02", "03", "hail"),
    ]
    journeys += [("04", "01", "snow"), ("02", "03", None)]
    requests = [
        (request_id, "007", *endpoints, 8, state, 0, 3, 8)
        for request_id, (*endpoints, state) in enumerate(journeys)
    ]
    write_test_table(data_dir, schemas.JOURNEY_REQUESTS, requests)

    payload = {
        "route": "7",
        "start_stop": "Stop 01",
        "dest_stop": "Stop 03",
        "departure_time": "2024-01-02T08:00",
    }
    payload |= {
        "weather_state": "snow",
        "temp_c": "0",
        "wind_ms": "3",
        "visibility_km": "8",
    }
    header, *lines = (
        ",".join(map(str, fields))
        for fields in (holdout_events[0], *(event.values() for event in holdout_events))
    )
    raw_files = {
        "requests/good.json": json.dumps(payload),
        "requests/torn.json": json.dumps(payload)[:40],
        "events/1.csv": "\n".join([header, *lines[:6]]),
        "events/2.csv": "\n".join([header, *lines[6:]]),
    }
    write_test_table(
        data_dir,
        schemas.RAW_FILES,
        [(path, text.encode()) for path, text in raw_files.items()],
    )

    days = [date(2024, 1, 1) + timedelta(day_offset) for day_offset in range(N_TRIPS)]
    log_rows = [
        (
            event["event_time"],
            "daily",
            int(event["stop_id"]),
            event["stop_id"],
            delay,
            None,
            delay,
        )
        for event in events + events[:9]
        for delay in [event["arrival_delay_sec"]]
    ]
    stop_times = [
        (trip_id, str(sequence), stop_id, *times)
        for trip_id, stop_id, sequence, *times in calls("daily", STOPS)
    ]
    write_test_table(
        data_dir,
        schemas.DELAY_LOG,
        [*log_rows, ("event_time", "trip_id"), (None, "daily", 1, "01")],
    )
    write_test_table(
        data_dir,
        schemas.DAILY_STOP_TIMES,
        [(day, *stop_time) for day in days for stop_time in stop_times],
    )
    write_test_table(
        data_dir, schemas.DAILY_TRIPS, [(day, "daily", "007", "0") for day in days]
    )
    write_test_table(
        data_dir, schemas.DAILY_ROUTES, [(day, 1, "007", "7", "3") for day in days]
    )
    write_test_table(
        data_dir,
        schemas.WEATHER_HOURS,
        [(day, 8, -1, day_offset % 2, 0, 3) for day_offset, day in enumerate(days)],
    )
