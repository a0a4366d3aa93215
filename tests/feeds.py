"""Synthetic realtime feeds and archives, with plain Python reference implementations for the expected results."""

import io
import random
import warnings
import zipfile
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

NEW_YEAR_EPOCH = 1_704_067_200


def update(stop_sequence, delay=None, stop_id="s"):
    return {
        "stop_sequence": stop_sequence,
        "stop_id": stop_id,
        "arrival": {"delay": delay},
    }


def entity(trip_id, *updates):
    return {"trip_update": {"trip_id": trip_id, "stop_time_updates": list(updates)}}


def make_snapshot(
    number, entities, feed="a", day=date(2024, 1, 1), corrupt=False, landed=None
):
    return {
        "snapshot_path": f"{feed}/{number:04d}.pb",
        "feed": feed,
        "feed_date": day,
        "landed_at": datetime(2024, 1, 1)
        + timedelta(minutes=number if landed is None else landed),
        "is_corrupt": corrupt,
        "feed_epoch": NEW_YEAR_EPOCH + number,
        "entities": entities,
    }


def make_delay_snapshot(number, delays, **options):
    """Build a snapshot with one stop time update per trip."""
    return make_snapshot(
        number,
        [entity(trip_id, update(1, delay)) for trip_id, delay in delays.items()],
        **options,
    )


def make_random_snapshots(count, seed):
    """Generate two feeds with duplicate, null and reappearing keys, and corrupt, empty and late-arriving snapshots."""
    rng = random.Random(seed)

    def make_random_entity():
        updates = [
            update(rng.choice([None, 0, 1, 2]), rng.choice([None, -5, 7, 60]))
            for _ in range(3)
        ]
        populated = entity(rng.choice([None, "", "t1", "T1"]), *updates, None)
        return rng.choice(
            [
                populated,
                populated,
                populated,
                None,
                {"trip_update": None},
                {"trip_update": {"trip_id": "t1"}},
            ]
        )

    return [
        make_snapshot(
            number,
            (
                [make_random_entity() for _ in range(rng.randrange(6))]
                if rng.random() < 0.95
                else None
            ),
            feed="a" if number % 5 else "b",
            day=date(2024, 1, 1) + timedelta(days=number * 6 // count),
            corrupt=rng.random() < 0.05,
            landed=number + rng.choice([0, 0, 0, 0, 7, count // 2]),
        )
        for number in range(count)
    ]


def get_delays_by_stop_key(snapshot):
    """Return a snapshot's arrival delays keyed by (trip ID, stop sequence)."""
    delays = {}
    for feed_entity in [] if snapshot["is_corrupt"] else snapshot["entities"] or []:
        trip = (feed_entity or {}).get("trip_update") or {}
        for stop in filter(None, trip.get("stop_time_updates") or []):
            delays[trip.get("trip_id") or "", stop["stop_sequence"] or 0] = (
                stop["arrival"] or {}
            ).get("delay")
    return delays


def group_snapshots_by_feed(snapshots):
    """Return one list of snapshots per feed, sorted by date and path."""
    sorted_snapshots = sorted(
        snapshots, key=lambda row: (row["feed"], row["feed_date"], row["snapshot_path"])
    )
    return [
        list(group)
        for _, group in groupby(sorted_snapshots, key=lambda row: row["feed"])
    ]


def expected_completions(snapshots):
    """Return (path, trip ID, stop sequence, delay) for each stop that is absent from its feed's next snapshot."""
    return {
        (earlier["snapshot_path"], trip_id or None, stop_sequence, delay)
        for feed_snapshots in group_snapshots_by_feed(snapshots)
        for earlier, later in pairwise(feed_snapshots)
        for (trip_id, stop_sequence), delay in get_delays_by_stop_key(earlier).items()
        if (trip_id, stop_sequence) not in get_delays_by_stop_key(later)
    }


def field(number: int, value: int | str | bytes) -> bytes:
    """Encode one protobuf field by hand so that field numbers are verified independently."""
    if isinstance(value, int):
        return _encode_varint(number << 3) + _encode_varint(value % 2**64)
    payload = value.encode() if isinstance(value, str) else value
    return _encode_varint(number << 3 | 2) + _encode_varint(len(payload)) + payload


def encode_feed_message(epoch: int, delays: dict[str, int]) -> bytes:
    """Encode a feed message with one stop time update per trip."""
    trip_updates = (
        field(1, field(1, trip_id))
        + field(2, field(1, 1) + field(2, field(1, delay)) + field(4, "007"))
        for trip_id, delay in delays.items()
    )
    return field(1, field(1, "2.0") + field(3, epoch)) + b"".join(
        field(2, field(3, trip)) for trip in trip_updates
    )


def make_zip(
    members: Iterable[tuple[str, bytes | str]] | dict,
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(name, content)
    return buffer.getvalue()


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )
