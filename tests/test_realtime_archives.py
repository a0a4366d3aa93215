"""Tests for extracting completed stops from landed archives. All archives, including corrupt ones, are synthetic."""

import io
import json
import os
import shutil
import subprocess
import tarfile
import tracemalloc
import zipfile
from datetime import date, datetime

import pyarrow as pa
import pytest

from tardiline.plans.ingest import extract_completed_stops
from tardiline.schemas import RAW_FILES
from tardiline.sources import queries, snapshots
from tardiline.sources.archives import (
    MissingCodecError,
    list_verified_members,
    read_members,
)
from tardiline.sources.landing import read_landing, load_file_contents
from tests.feeds import NEW_YEAR_EPOCH, field, encode_feed_message, make_zip
from tests.support import (
    connect_duckdb,
    make_df,
    physical_plan,
    sample_data_dir,
    write_test_table,
    values,
)


def archive_path(day, feed="a"):
    return f"realtime/{feed}-TripUpdates-2024-01-{day:02d}.zip"


def make_corrupt_archive():
    """Build a ZIP archive that opens successfully but whose second member fails its checksum."""
    valid_zip = make_zip(
        {"1.pb": encode_feed_message(NEW_YEAR_EPOCH, {}), "notes.txt": "intact"},
        zipfile.ZIP_STORED,
    )
    return valid_zip.replace(b"intact", b"broken")


ARCHIVES = {
    archive_path(1): make_zip(
        [
            ("deep/er/2.pb", encode_feed_message(NEW_YEAR_EPOCH + 2, {"B": 25})),
            ("deep/1.pb", b"superseded by the member of the same name"),
            ("deep/1.pb", encode_feed_message(NEW_YEAR_EPOCH + 1, {"A": -10, "B": 20})),
            ("3.PB", encode_feed_message(NEW_YEAR_EPOCH, {})),
            ("3.pb.tmp", b""),
        ]
    ),
    archive_path(2): b"",
    archive_path(3): make_zip({"export.log": "nothing today"}),
    archive_path(4): make_corrupt_archive(),
    archive_path(5): make_zip({"1.pb": encode_feed_message(NEW_YEAR_EPOCH, {})})[:-10],
    archive_path(9): make_zip(
        {
            "1.pb": encode_feed_message(NEW_YEAR_EPOCH + 3, {"B": 26}),
            "2.pb": b"\x0a\x7fcut",
            "3.pb": b"",
        }
    ),
    archive_path(1, "007"): make_zip(
        {"1.pb": encode_feed_message(NEW_YEAR_EPOCH, {"A": 1})}
    ),
    "realtime/a-TripUpdates-2024-02-30.zip": b"no such day",
    "realtime/A-TripUpdates-2024-01-06.zip": b"upper case",
    "realtime/a-TripUpdates-2024-01-06.zip.zip": b"further suffix",
    "schedule/GTFS-a-2024-01-02.zip": b"listed whatever it holds",
}


@pytest.fixture(scope="module", params=["table", "folder"])
def source(spark, request, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing") / "with space"
    if request.param == "table":
        write_test_table(landing_dir, RAW_FILES, ARCHIVES.items())
    else:
        for path, content in ARCHIVES.items():
            (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / path).write_bytes(content)
    return str(landing_dir)


def test_archive_listing_requires_full_filename_match(spark, source):
    listing = queries.archive_listing(spark, source)
    feed_a_archives = [
        (archive_path(day), archive_no)
        for archive_no, day in enumerate([1, 2, 3, 4, 5, 9], start=1)
    ]
    expected = [
        (archive_path(1, "007"), 1),
        *feed_a_archives,
        ("schedule/GTFS-a-2024-01-02.zip", 1),
    ]
    expected_with_sizes = [
        (path, archive_no, len(ARCHIVES[path])) for path, archive_no in expected
    ]
    assert (
        values(listing, "file_path", "archive_no", "size_bytes") == expected_with_sizes
    )


def test_backfill_plan_lists_missing_archives(spark, source):
    plan = queries.archive_backfill_plan(
        spark, source, date(2024, 1, 5), date(2024, 1, 7)
    )
    assert plan.count() == 2 * 2 * 3
    assert values(
        plan.filter("feed = 'a' AND kind = 'realtime'"),
        "file_path",
        "status",
        "status_total",
    ) == [
        (archive_path(5), "present", 1),
        (archive_path(6), "missing", 2),
        (archive_path(7), "missing", 2),
    ]
    assert queries.archive_backfill_plan(
        spark, source, date(2024, 1, 7), date(2024, 1, 5)
    ).isEmpty()


def test_manifest_accounts_for_every_archive(spark, source):
    manifest = (
        queries.snapshot_manifest(spark, source).filter("feed = 'a'").drop("feed")
    )
    assert [(day.day, *rest) for day, *rest in values(manifest)] == [
        (1, "deep/1.pb", 1, "ok", 2),
        (1, "deep/er/2.pb", 2, "ok", 1),
        (2, "", None, "bad_archive", 0),
        (3, "", None, "no_snapshots", 0),
        (4, "", None, "bad_archive", 0),
        (5, "", None, "bad_archive", 0),
        (9, "1.pb", 3, "ok", 1),
        (9, "2.pb", 4, "corrupt", 0),
        (9, "3.pb", 5, "empty", 0),
    ]


def test_extraction_tracks_stops_across_bad_archives_and_is_idempotent(
    spark, source, tmp_path
):
    for _ in range(2):
        result = extract_completed_stops(spark, source, str(tmp_path))
    assert values(
        result.table, "feed", "event_time", "trip_id", "stop_id", "actual_arrival_delay"
    ) == [
        ("a", datetime(2024, 1, 1, 0, 0, 1), "A", "007", -10),
        ("a", datetime(2024, 1, 1, 0, 0, 3), "B", "007", 26),
    ]
    report = json.loads((tmp_path / "extract_completed_stops_report.json").read_text())
    assert report == {
        "statuses": {
            "ok": 4,
            "empty": 1,
            "corrupt": 1,
            "bad_archive": 3,
            "no_snapshots": 1,
        }
    }
    assert spark.read.json(str(tmp_path / "realtime_problems")).count() == 5
    assert all(
        part_file.read_text().count("feed,event_time,") == 1
        for part_file in tmp_path.rglob("part-*.csv")
    )


def test_on_disk_archives_are_not_loaded_into_binary_column(spark, source):
    assert (
        read_landing(spark, source, "realtime")
        .filter("location IS NOT NULL AND file_bytes IS NOT NULL")
        .isEmpty()
    )


def test_archive_listing_does_not_read_file_contents(spark, source):
    plan = physical_plan(queries.archive_listing(spark, source))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and not any("content" in schema for schema in schemas)
    assert "Arrow" not in plan


def test_landing_listing_is_recursive_and_includes_empty_files(spark, tmp_path):
    landing_dir = tmp_path / "odd [name] #1+?%"
    expected = {"a/empty": b"", "a/x/y/z/deep é+%20#.zip": b"123", "b/1": b"1"}
    for path, content in (
        expected | {"a/.hidden": b"1", "a/_temporary/1": b"1", "c/unasked": b"1"}
    ).items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_bytes(content)
    landing_df = read_landing(spark, str(landing_dir), "a", "b", "absent")
    assert dict(values(landing_df, "file_path", "size_bytes")) == {
        path: len(content) for path, content in expected.items()
    }
    assert dict(values(load_file_contents(landing_df, most_bytes=3))) == expected
    assert values(load_file_contents(landing_df, most_bytes=2), "file_bytes") == [
        b"",
        b"1",
        None,
    ]


def test_extraction_returns_empty_table_when_no_archives_exist(spark, tmp_path):
    assert extract_completed_stops(
        spark, str(tmp_path / "absent"), str(tmp_path)
    ).table.isEmpty()


def test_decoding_memory_does_not_scale_with_batch_size(spark):
    schema = make_df(spark, snapshots._DECODED_MEMBERS, []).toArrow().schema

    def measure_peak_bytes(n_rows):
        names = [f"{i}.pb" for i in range(n_rows)]
        payloads = [
            encode_feed_message(NEW_YEAR_EPOCH + i, {"long trip id " * 80: i})
            for i in range(n_rows)
        ]
        members = {
            "file_path": ["a"] * n_rows,
            "member_path": names,
            "problem": [None] * n_rows,
            "payload": payloads,
        }
        batch = pa.record_batch(members)
        n_decoded = 0
        peak_arrow_bytes = 0
        baseline_bytes = pa.total_allocated_bytes()
        tracemalloc.start()
        for decoded in snapshots._decode_members(schema, [batch]):
            peak_arrow_bytes = max(
                peak_arrow_bytes, pa.total_allocated_bytes() - baseline_bytes
            )
            for name, epoch in zip(decoded["member_path"], decoded["feed_epoch"]):
                assert (name.as_py(), epoch.as_py()) == (
                    names[n_decoded],
                    NEW_YEAR_EPOCH + n_decoded,
                )
                n_decoded += 1
        _, peak_python_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert n_decoded == n_rows
        return peak_arrow_bytes + peak_python_bytes

    assert measure_peak_bytes(8000) < 2 * measure_peak_bytes(800)


def test_unset_fields_differ_from_zero(spark, tmp_path):
    full_update = (
        field(1, 3)
        + field(2, field(1, -40) + field(3, 0))
        + field(3, field(1, 0) + field(3, 9))
        + field(4, "Å")
    )
    unknown_fields = field(2, field(2, NEW_YEAR_EPOCH)) + field(5, 1)
    trip_with_id = (
        field(1, field(1, b"t\xff")) + field(2, full_update) + field(2, full_update)
    )
    entities = [
        field(3, trip_with_id),
        field(1, "vehicle") + field(4, b""),
        field(3, field(2, unknown_fields)),
    ]
    payload = b"".join(field(2, entity) for entity in entities)
    write_test_table(
        tmp_path, RAW_FILES, [(archive_path(1), make_zip({"1.pb": payload}))]
    )
    assert values(
        queries.trip_updates_decode(spark, str(tmp_path)).drop(
            "feed", "feed_date", "member_path"
        )
    ) == [
        (1, "t\ufffd", 3, "Å", -40, 0, 0, 9, 0),
        (2, "t\ufffd", 3, "Å", -40, 0, 0, 9, 0),
        (3, "", 0, "", None, None, None, None, 0),
    ]


def decode_wire_fields(payload):
    """Decode a protobuf message into values by field number. Raise IndexError or KeyError if it is malformed."""
    stream, fields = io.BytesIO(payload), {}

    def read_varint():
        byte = stream.read(1)[0]
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    def read_bytes(size):
        return bytes(stream.read(1)[0] for _ in range(size))

    readers = {
        0: lambda: (read_varint() + 2**63) % 2**64 - 2**63,
        2: lambda: read_bytes(read_varint()),
    }
    readers |= {1: lambda: read_bytes(8), 5: lambda: read_bytes(4)}
    while stream.tell() < len(payload):
        field_number, wire_type = divmod(read_varint(), 8)
        fields.setdefault(field_number, []).append(readers[wire_type]())
    return fields


def decode_wire_updates(payload):
    def get_field(content, *field_path):
        for field_number in field_path:
            content = decode_wire_fields(content or b"").get(field_number, [None])[-1]
        return content

    return [
        (
            (get_field(entity, 3, 1, 1) or b"").decode(),
            get_field(stop_update, 1) or 0,
            (get_field(stop_update, 4) or b"").decode(),
            *(
                get_field(stop_update, event_field, subfield)
                for event_field in (2, 3)
                for subfield in (1, 3)
            ),
            epoch,
        )
        for epoch in [get_field(payload, 1, 3) or 0]
        for entity in decode_wire_fields(payload).get(2, [])
        for stop_update in decode_wire_fields(get_field(entity, 3) or b"").get(2, [])
    ]


def test_decoded_sample_archives_match_reference_decoder(spark):
    data_dir = sample_data_dir("sf0.01")
    contents = dict(
        connect_duckdb(data_dir)
        .sql("SELECT * FROM raw_files WHERE file_path LIKE 'realtime/%'")
        .fetchall()
    )
    expected = []
    for feed, day, member, _, status, n_updates in (
        queries.snapshot_manifest(spark, data_dir).dropna().collect()
    ):
        payload = zipfile.ZipFile(
            io.BytesIO(contents[f"realtime/{feed}-TripUpdates-{day}.zip"])
        ).read(member)
        try:
            updates = decode_wire_updates(payload)
        except (IndexError, KeyError):
            assert status == "corrupt"
            continue
        assert (status, n_updates) == ("ok" if updates else "empty", len(updates))
        expected += [
            (feed, day, member, update_no, *update)
            for update_no, update in enumerate(updates, start=1)
        ]
    assert values(queries.trip_updates_decode(spark, data_dir)) == sorted(
        expected, key=lambda row: row[:4]
    )


@pytest.mark.skipif(shutil.which("bsdtar") is None, reason="needs bsdtar")
def test_seven_zip_archives(spark, tmp_path):
    payloads = {
        "1.pb": encode_feed_message(NEW_YEAR_EPOCH, {"A": 5}),
        "2.pb": encode_feed_message(NEW_YEAR_EPOCH + 1, {}),
    }
    for name, payload in payloads.items():
        (tmp_path / name).write_bytes(payload)
    path = tmp_path / "landing/realtime/a-TripUpdates-2024-01-01.7z"
    path.parent.mkdir(parents=True)
    subprocess.run(
        ["bsdtar", "--format", "7zip", "-cf", path, *payloads], cwd=tmp_path, check=True
    )

    archive = io.BytesIO(path.read_bytes())
    members = read_members(archive, list_verified_members(archive, bool), bool)
    assert {name: content.read() for name, content in members} == payloads
    assert list_verified_members(io.BytesIO(path.read_bytes()[:-20]), bool) is None
    stops = extract_completed_stops(
        spark, str(tmp_path / "landing"), str(tmp_path / "out"), suffix=".7z"
    ).table
    assert values(stops, "trip_id", "actual_arrival_delay") == [("A", 5)]


def test_archive_is_piped_to_bsdtar_and_exit_code_is_checked(tmp_path, monkeypatch):
    # Stub bsdtar with a script that treats a 7z archive as the 7z signature followed by a tar file.
    stub_path = tmp_path / "bsdtar"
    tar_buffer = io.BytesIO()
    monkeypatch.setenv("PATH", str(tmp_path), prepend=os.pathsep)
    (tmp_path / "1.pb").write_bytes(b"payload")
    with tarfile.open(fileobj=tar_buffer, mode="w") as tar_writer:
        tar_writer.add(tmp_path / "1.pb", "1.pb")
    for exit_code, expected_members in [(0, ["1.pb"]), (1, None)]:
        stub_path.write_text(f"#!/bin/sh\ntail -c +7\nexit {exit_code}\n")
        stub_path.chmod(0o700)
        assert (
            list_verified_members(
                io.BytesIO(b"7z\xbc\xaf\x27\x1c" + tar_buffer.getvalue()), bool
            )
            == expected_members
        )


def test_missing_codec_raises_instead_of_marking_archive_corrupt(monkeypatch):
    monkeypatch.setenv("PATH", "")
    with pytest.raises(MissingCodecError):
        list_verified_members(io.BytesIO(b"7z\xbc\xaf\x27\x1c"), bool)
