"""Decode daily realtime archives into one row per snapshot."""

from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tardiline.schemas import ENTITIES_TYPE, TableSchema, columns_of_type
from tardiline.sources import delivered
from tardiline.sources.archives import (
    CORRUPT_ARCHIVE_ERRORS,
    iter_members,
    drain_member,
)
from tardiline.sources.feed_messages import build_feed_message_class, parse_snapshot
from tardiline.sources.landing import (
    REALTIME,
    Suffix,
    parse_archive_path,
    find_archives,
)

BAD_ARCHIVE = "bad_archive"
NO_SNAPSHOTS = "no_snapshots"
CORRUPT = "corrupt"
PROBLEMS = TableSchema(
    "realtime_problems",
    {
        "feed": "string",
        "feed_date": "date",
        **columns_of_type("string", "member_path", "status"),
    },
)

_WITHDRAWN = "withdrawn"
_SOURCE_COLUMNS = ("file_path", "member_path", "problem")
_MEMBER_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_SOURCE_COLUMNS, pa.string()),
        "place": pa.int64(),
        "payload": pa.binary(),
    }
)
_PARSED_COLUMNS = {
    "is_corrupt": "boolean",
    **columns_of_type("bigint", "feed_epoch", "n_updates"),
    "entities": ENTITIES_TYPE,
}
_DECODED_MEMBERS = TableSchema(
    "decoded_members", columns_of_type("string", *_SOURCE_COLUMNS) | _PARSED_COLUMNS
)
_BATCH_BYTES = 16 << 20
# Parsed into Python objects, snapshots use dozens of times more memory than their serialized payloads.
_DECODE_BATCH_BYTES = 256 << 10


def decode_archives(landing_df: DataFrame, suffix: Suffix = ".zip") -> DataFrame:
    """Return one row per `*.pb` member of the realtime archives, plus one per archive that yields no snapshots.

    In addition to the snapshot table columns, rows have `member_path`, `n_updates` and a `status`: ok, empty or
    corrupt for a member; bad_archive or no_snapshots for an archive. Extraction is cheap and decoding is expensive,
    so members are repartitioned between the two steps to keep the largest archive from becoming a straggler.
    """
    archives = find_archives(landing_df, REALTIME, suffix).select(*delivered.COLUMNS)
    members = archives.mapInArrow(
        _extract_archives, from_arrow_schema(_MEMBER_SCHEMA)
    ).repartition("file_path", "member_path")
    latest_first = Window.partitionBy("file_path", "member_path").orderBy(
        F.desc("place")
    )
    members = members.withColumn("age", F.row_number().over(latest_first))
    members = members.where(
        (F.col("age") == 1) & ~F.col("problem").eqNullSafe(_WITHDRAWN)
    )

    decoded_schema = StructType.fromDDL(_DECODED_MEMBERS.ddl)
    member_status = (
        F.when(F.col("is_corrupt"), CORRUPT)
        .when(F.col("n_updates") == 0, "empty")
        .otherwise("ok")
    )
    return (
        members.select(*_SOURCE_COLUMNS, "payload")
        .mapInArrow(
            partial(_decode_members, to_arrow_schema(decoded_schema)), decoded_schema
        )
        .withColumns(parse_archive_path(REALTIME))
        .withColumn(
            "snapshot_path",
            F.concat_ws("/", F.substring_index("file_path", "/", -1), "member_path"),
        )
        .select(
            "snapshot_path",
            "feed",
            "feed_date",
            "member_path",
            "problem",
            *_PARSED_COLUMNS
        )
        .withColumn("status", F.coalesce("problem", member_status))
        .drop("problem")
    )


def select_snapshots(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded rows that are snapshots, including corrupt and empty ones."""
    return decoded_df.where(~F.col("status").isin(BAD_ARCHIVE, NO_SNAPSHOTS))


def select_problems(decoded_df: DataFrame) -> DataFrame:
    """Return corrupt snapshots and archives that yielded no snapshots, in the `PROBLEMS` schema."""
    return decoded_df.where(
        F.col("status").isin(BAD_ARCHIVE, NO_SNAPSHOTS, CORRUPT)
    ).select(*PROBLEMS.columns)


def select_archives_without_snapshots(decoded_df: DataFrame) -> DataFrame:
    """Return the placeholder rows for archives that yielded no snapshots."""
    return decoded_df.where(F.col("status").isin(BAD_ARCHIVE, NO_SNAPSHOTS))


def _extract_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, archive in delivered.open_files(batches):
        buffer, buffered_bytes = [], 0
        for position, member in enumerate(_iter_snapshot_members(archive)):
            buffer.append({"file_path": path, "place": position, **member})
            buffered_bytes += len(member["payload"])
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _MEMBER_SCHEMA)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, _MEMBER_SCHEMA)


def _decode_members(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse members and yield them in small batches, so memory use does not grow with Spark's batch size."""
    message_class = build_feed_message_class()
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for end, payload in enumerate((cell.as_py() for cell in batch["payload"]), 1):
            buffer.append(parse_snapshot(message_class, payload))
            buffered_bytes += len(payload)
            if buffered_bytes >= _DECODE_BATCH_BYTES or end == len(batch):
                source_values = (
                    batch[end - len(buffer) : end].select(_SOURCE_COLUMNS).to_pydict()
                )
                yield pa.RecordBatch.from_pydict(
                    source_values | dict(zip(_PARSED_COLUMNS, zip(*buffer))), schema
                )
                buffer, buffered_bytes = [], 0


def _iter_snapshot_members(archive: BinaryIO) -> Iterator[dict]:
    """Yield an archive's snapshot members in a single pass.

    Deduplication keeps the last row per member name, so if the archive turns out to be corrupt, the members already
    yielded are retracted with tombstone rows.
    """
    member_names = []
    try:
        for name, content in iter_members(archive):
            if name.endswith(".pb"):
                member_names.append(name)
                yield {"member_path": name, "payload": content.read()}
            drain_member(content)
    except CORRUPT_ARCHIVE_ERRORS:
        yield from (
            {"member_path": name, "payload": b"", "problem": _WITHDRAWN}
            for name in member_names
        )
        yield {"member_path": "", "payload": b"", "problem": BAD_ARCHIVE}
    else:
        if not member_names:
            yield {"member_path": "", "payload": b"", "problem": NO_SNAPSHOTS}
