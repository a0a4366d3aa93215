"""Read CSV files whose headers may differ from file to file.

Spark's CSV reader applies one column order to every file and cannot read inside archives or number records.
This module splits files on record boundaries into chunks that any task can parse. Each chunk is a row that includes
its file's header, so resolving columns by name, casting and counting can all be done with Spark expressions.
"""

import csv
import io
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tardiline.operators.joins import get_shuffle_partitions
from tardiline.sources import delivered
from tardiline.sources.archives import list_verified_members, read_members
from tardiline.sources.csv_ranges import (
    record_blocks,
    record_ranges,
    skip_byte_order_mark,
)

UNREADABLE = "unreadable"
INCOMPLETE = "incomplete"

RANGE_BYTES_SETTING = "spark.tardiline.csvRangeBytes"
_RANGE_BYTES = 8 << 20
_CHUNK_BYTES = 256 << 10

_CHUNK_METADATA_FIELDS = {
    **dict.fromkeys(["file_path", "member", "problem"], pa.string()),
    "header": pa.list_(pa.string()),
    "first_record_no": pa.int64(),
}
_RAW_CHUNK_SCHEMA = pa.schema({**_CHUNK_METADATA_FIELDS, "text": pa.binary()})
_PARSED_CHUNK_SCHEMA = pa.schema(
    {**_CHUNK_METADATA_FIELDS, "records": pa.list_(pa.list_(pa.string()))}
)


def chunk_files(csv_files: DataFrame) -> DataFrame:
    """Split UTF-8 CSV files into rows of `file_path`, `header`, `first_record_no` and `records`.

    Files that have a `location` and exceed `RANGE_BYTES_SETTING` are read in parallel by byte range. Every other file
    is split by a single task, and its chunks are repartitioned for parsing.
    """
    range_bytes = int(
        csv_files.sparkSession.conf.get(RANGE_BYTES_SETTING, str(_RANGE_BYTES))
    )
    is_large = F.col("location").isNotNull() & (F.col("size_bytes") > range_bytes)
    raw_chunks = (
        csv_files.where(~is_large)
        .select(*delivered.COLUMNS)
        .mapInArrow(_split_files, from_arrow_schema(_RAW_CHUNK_SCHEMA))
    )
    range_chunks = record_ranges(csv_files.where(is_large), range_bytes).mapInArrow(
        _read_ranges, from_arrow_schema(_PARSED_CHUNK_SCHEMA)
    )
    return (
        _repartition_and_parse(raw_chunks)
        .unionByName(range_chunks)
        .drop("member", "problem")
    )


def chunk_archives(archives: DataFrame, members: Sequence[str]) -> DataFrame:
    """Split the given CSV members of each archive into chunks, like `chunk_files` but with a `member` column.

    An archive that is unreadable or missing one of the members produces a single row with `problem` set.
    """
    split_fn = partial(_split_archives, frozenset(members))
    return _repartition_and_parse(
        archives.select(*delivered.COLUMNS).mapInArrow(
            split_fn, from_arrow_schema(_RAW_CHUNK_SCHEMA)
        )
    )


def extract_columns(
    chunks: DataFrame,
    columns: Mapping[str, str],
    passthrough_columns: Sequence[str] = ("file_path",),
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Explode chunks into one row per record with `passthrough_columns`, `record_no` and the requested string columns.

    `columns` maps output names to CSV header names. Empty and missing fields are null. A column that is missing from
    a file's header is also null, unless `defaults` has a value for it.
    """

    def extract_field(index: int, name: str) -> Column:
        header_index = F.col("places")[index]
        value = F.nullif(F.get("cells", header_index), F.lit(""))
        default = (defaults or {}).get(name)
        return (
            value
            if default is None
            else F.when(header_index < 0, str(default)).otherwise(value)
        ).alias(name)

    header_indices = F.array(
        *(
            (F.array_position("header", header_name) - 1).cast("int")
            for header_name in columns.values()
        )
    )
    return (
        chunks.withColumn("places", header_indices)
        .select(
            *passthrough_columns,
            "places",
            "first_record_no",
            F.posexplode("records").alias("offset", "cells"),
        )
        .select(
            *passthrough_columns,
            (F.col("first_record_no") + F.col("offset")).alias("record_no"),
            *(extract_field(index, name) for index, name in enumerate(columns)),
        )
    )


def profile_headers(chunks: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return one row per file and header column with its position, name, record count and null or empty count."""
    null_records = F.filter(
        "records",
        lambda record: F.coalesce(F.get(record, F.col("place")), F.lit("")) == "",
    )
    return (
        chunks.select(
            *file_key, "records", F.posexplode("header").alias("place", "column_name")
        )
        .groupBy(*file_key, (F.col("place") + 1).alias("column_no"), "column_name")
        .agg(
            F.sum(F.size("records")).alias("n_records"),
            F.sum(F.size(null_records)).alias("n_null"),
        )
    )


def _repartition_and_parse(raw_chunks: DataFrame) -> DataFrame:
    repartitioned = raw_chunks.repartition(
        get_shuffle_partitions(raw_chunks), "file_path", "member", "first_record_no"
    )
    return repartitioned.mapInArrow(
        _parse_csv_chunks, from_arrow_schema(_PARSED_CHUNK_SCHEMA)
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, stream in delivered.open_files(batches):
        yield from _split_stream(stream, file_path=path)


def _split_archives(
    members: frozenset[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, archive in delivered.open_files(batches):
        names = list_verified_members(archive, members.__contains__)
        if names is None or not members.issubset(names):
            problem = UNREADABLE if names is None else INCOMPLETE
            yield pa.RecordBatch.from_pylist(
                [{"file_path": path, "problem": problem}], _RAW_CHUNK_SCHEMA
            )
            continue
        for member, stream in read_members(archive, names, members.__contains__):
            yield from _split_stream(stream, file_path=path, member=member)


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with delivered.open_stored(row["location"]) as stream:
            header = _read_header(stream)
            stream.seek(max(row["start"], stream.tell()))
            blocks = record_blocks(stream, _CHUNK_BYTES, row["end"] - stream.tell())
            first_record_no = max(1, row["records_before"])
            yield from _parse_csv_chunks(
                _to_numbered_chunks(
                    blocks, first_record_no, file_path=row["file_path"], header=header
                )
            )


def _split_stream(stream: BinaryIO, **metadata: str) -> Iterator[pa.RecordBatch]:
    header = _read_header(stream)
    return _to_numbered_chunks(
        record_blocks(stream, _CHUNK_BYTES), 1, **metadata, header=header
    )


def _read_header(stream: BinaryIO) -> list[str]:
    """Return the fields of the first record, leaving the stream positioned just after it."""
    skip_byte_order_mark(stream)
    return next(
        (
            record
            for text, _ in record_blocks(stream, 1)
            for record in _parse_csv_records(text)
        ),
        [],
    )


def _to_numbered_chunks(
    blocks: Iterator[tuple[bytes, int]], first_record_no: int, **metadata: object
) -> Iterator[pa.RecordBatch]:
    """Convert blocks to numbered chunks. Always yields at least one, so a file with no records keeps its header."""
    for text, n_records in chain([next(blocks, (b"", 0))], blocks):
        yield pa.RecordBatch.from_pylist(
            [{**metadata, "first_record_no": first_record_no, "text": text}],
            _RAW_CHUNK_SCHEMA,
        )
        first_record_no += n_records


def _parse_csv_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
        records = None if chunk["problem"] else _parse_csv_records(chunk["text"])
        yield pa.RecordBatch.from_pylist(
            [{**chunk, "records": records}], _PARSED_CHUNK_SCHEMA
        )


def _parse_csv_records(text: bytes) -> list[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return list(
        filter(None, csv.reader(io.StringIO(text.decode(errors="replace"), newline="")))
    )
