"""Read and write token ids as compact binary files for model training.

Ids are remapped to their frequency rank in the corpus, so common tokens become small integers, and are encoded in
one to four bytes each. Lengths are stored in separate control bytes, four per byte, so a reader can locate every
value by table lookup instead of a loop (Stream VByte; Lemire, Kurz and Rupp, 2018).

Directory layout:

    shards/*.tok    the documents, in ascending `doc_id` order by file name and then by position
    index/          Parquet, one row per shard: `shard`, `n_documents`, `n_tokens` and `start` (global token offset)
    manifest.json   the totals, the rank-to-id mapping and the shard directory name. It is written last, so output
                    without it is incomplete; a retry writes its shards to `shards-2`, and so on

Shard layout (little-endian):

    header          magic bytes, document count, token count, and a CRC-32 of the body
    documents       per document: its id, a flag for whether the id is non-null, and its token count
    control bytes   two bits per token, least significant first: its number of data bytes minus one
    data bytes
"""

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tardiline import files
from tardiline.llm import arrays
from tardiline.llm.chunks import ChunkCache, WorkerSingleton, to_ragged_ids
from tardiline.llm.corpus import select_and_rebalance, text_or_empty
from tardiline.operators.ordered import scan_groups, sum_before
from tardiline.operators.scratch import materialize, create_scratch_dir, scratch_scope
from tardiline.sources.sinks import read_parquet, write_parquet

_MAGIC = b"TOKRANK1"
_HEADER_FORMAT = "<8sQQI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u8")])
_INDEX_SCHEMA = "shard string, n_documents bigint, n_tokens bigint"
_WORDS_PER_CALL = 128

# Lookup tables indexed by control byte: the byte length and bit mask of each of its four values.
_LENGTH_TABLE = (1 + (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)).astype(
    np.uint8
)
_MASK_TABLE = ((1 << 8 * _LENGTH_TABLE.astype(np.int64)) - 1).astype("<u4")


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as Stream VByte control and data bytes, zero-padding the last group of four."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    is_used = _MASK_TABLE.take(control, axis=0).view(np.uint8).ravel() > 0
    return control, padded.view(np.uint8).compress(is_used)


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first `count` values encoded by `pack`."""
    starts = arrays.lengths_to_offsets(_LENGTH_TABLE.take(control, axis=0).ravel())[
        :count
    ]
    return (
        arrays.sliding_number_view(data, "<u4")[starts]
        & _MASK_TABLE.take(control, axis=0).ravel()[:count]
    )


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 21,
) -> None:
    """Tokenize each `text` without truncation, append `end_id`, and write the shards to a new token directory.

    `output_dir` must be accessible to all executors. The tokenizer must split words from surrounding whitespace and
    punctuation, as byte-level and end-of-word BPE do. Special tokens in the input are treated as ordinary text. Null
    or empty text produces only `end_id`. Null ids sort first, and rows with duplicate ids are all kept, ordered by a
    hash of their tokens. A shard is closed once it reaches `shard_tokens`; documents are never split across shards.
    Other columns are ignored, and empty input produces a directory with no shards.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{output_dir}/manifest.json"):
        raise FileExistsError(f"{output_dir} already holds token files")
    shard_dir, attempt = "shards", 1
    while files.exists(spark, f"{output_dir}/{shard_dir}"):
        shard_dir = f"shards-{(attempt := attempt + 1)}"
    definition = Path(tokenizer_path).read_text()
    n_ids = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    id_dtype = np.min_scalar_type(n_ids)
    shards_uri = files.resolve_pyarrow_uri(spark, f"{output_dir}/{shard_dir}")

    with scratch_scope(spark):
        tokenized = write_parquet(
            _tokenize(documents, definition, end_id, id_dtype),
            create_scratch_dir(spark, "tokens"),
        )
        rank_to_id = _ids_by_frequency(tokenized, n_ids, id_dtype)
        id_to_rank = np.zeros(n_ids, np.uint32)
        id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(shards_uri)
            for shard_number, rows in enumerate(
                _split_into_shards(batches, shard_tokens * id_dtype.itemsize)
            ):
                name = f"{rows['part'][0].as_py():07d}-{shard_number:07d}.tok"
                data, offsets = arrays.flat_bytes(rows["ids"])
                ranks = id_to_rank.take(data.view(id_dtype))
                _write_atomically(
                    fs,
                    root,
                    name,
                    _serialize_shard(
                        rows["doc_id"], np.diff(offsets) // id_dtype.itemsize, ranks
                    ),
                )
                yield pa.record_batch(
                    {
                        "shard": [name],
                        "n_documents": [rows.num_rows],
                        "n_tokens": [len(ranks)],
                    }
                )

        ordered = tokenized.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        with_partition_id = ordered.withColumn("part", F.spark_partition_id())
        shard_stats = materialize(
            with_partition_id.mapInArrow(write_shards, _INDEX_SCHEMA), "shards"
        )
        index = scan_groups(
            shard_stats, [], ["shard"], {"start": sum_before(F.col("n_tokens"))}
        )
        totals = (
            write_parquet(index, f"{output_dir}/index")
            .agg(F.sum("n_documents"), F.sum("n_tokens"))
            .first()
        )
    manifest = {
        "n_documents": totals[0] or 0,
        "n_tokens": totals[1] or 0,
        "end_id": end_id,
        "id_of_rank": rank_to_id,
    }
    files.write_json(
        spark, f"{output_dir}/manifest.json", {"shards": shard_dir, **manifest}
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a token directory as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is a binary column of little-endian uint32 values, readable with `numpy.frombuffer`.
    """
    manifest = files.read_json(spark, f"{input_dir}/manifest.json")
    rank_to_id = np.array(manifest["id_of_rank"], "<u4")
    shards_uri = files.resolve_pyarrow_uri(
        spark, f"{input_dir}/{manifest.get('shards', 'shards')}"
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{root}/{entry['shard']}") as stream:
                documents, ids = read_shard(stream.read(), rank_to_id)
            offsets = arrays.lengths_to_offsets(documents["n_tokens"].astype(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.binary_array(ids, offsets).cast(pa.binary()),
                }
            )

    index = read_parquet(spark, f"{input_dir}/index", f"{_INDEX_SCHEMA}, start bigint")
    repartitioned = index.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_shard(content: bytes, rank_to_id: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a shard's document table and token ids using only NumPy. Raise `ValueError` if the shard is corrupt."""
    magic, n_documents, n_tokens, checksum = struct.unpack_from(
        _HEADER_FORMAT, content.ljust(_HEADER_BYTES)
    )
    body = np.frombuffer(content, np.uint8)[_HEADER_BYTES:]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("not a token shard, or a damaged one")
    documents, control, data = np.split(
        body, np.cumsum([n_documents * _DOCUMENT_DTYPE.itemsize, -(-n_tokens // 4)])
    )
    return documents.view(_DOCUMENT_DTYPE), rank_to_id.take(
        unpack(control, data, n_tokens)
    )


def _tokenize(
    documents: DataFrame, definition: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    cache = WorkerSingleton(documents.sparkSession, _build_cached_tokenizer, definition)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches, "text"):
            ids, offsets = cache.get().encode_texts(*arrays.flat_bytes(batch["text"]))
            ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            packed = arrays.binary_array(
                ids_with_eos, offsets + np.arange(len(offsets))
            ).cast(pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})

    texts = select_and_rebalance(
        documents, F.col("doc_id").cast("bigint"), text_or_empty()
    )
    return texts.mapInArrow(tokenize, "doc_id bigint, ids binary").withColumn(
        "tie", F.xxhash64("ids")
    )


def _build_cached_tokenizer(definition: str) -> ChunkCache:
    # Disable tokenizer threading because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    word_end_ids = np.array(
        [
            id_
            for token, id_ in tokenizer.get_vocab().items()
            if suffix and token.endswith(suffix)
        ]
    )

    def encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        batches = map(list, batched(texts, _WORDS_PER_CALL))
        return to_ragged_ids(
            [
                encoding.ids
                for batch in batches
                for encoding in tokenizer.encode_batch_fast(batch, False, False)
            ]
        )

    def encode(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize chunks. Plain words are concatenated, which is twice as fast, then split at end-of-word tokens."""
        texts = chunks.cast(pa.large_string())
        is_word = pc.match_substring_regex(texts, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        ) & bool(suffix)
        words = texts.filter(is_word).to_pylist()
        non_words = texts.filter(~is_word).to_pylist()
        ids, _ = encode_texts(list(map("".join, batched(words, _WORDS_PER_CALL))))
        word_offsets = np.append(0, np.flatnonzero(np.isin(ids, word_end_ids)) + 1)
        if len(word_offsets) != len(words) + 1:
            return encode_texts(texts.to_pylist())
        parts = [
            arrays.binary_array(ids, word_offsets),
            arrays.binary_array(*encode_texts(non_words)),
        ]
        take_indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        packed, offsets = arrays.flat_bytes(pa.concat_arrays(parts).take(take_indices))
        return packed.view(np.int32), offsets // 4

    return ChunkCache(encode)


def _ids_by_frequency(
    tokenized: DataFrame, n_ids: int, id_dtype: np.dtype
) -> list[int]:
    """Collect the observed ids by descending frequency, ties by id. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in arrays.split_batches_by_size(batches, "ids"):
            counts += np.bincount(
                arrays.flat_bytes(batch["ids"])[0].view(id_dtype), minlength=n_ids
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokenized.select("ids")
        .mapInArrow(count_tokens, "id bigint, n bigint")
        .groupBy("id")
        .agg(-F.sum("n"))
    )
    return [id_ for id_, _ in sorted(totals.collect(), key=lambda row: row[::-1])]


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, remaining_bytes = [], shard_bytes
    for batch in batches:
        while batch.num_rows:
            _, offsets = arrays.flat_bytes(batch["ids"])
            n_rows = min(batch.num_rows, int(np.searchsorted(offsets, remaining_bytes)))
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - offsets[n_rows]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], shard_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_shard(
    doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray
) -> bytes:
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        lengths,
    ]
    body = b"".join(
        part.tobytes()
        for part in (np.rec.fromarrays(columns, _DOCUMENT_DTYPE), *pack(ranks))
    )
    return (
        struct.pack(_HEADER_FORMAT, _MAGIC, len(doc_ids), len(ranks), zlib.crc32(body))
        + body
    )


def _write_atomically(
    fs: FileSystem, directory: str, name: str, content: bytes
) -> None:
    """Write to a temporary file and rename it, so that a retried task replaces the file atomically."""
    fs.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{directory}/{name}")
