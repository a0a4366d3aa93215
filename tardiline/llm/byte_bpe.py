"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields
the same pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So exactly one of the tokens ending
at a given byte is compatible with the last token of the preceding prefix. The DP table stores this last token for
each byte. Backtracking through it recovers the encoding, and appends and edits only need a local update.
"""

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tardiline.llm import arrays
from tardiline.llm.chunks import (
    CACHE_BYTES,
    ChunkCache,
    WorkerSingleton,
    to_ragged_ids,
    find_chunk_boundaries,
)
from tardiline.llm.corpus import select_and_rebalance, text_or_empty

# Pre-tokenization pattern of the public byte-level vocabularies. Merges never cross piece boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PAIR_CACHE_SIZE = 1 << 18
_START = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Load a rank file with one Base64-encoded token and its id per line. Lower ids merge first."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single bytes")
    return ranks


class PrefixEncoder:
    """Incremental BPE encoder that builds and updates last-token tables for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._n_ids = max(self._bytes) + 1
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._fits: dict[int, bool] = {}
        self._tokens = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._tokens.add_word(token.decode("latin-1"), (rank, len(token)))
        self._tokens.make_automaton()

    def table(self, text: str) -> list[int]:
        """Build the last-token table: for each UTF-8 byte, the last token of its piece's prefix ending there."""
        return [
            token
            for piece in self._split(text)
            for token in self._extend(piece.encode(), [])
        ]

    def ids(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a last-token table to recover the token ids."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._bytes[ids[-1]])
        return ids[::-1]

    def edit(
        self, text: str, table: list[int], start: int, end: int, replacement: str
    ) -> tuple[str, list[int]]:
        """Replace `text[start:end]` and return the new text and table, reusing the unaffected table entries."""
        old_bytes = text.encode()
        prefix = text[:start].encode()
        suffix = text[end:].encode()
        new_bytes = prefix + replacement.encode() + suffix
        boundaries = np.flatnonzero(
            find_chunk_boundaries(np.frombuffer(new_bytes, np.uint8))
        )
        left = int(boundaries[boundaries < len(prefix) - 1].max(initial=0))
        right = int(
            boundaries[boundaries > len(new_bytes) - len(suffix)].min(
                initial=len(new_bytes)
            )
        )
        old_right = right + len(old_bytes) - len(new_bytes)
        old_lengths = [
            len(piece.encode())
            for piece in self._split(old_bytes[left:old_right].decode())
        ]
        old_piece_ends = dict(
            pairwise(
                (
                    left + arrays.lengths_to_offsets(np.array(old_lengths, np.int64))
                ).tolist()
            )
        )

        new_table = table[:left]
        for piece in map(str.encode, self._split(new_bytes[left:right].decode())):
            offset = len(new_table)
            reusable_end = min(
                len(prefix),
                offset + len(piece),
                old_piece_ends.get(offset, offset + 1) - 1,
            )
            new_table += self._extend(piece, table[offset:reusable_end])
        return new_bytes.decode(), new_table + table[old_right:]

    def _extend(self, piece: bytes, last_tokens: list[int]) -> list[int]:
        """Extend the partial table `last_tokens` in place to cover the whole piece, and return it."""
        pair_cache = self._fits
        n_filled = len(last_tokens)
        for end, (token, length) in self._tokens.iter(piece.decode("latin-1")):
            if end < n_filled:
                continue
            prev_token = last_tokens[end - length] if end >= length else _START
            if (pair_key := prev_token * self._n_ids + token) not in pair_cache:
                if len(pair_cache) == _PAIR_CACHE_SIZE:
                    pair_cache.clear()
                pair_cache[pair_key] = self._stay_apart(prev_token, token)
            if pair_cache[pair_key]:
                last_tokens.append(token)
                n_filled += 1
        # A piece that is in the vocabulary encodes as a single token, even if no merge sequence produces it.
        last_tokens[-1] = self._ranks.get(piece, last_tokens[-1])
        return last_tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether running BPE on the concatenated bytes of two tokens yields the same two tokens."""
        expected = [self._bytes[token] for token in (left, right) if token != _START]
        parts = [bytes([byte]) for byte in b"".join(expected)]
        while merges := [
            (self._ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in self._ranks
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == expected


class ByteBpe:
    """Encodes, edits and decodes DataFrames of documents using the vocabulary in a rank file.

    All operations are row-wise and need no shuffle. Null text is treated as empty and yields no tokens, null ids are
    preserved, duplicate rows are not removed, and extra columns are ignored. Empty input produces empty output.
    Each worker caches `cache_bytes` of words and their token ids, trading memory for speed without affecting results.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, cache_bytes: int = CACHE_BYTES
    ) -> None:
        ranks = read_ranks(ranks_path)
        self._cache = WorkerSingleton(spark, _build_cached_encoder, ranks, cache_bytes)
        self._encoder = WorkerSingleton(spark, PrefixEncoder, ranks)
        self._token_bytes = WorkerSingleton(spark, _build_decode_table, ranks)

    def encode(self, documents: DataFrame, and_decode: bool = False) -> DataFrame:
        """Return `doc_id` and the token `ids` of the full `text`. Set `and_decode` to also decode in the same pass."""
        cache = self._cache
        token_bytes = self._token_bytes

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches_by_size(
                batches, "text", arrays.BATCH_BYTES // 2
            ):
                ids = cache.get().encode_texts(*arrays.flat_bytes(batch["text"]))
                encoded = pa.record_batch(
                    {"doc_id": batch["doc_id"], "ids": arrays.list_array(*ids)}
                )
                yield (
                    _append_decoded_column(encoded, token_bytes.get())
                    if and_decode
                    else encoded
                )

        texts = select_and_rebalance(
            documents, F.col("doc_id").cast("bigint"), text_or_empty()
        )
        return texts.mapInArrow(
            encode_batches,
            "doc_id bigint, ids array<int>" + ", decoded binary" * and_decode,
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode `ids` into a binary `decoded` column. Null decodes to empty bytes; an out-of-range id raises."""
        token_bytes = self._token_bytes
        encoded = encoded.drop("decoded")

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches_by_size(
                batches, "ids", arrays.BATCH_BYTES // 4
            ):
                yield _append_decoded_column(batch, token_bytes.get())

        return encoded.mapInArrow(
            decode_batches,
            StructType([*encoded.schema, StructField("decoded", BinaryType())]),
        )

    def tabulate(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `text`, the `last_tokens` table and `ids`: the state to persist for incremental edits."""
        inserts = documents.select("doc_id", F.col("text").alias("replacement"))
        null_columns = {
            "text": "string",
            "last_tokens": "array<int>",
            "start": "int",
            "end": "int",
        }
        return self.edit(
            inserts.withColumns(
                {name: F.lit(None).cast(dtype) for name, dtype in null_columns.items()}
            )
        )

    def edit(self, edits: DataFrame) -> DataFrame:
        """Replace the character range [`start`, `end`) with `replacement` in documents produced by `tabulate`.

        A null `start` appends, a null `end` inserts, and out-of-range positions are clamped to the text. The result
        is the same as running `tabulate` on the edited texts.
        """
        worker_encoder = self._encoder
        schema = "doc_id bigint, text string, last_tokens array<int>, ids array<int>"

        def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = worker_encoder.get()
            ids_type = pa.list_(pa.int32())
            for batch in arrays.split_batches_by_size(
                arrays.split_batches_by_size(batches, "text", 1 << 20),
                "replacement",
                1 << 20,
            ):
                texts, tables = zip(
                    *map(
                        encoder.edit,
                        *(column.to_pylist() for column in batch.columns[1:]),
                    )
                )
                columns = [
                    pa.array(texts),
                    pa.array(tables, ids_type),
                    pa.array(map(encoder.ids, tables), ids_type),
                ]
                yield pa.record_batch(
                    [batch["doc_id"], *columns],
                    ["doc_id", "text", "last_tokens", "ids"],
                )

        start = F.greatest(F.coalesce("start", F.length(text_or_empty())), F.lit(0))
        return edits.select(
            F.col("doc_id").cast("bigint"),
            text_or_empty(),
            F.coalesce("last_tokens", F.array()).alias("last_tokens"),
            start.alias("start"),
            F.greatest("end", start).alias("end"),
            text_or_empty("replacement"),
        ).mapInArrow(edit_batches, schema)


def _build_cached_encoder(ranks: dict[bytes, int], cache_bytes: int) -> ChunkCache:
    encoder = PrefixEncoder(ranks)

    def encode(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        return to_ragged_ids([encoder.ids(encoder.table(text)) for text in texts])

    return ChunkCache(encode, cache_bytes)


def _append_decoded_column(
    batch: pa.RecordBatch, token_bytes: pa.Array
) -> pa.RecordBatch:
    decoded = arrays.concatenate_entries(token_bytes, *arrays.flat_lists(batch["ids"]))
    return batch.append_column(
        "decoded", arrays.binary_array(*decoded).cast(pa.binary())
    )


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)],
        pa.large_binary(),
    )
