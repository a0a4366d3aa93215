"""Exact counts of frequent phrases, computed without shuffling the text of rare ones.

The corpus is packed into blocks. In the first pass, each block sends the counts of its 32-bit n-gram fingerprints to
hash partitions, which merge them into Misra-Gries summaries. A summary has more counters than its partition's mass
(total n-gram count) divided by the threshold, so every frequent n-gram becomes a candidate; fingerprint collisions can
only add false positives. Each partition then sends every block just that block's candidate fingerprints, so the
candidate set is never broadcast. In the second pass, the blocks extract the text of the candidate n-grams and count by
text. Most frequent phrases occur in most blocks, so each task pre-aggregates its blocks' counts and shuffles them in
hash buckets (the `lot` column); a phrase only becomes a row once its total is known.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardiline.llm import arrays
from tardiline.llm.corpus import select_and_rebalance, text_or_empty
from tardiline.llm.words import WordSpans, build_byte_table
from tardiline.operators.joins import get_shuffle_partitions
from tardiline.operators.scratch import materialize

UNKNOWN_LANGUAGE = "und"
PARTITION_MASS = 1 << 22

# Characters that end a segment. Phrases never cross segment boundaries.
_SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_BYTE_TABLE = build_byte_table(_SEGMENT_DELIMITERS, lower_case=True)
_BLANK, _BREAK = b" \n"

# Using twice the counters that the guarantee requires halves the error, so rare n-grams can be pruned.
_CAPACITY_FACTOR = 2
_PARTS_PER_TASK = 4
_MOST_TASKS = 1 << 16
_AGGREGATION_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class MisraGries:
    """Misra-Gries summary with sorted keys. A key's true count exceeds its counter (0 if absent) by 0 to `error`."""

    keys: np.ndarray = field(default_factory=partial(np.zeros, 0, np.uint32))
    counters: np.ndarray = field(default_factory=partial(np.zeros, 0, np.int64))
    error: int = 0

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, error: int = 0) -> Self:
        """Build a summary from keys and counts, summing the counts of duplicate keys."""
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        group_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[
            : len(keys)
        ]
        return cls(
            keys[group_starts],
            np.add.reduceat(counts[order], group_starts, dtype=np.int64),
            error,
        )

    def merge(self, other: Self, capacity: int) -> Self:
        """Merge two summaries into at most `capacity` counters. The error is at most total mass / (capacity + 1)."""
        keys = np.concatenate([self.keys, other.keys])
        counters = np.concatenate([self.counters, other.counters])
        merged = self.of(keys, counters, self.error + other.error)
        if len(merged.keys) <= capacity:
            return merged
        decrement = int(np.partition(merged.counters, -capacity - 1)[-capacity - 1])
        keep_mask = merged.counters > decrement
        return type(self)(
            merged.keys[keep_mask],
            merged.counters[keep_mask] - decrement,
            merged.error + decrement,
        )

    def survivors(self, threshold: int) -> np.ndarray:
        """Return the keys that may occur at least `threshold` times. `threshold` must be greater than `error`."""
        return self.keys[self.counters + self.error >= threshold]


@dataclass(frozen=True)
class PhraseCounts:
    """Materialized results: `phrases` (`lang`, `phrase`, `n_words`, `count`) and `totals` (`lang`, word count `n`)."""

    phrases: DataFrame
    totals: DataFrame


def count_frequent_phrases(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    partition_mass: int = PARTITION_MASS,
) -> PhraseCounts:
    """Count, per `lang`, all phrases of 1 to `max_words` words that occur at least `min_count` times, with overlaps.

    Text is ASCII-lowercased; a phrase is consecutive words from one segment, joined by spaces. Null text is treated as
    empty and a null language as `und`. Duplicate rows are all counted, other columns are ignored, and empty input
    yields empty tables. A very long text is processed in full as its own block. `partition_mass`, the number of n-grams
    per hash partition, bounds the memory of each summary and determines task size; it does not affect the result.
    """
    if min(min_count, max_words, partition_mass) < 1:
        raise ValueError("min_count, max_words and partition_mass must be at least 1")
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias(
        "lang"
    )
    packed = select_and_rebalance(documents, language, text_or_empty()).mapInArrow(
        _pack_blocks, "lang string, n bigint, pieces binary"
    )
    blocks = materialize(
        packed.withColumn("block", F.monotonically_increasing_id()), "phrase-blocks"
    )
    totals = materialize(
        blocks.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals"
    )
    max_ngrams = max_words * (totals.agg(F.sum("n")).first()[0] or 0)
    n_parts = max(get_shuffle_partitions(blocks), max_ngrams // partition_mass + 1)
    n_tasks = max(
        get_shuffle_partitions(blocks),
        min(math.ceil(n_parts / _PARTS_PER_TASK), _MOST_TASKS),
    )

    summarize = partial(_summarize_blocks, max_words, n_parts)
    summaries = blocks.mapInArrow(
        summarize, "block bigint, part int, mass bigint, keys binary, counts binary"
    )
    # Emit each partition's rows twice, to build the summary and then to probe it, so a task holds only the summary.
    build_and_probe_rows = (
        summaries.repartitionById(n_tasks, "part")
        .withColumn("mass", F.sum("mass").over(Window.partitionBy("part")))
        .withColumn("is_question", F.explode(F.lit([False, True])))
        .withColumn("counts", F.when(~F.col("is_question"), F.col("counts")))
        .sortWithinPartitions("part", "is_question")
    )
    candidate_keys = build_and_probe_rows.mapInArrow(
        partial(_select_candidate_keys, min_count), "block bigint, keys binary"
    )
    keys_by_block = (
        candidate_keys.repartition(n_tasks, "block")
        .groupBy("block")
        .agg(F.collect_list("keys").alias("survivors"))
    )
    blocks_with_keys = (
        blocks.repartition(n_tasks, "block")
        .join(keys_by_block.hint("merge"), "block")
        .sortWithinPartitions("lang")
    )
    count_candidates = partial(_count_candidates, max_words, n_tasks)
    buckets = blocks_with_keys.mapInArrow(
        count_candidates,
        "lang string, lot int, phrases array<binary>, counts array<bigint>",
    )
    sorted_buckets = buckets.repartition("lang", "lot").sortWithinPartitions(
        "lang", "lot"
    )
    merge_counts = partial(_merge_bucket_counts, min_count)
    phrases = sorted_buckets.mapInArrow(
        merge_counts, "lang string, phrase string, n_words int, count bigint"
    )
    return PhraseCounts(materialize(phrases, "phrases"), totals)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack texts into compressed single-language blocks. Each word ends in a space, or a newline at a segment's end."""
    by_language = arrays.split_batches_by_key(
        (batch.sort_by("lang") for batch in batches), "lang"
    )
    for texts in arrays.split_batches_by_size(by_language, "text"):
        words = WordSpans.of(texts["text"], _BYTE_TABLE)
        delimiter_positions = np.flatnonzero(
            np.isin(
                arrays.flat_bytes(texts["text"])[0],
                list(_SEGMENT_DELIMITERS),
                kind="table",
            )
        )
        separators = np.full(len(words.starts) + 1, _BLANK, np.uint8)
        separators[
            np.concatenate(
                [np.searchsorted(words.starts, delimiter_positions), words.offsets]
            )
        ] = _BREAK
        word_bytes, offsets = arrays.flat_bytes(words.spelled())
        compressed = zstandard.compress(
            np.insert(word_bytes, offsets[1:], separators[1:]).tobytes(), 1
        )
        yield pa.record_batch(
            {
                "lang": texts["lang"][:1],
                "n": [len(words.starts)],
                "pieces": [compressed],
            }
        )


class _Block:
    """A decompressed block of words."""

    def __init__(self, lang: str, pieces: bytes) -> None:
        self._seed = np.uint64(xxhash.xxh64_intdigest(lang.encode()))
        data = np.frombuffer(zstandard.decompress(pieces), np.uint8)
        self._data = np.where(data == _BREAK, _BLANK, data)
        word_ends = np.flatnonzero(self._data == _BLANK)
        self._bounds = np.concatenate([[0], word_ends + 1])
        self._goes_on = data[word_ends] == _BLANK

    def ngrams(self, max_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to `max_words`, yield the start word indices and 64-bit hashes of n-grams within segments."""
        word_hashes = arrays.hash_spans(
            self._data, self._bounds[:-1], np.diff(self._bounds) - 1
        )
        starts = np.arange(len(word_hashes))
        hashes = self._seed
        for word_offset in range(max_words):
            hashes = arrays.splitmix64(hashes ^ word_hashes[starts + word_offset])
            yield starts, hashes
            can_extend = self._goes_on[starts + word_offset]
            starts = starts[can_extend]
            hashes = hashes[can_extend]

    def spell(self, starts: np.ndarray, n_words: int) -> pa.ChunkedArray:
        """Return the text of the n-grams at the given word indices, in arbitrary order, each with a trailing space."""
        chunks = (
            arrays.binary_array(self._data, self._bounds[shift::n_words]).take(
                aligned_starts // n_words
            )
            for shift in range(n_words)
            if len(aligned_starts := starts[starts % n_words == shift])
        )
        return pa.chunked_array(chunks, pa.large_binary())


def _summarize_blocks(
    max_words: int, n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield exact key counts per block and partition. A hash's high 32 bits pick the partition; the rest is the key."""
    for row in _iter_rows(batches):
        ngrams = _Block(row["lang"], row["pieces"]).ngrams(max_words)
        composite_keys = np.concatenate(
            [
                ((hashes >> 32) % n_parts << 32) | (hashes & 0xFFFFFFFF)
                for _, hashes in ngrams
            ]
        )
        composite_keys, counts = np.unique(composite_keys, return_counts=True)
        partition_ids = (composite_keys >> 32).astype(np.int32)
        offsets = np.flatnonzero(np.diff(partition_ids, prepend=-1, append=n_parts))
        yield pa.record_batch(
            {
                "block": np.full(len(offsets) - 1, row["block"]),
                "part": partition_ids[offsets[:-1]],
                "mass": np.add.reduceat(counts, offsets[:-1]),
                "keys": arrays.binary_array(
                    composite_keys.astype(np.uint32), offsets
                ).cast(pa.binary()),
                "counts": arrays.binary_array(counts.astype(np.uint32), offsets).cast(
                    pa.binary()
                ),
            }
        )


def _select_candidate_keys(
    threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each partition's summaries, then yield each block's keys that may reach the threshold."""
    keyed_batches = arrays.split_batches_by_key(
        arrays.split_batches_by_size(batches, "keys"), "part", "is_question"
    )
    for _, partition_batches in groupby(
        keyed_batches, lambda batch: batch["part"][0].as_py()
    ):
        summary = MisraGries()
        for batch in partition_batches:
            keys, offsets = _numbers(batch["keys"])
            if batch["is_question"][0].as_py():
                is_candidate = _is_in(keys, pa.array(summary.survivors(threshold)))
                candidate_offsets = arrays.lengths_to_offsets(is_candidate)[offsets]
                candidates = {
                    "block": batch["block"],
                    "keys": arrays.binary_array(
                        keys[is_candidate], candidate_offsets
                    ).cast(pa.binary()),
                }
                yield pa.record_batch(candidates).filter(np.diff(candidate_offsets) > 0)
            else:
                capacity = _CAPACITY_FACTOR * batch["mass"][0].as_py() // threshold + 1
                summary = summary.merge(
                    MisraGries.of(keys, _numbers(batch["counts"])[0]), capacity
                )


def _count_candidates(
    max_words: int, n_lots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate candidate counts across each language's blocks, and bucket them by a hash of the phrase."""
    for lang, blocks in groupby(_iter_rows(batches), lambda row: row["lang"]):
        for partial_sums in _sum_counts_in_batches(
            batch for block in blocks for batch in _count_block(block, max_words)
        ):
            data, offsets = arrays.flat_bytes(partial_sums["phrase"])
            bucket_ids = (
                arrays.hash_spans(data, offsets[:-1], np.diff(offsets)) % n_lots
            ).astype(np.int32)
            bucketed, (bucket_ids, sizes) = partial_sums.take(
                np.argsort(bucket_ids, kind="stable")
            ), np.unique(bucket_ids, return_counts=True)
            phrases, counts = (
                arrays.list_array(column, arrays.lengths_to_offsets(sizes))
                for column in bucketed.columns
            )
            yield pa.record_batch(
                {
                    "lang": [lang] * len(bucket_ids),
                    "lot": bucket_ids,
                    "phrases": phrases,
                    "counts": counts,
                }
            )


def _count_block(row: dict, max_words: int) -> Iterator[pa.RecordBatch]:
    """Count a block's candidate n-grams by text. False positives are harmless, as they stay below the threshold."""
    block = _Block(row["lang"], row["pieces"])
    candidate_keys = pa.array(np.frombuffer(b"".join(row["survivors"]), np.uint32))
    for n_words, (starts, hashes) in enumerate(block.ngrams(max_words), 1):
        ngram_texts = block.spell(
            starts[_is_in(hashes.astype(np.uint32), candidate_keys)], n_words
        )
        phrases, counts = pc.value_counts(ngram_texts).flatten()
        yield pa.record_batch(
            {
                "phrase": pc.binary_slice(phrases, 0, -1).cast(pa.binary()),
                "count": counts,
            }
        )


def _merge_bucket_counts(
    threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the phrases whose total count reaches the threshold. A task holds one bucket's totals at a time."""
    keyed_batches = arrays.split_batches_by_key(batches, "lang", "lot")
    for (lang, _), bucket_batches in groupby(
        keyed_batches, lambda batch: (batch["lang"][0].as_py(), batch["lot"][0].as_py())
    ):
        partial_counts = (
            {"phrase": batch["phrases"].flatten(), "count": batch["counts"].flatten()}
            for batch in bucket_batches
        )
        totals = reduce(
            _sum_by_phrase, _sum_counts_in_batches(map(pa.record_batch, partial_counts))
        )
        phrases, counts = totals.filter(
            pc.greater_equal(totals["count"], threshold)
        ).columns
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(counts)),
                "phrase": phrases.view(pa.string()),
                "n_words": pc.count_substring(phrases, " ").to_numpy() + 1,
                "count": counts,
            }
        )


def _sum_counts_in_batches(
    counted: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer phrase counts up to a size limit and yield the `_sum_by_phrase` of each buffer."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, counted):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _AGGREGATION_BATCH_BYTES:
            yield _sum_by_phrase(*buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _sum_by_phrase(*buffer)


def _sum_by_phrase(*counted: pa.RecordBatch) -> pa.RecordBatch:
    """Group by `phrase` and sum `count`."""
    combined = pa.concat_batches(counted)
    encoded = pc.dictionary_encode(combined["phrase"])
    sums = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(sums, encoded.indices.to_numpy(), combined["count"].to_numpy())
    return pa.record_batch({"phrase": encoded.dictionary, "count": sums})


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying one at a time because each can be megabytes in size."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _numbers(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flat_bytes(packed)
    return data.view(np.uint32), offsets // 4


def _is_in(keys: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return np.asarray(pc.is_in(keys, value_set))
