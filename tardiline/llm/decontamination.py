"""Benchmark decontamination: detect test questions and answers that have leaked into a corpus.

Each word n-gram (window) of the benchmark is a pattern in an Aho-Corasick automaton. The automaton matches words
rather than characters: each word is encoded as two symbols, so its size does not depend on word length. Each text is
scanned once, and match positions are mapped to word indices and then to offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tardiline.llm import arrays
from tardiline.llm.chunks import WorkerSingleton
from tardiline.llm.corpus import (
    lower_ascii,
    select_and_rebalance,
    text_or_empty,
    unique_column_name,
)
from tardiline.llm.words import WordSpans, build_byte_table, span_coverage_mask
from tardiline.operators.scratch import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BYTE_TABLE = build_byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)

_WINDOWS_PER_PASSAGE = 512
_SYMBOLS_PER_WORD = 2
_NODE_BYTES = 80
_SCAN_BYTES = 1 << 20

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["first_word", "n_words", "start", "end"], pa.int64())
)
_MATCHES_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "items": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Benchmark:
    """A test set whose `items` have an `item_id` and the text columns in `fields`, such as a question and an answer.

    A window is `window` consecutive words of one field, or the whole field if it is shorter. Null fields and fields
    with no words yield no windows. Ids are cast to string, with null as the empty string, and rows with the same id
    form one item. `automaton_bytes` limits the size of what is broadcast and built on each worker. A larger benchmark
    is sharded across several automata, each requiring one pass over the corpus, with the same result.
    """

    items: DataFrame
    fields: Sequence[str] = ("text",)
    window: int = 10
    automaton_bytes: int = 256 << 20

    def passages(self) -> DataFrame:
        """Return the `words` of each `item_id`, splitting long fields into overlapping passages so no window is lost."""
        item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias(
            "item_id"
        )
        last_window_start = F.greatest(F.size("words") - self.window + 1, F.lit(1))
        return (
            self.items.select(item_id, F.explode(F.array(*self.fields)).alias("field"))
            .select(
                "item_id",
                F.regexp_extract_all(
                    lower_ascii(F.col("field")), F.lit(_WORD_PATTERN), 0
                ).alias("words"),
            )
            .where(F.size("words") > 0)
            .withColumn(
                "first",
                F.explode(
                    F.sequence(F.lit(1), last_window_start, F.lit(_WINDOWS_PER_PASSAGE))
                ),
            )
            .select(
                "item_id",
                F.slice(
                    "words", F.col("first"), _WINDOWS_PER_PASSAGE + self.window - 1
                ).alias("words"),
            )
            .distinct()
        )


def find_contamination(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, matched word count `n_hit`, `spans` and sorted ids of matched `items`.

    Matching ignores ASCII case and punctuation. A span is a maximal run of words covered by matching windows. It has
    `first_word` and `n_words`, plus `start` and exclusive `end` as zero-based character offsets in the original text.
    Null text is treated as empty and long texts are not truncated. Duplicate rows and ids are preserved, and extra
    columns are ignored. Empty input produces empty output, and an empty benchmark produces no matches. Matching does
    not shuffle the texts.
    """
    matches = _with_matches(
        select_and_rebalance(documents, "doc_id", "text"), benchmark, "found"
    ).select("doc_id", "found.*")
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("bigint"), lambda acc, span: acc + span["n_words"]
    )
    return matches.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items")


def drop_contaminated(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    matches_col = unique_column_name(documents, "found")
    return (
        _with_matches(documents, benchmark, matches_col)
        .where(F.size(F.col(matches_col)["spans"]) == 0)
        .drop(matches_col)
    )


def remove_contaminated_spans(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Remove the `find_contamination` spans from `text`, preserving all rows and other columns. Null stays null."""
    matches_col = unique_column_name(documents, "found")
    spans = F.col(matches_col)["spans"]
    cleaned_text = F.arrow_udf(_remove_spans, "string")(
        F.when(F.size(spans) > 0, F.col("text")), spans["start"], spans["end"]
    )
    text = F.coalesce(cleaned_text, F.col("text"))
    return (
        _with_matches(documents, benchmark, matches_col)
        .withColumn("text", text)
        .drop(matches_col)
    )


class WindowAutomaton:
    """Aho-Corasick automaton over the word windows in the output of `Benchmark.passages`."""

    def __init__(self, passages: pa.Table, window: int) -> None:
        word_lists = passages["words"].combine_chunks()
        encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        symbols = self._spell(encoded.indices.to_numpy())
        offsets = _SYMBOLS_PER_WORD * arrays.lengths_to_offsets(
            word_lists.value_lengths().to_numpy()
        )

        items_by_pattern = defaultdict(set)
        for item_id, start, end in zip(
            passages["item_id"].to_pylist(), offsets, offsets[1:]
        ):
            width = min(_SYMBOLS_PER_WORD * window, end - start)
            for pos in range(start, end - width + 1, _SYMBOLS_PER_WORD):
                items_by_pattern[symbols[pos : pos + width]].add(item_id)
        for pattern_id, pattern in enumerate(items_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()
        self._lengths = np.array(
            [len(pattern) // _SYMBOLS_PER_WORD for pattern in items_by_pattern],
            np.int64,
        )
        # Deduplicate item sets, so the windows of a passage shared by many items all reference a single set.
        set_ids: dict[frozenset[str], int] = {}
        self._set_numbers = np.array(
            [
                set_ids.setdefault(frozenset(ids), len(set_ids))
                for ids in items_by_pattern.values()
            ],
            np.int64,
        )
        self._item_sets = list(set_ids)

    def scan(self, texts: pa.Array, prior_matches: pa.StructArray) -> pa.StructArray:
        """Scan non-null texts and merge the results with `prior_matches` from earlier automata, which may be null."""
        words = WordSpans.of(texts, _BYTE_TABLE)
        text_indices, first_words, pattern_ids = self._matches(words)
        prior_spans = pc.struct_field(prior_matches, "spans")
        prior_items = pc.struct_field(prior_matches, "items")
        prior_text_indices = arrays.parent_indices(
            arrays.lengths_to_offsets(
                prior_spans.value_lengths().fill_null(0).to_numpy()
            )
        )
        prior_first_words, prior_lengths, *_ = map(
            np.asarray, prior_spans.flatten().flatten()
        )
        first_words = np.concatenate(
            [first_words, words.offsets[prior_text_indices] + prior_first_words]
        )
        is_hit = span_coverage_mask(
            len(words.starts),
            first_words,
            first_words + np.concatenate([self._lengths[pattern_ids], prior_lengths]),
        )

        items = [set(ids or ()) for ids in prior_items.to_pylist()]
        for pair_key in np.unique(
            text_indices * len(self._item_sets) + self._set_numbers[pattern_ids]
        ).tolist():
            text_index, set_id = divmod(pair_key, len(self._item_sets))
            items[text_index] |= self._item_sets[set_id]
        spans = _find_match_spans(texts, words, is_hit)
        items = pa.array(map(sorted, items), _MATCHES_TYPE["items"].type)
        return pa.StructArray.from_arrays(
            [np.diff(words.offsets), spans, items], _MATCHES_TYPE.names
        )

    def _matches(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and pattern id of each match that lies within a single text."""
        word_ids = pc.index_in(words.spelled(), self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        matches = (
            self._automaton.iter(self._spell(word_ids.to_numpy()))
            if len(self._automaton)
            else ()
        )
        last_symbols, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        last_words = last_symbols // _SYMBOLS_PER_WORD
        text_indices = np.searchsorted(words.offsets, last_words, "right") - 1
        first_words = last_words + 1 - self._lengths[pattern_ids]
        is_within_text = first_words >= words.offsets[text_indices]
        return (
            text_indices[is_within_text],
            first_words[is_within_text],
            pattern_ids[is_within_text],
        )

    def _spell(self, word_ids: np.ndarray) -> str:
        """Encode each word id as two symbols from disjoint alphabets, so matches can only start at word boundaries."""
        base = math.isqrt(len(self._vocabulary)) + 1
        digits = np.column_stack([1 + word_ids // base, 1 + base + word_ids % base])
        return digits.astype("<u4").tobytes().decode("utf-32-le")


def _find_match_spans(
    texts: pa.Array, words: WordSpans, is_hit: np.ndarray
) -> pa.ListArray:
    """Return the maximal runs of matched words in each text, with their character offsets."""
    continues_run = np.zeros(len(is_hit) + 1, bool)
    continues_run[1:-1] = is_hit[1:] & is_hit[:-1]
    continues_run[words.offsets] = False
    first_words = np.flatnonzero(is_hit & ~continues_run[:-1])
    last_words = np.flatnonzero(is_hit & ~continues_run[1:])
    offsets = np.searchsorted(first_words, words.offsets)
    text_indices = arrays.parent_indices(offsets)

    data, text_starts = arrays.flat_bytes(texts)
    continuation_bytes = np.flatnonzero((data & 0xC0) == 0x80)
    byte_offsets = np.stack(
        [text_starts[text_indices], words.starts[first_words], words.ends[last_words]]
    )
    origin, start, end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    fields = [
        first_words - words.offsets[text_indices],
        last_words + 1 - first_words,
        start - origin,
        end - origin,
    ]
    return arrays.list_array(
        pa.StructArray.from_arrays(fields, _SPAN_TYPE.names), offsets
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove the spans in a single pass per text; Spark's `substr` would rescan from the start for every span."""
    cleaned_texts = (
        text
        and "".join(
            text[start:end] for start, end in zip([0, *span_ends], [*span_starts, None])
        )
        for text, span_starts, span_ends in zip(
            texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
        )
    )
    return pa.array(cleaned_texts, pa.string())


def _with_matches(
    documents: DataFrame, benchmark: Benchmark, output_col: str
) -> DataFrame:
    """Add the benchmark matches for each document as the struct column `output_col`."""
    if benchmark.window < 1:
        raise ValueError("a window needs at least one word")
    passages = materialize(benchmark.passages(), "benchmark")
    n_nodes = F.size("words").cast("bigint") * benchmark.window * _SYMBOLS_PER_WORD
    estimated_bytes = passages.agg(
        F.sum(
            n_nodes * _NODE_BYTES + F.octet_length(F.concat_ws("", "item_id", "words"))
        )
    ).first()[0]
    n_automata = (estimated_bytes or 0) // benchmark.automaton_bytes + 1

    df = documents.withColumn(
        output_col, F.lit(None).cast(from_arrow_type(_MATCHES_TYPE))
    )
    for shard_id in range(n_automata):
        shard = passages.where(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(n_automata)) == shard_id
        ).toArrow()
        scan_udf = _make_scan_udf(
            WorkerSingleton(
                documents.sparkSession, WindowAutomaton, shard, benchmark.window
            )
        )
        df = materialize(df, "scanned") if shard_id else df
        df = df.withColumn(output_col, scan_udf(text_or_empty(), output_col))
    return df


def _make_scan_udf(
    automaton: WorkerSingleton[WindowAutomaton],
) -> Callable[..., Column]:
    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def scan(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        batches = arrays.split_batches_by_size(
            [pa.record_batch({"text": texts, "earlier": prior_matches})],
            "text",
            _SCAN_BYTES,
        )
        return pa.chunked_array(
            [automaton.get().scan(*batch.columns) for batch in batches], _MATCHES_TYPE
        ).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference to its result.
    return scan.asNondeterministic()
