"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split, left to right, into the longest phrases that occur in a language's reference text; a suffix
automaton of the reference finds them in one step per byte. Phrases per byte, multiplied by the log of the reference
length, estimates the text's cross entropy, and the language with the lowest estimate is predicted.

Texts are normalized to lowercase letters and single spaces, then parsed in full. Parsing is vectorized with NumPy over
fixed-size windows, and a window is reparsed once the end state of the preceding window is known.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardiline.functions.draws import random_int_below
from tardiline.llm import arrays
from tardiline.llm.chunks import WorkerSingleton
from tardiline.llm.corpus import broadcast_if_small, select_and_rebalance, text_or_empty
from tardiline.operators.scratch import materialize

UNDETERMINED = "und"
_WINDOW_SIZE = 256
_SAMPLE_KEY_RANGE = 2**52
# Prefer texts short enough that this many fit in a reference, so that no single text dominates it.
_MIN_TEXTS = 16
# Below this many windows, sequential parsing is faster than vectorized parsing.
_MIN_WINDOWS = 32
_SPACE_BYTE = ord(" ")
# Sentinel bytes that never occur in normalized text.
_PADDING, _TEXT_END = 0, 1


class _TextNormalizer:
    """Normalizes texts to lowercase letters, combining marks and single spaces, lazily caching each code point."""

    def __init__(self) -> None:
        self._reduced = np.zeros(sys.maxunicode + 1, np.uint32)

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized texts as a ragged array of UTF-8 bytes. Each text starts and ends with a space."""
        code_points = np.frombuffer(
            "".join(f" {text}  " for text in texts).encode("utf-32-le"), np.uint32
        )
        normalized = self._reduced.take(code_points)
        if not normalized.all():
            for character in map(chr, np.unique(code_points[normalized == 0])):
                is_letter_or_mark = unicodedata.category(character)[0] in "LM"
                self._reduced[ord(character)] = (
                    ord(character.lower()[0]) if is_letter_or_mark else _SPACE_BYTE
                )
            normalized = self._reduced.take(code_points)
        normalized[np.cumsum([len(text) + 3 for text in texts]) - 1] = _TEXT_END
        keep_mask = np.append(
            True, (normalized[1:] != _SPACE_BYTE) | (normalized[:-1] != _SPACE_BYTE)
        )
        data = np.frombuffer(str(normalized[keep_mask], "utf-32-le").encode(), np.uint8)
        text_ends = np.flatnonzero(data == _TEXT_END)
        return data[data != _TEXT_END], np.append(
            0, text_ends - np.arange(len(text_ends))
        )


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return the transitions of the suffix automaton that, from state 0, matches exactly the reference's substrings."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


class PhraseCounter:
    """A suffix automaton stored as a dense transition table, in which a mismatching byte starts the next phrase.

    Each entry is twice the offset of the next state's row, plus 1 if the transition starts a new phrase.
    """

    def __init__(self, reference: bytes) -> None:
        transitions = build_suffix_automaton(reference)
        columns = {
            byte: column for column, byte in enumerate([_PADDING, *transitions[0]])
        }
        self._columns = np.array(
            [columns.get(byte, len(columns)) for byte in range(256)], np.uint8
        )
        width = len(columns) + 1
        # The last row matches nothing: it is the initial state and the state after an unknown byte.
        self._unmatched = len(transitions) * width
        restart_states = [
            self._unmatched,
            *(state * width for state in transitions[0].values()),
            self._unmatched,
        ]
        table = np.tile(
            2 * np.array(restart_states, np.int32) + 1, len(transitions) + 1
        )
        table[::width] -= 1
        indices = [
            state * width + columns[byte]
            for state, edges in enumerate(transitions)
            for byte in edges
        ]
        table[indices] = [
            2 * width * target for edges in transitions for target in edges.values()
        ]
        self._table = table

    def count(self, windows: np.ndarray, window_offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each text. `windows` has one window per column; `window_offsets` delimits the texts."""
        start_states = np.full(windows.shape[1], self._unmatched, np.int32)
        phrase_counts, end_states = self._parse_together(windows, start_states)
        is_continuation = np.ones(len(start_states) + 1, bool)
        is_continuation[window_offsets] = False

        def find_stale_windows() -> np.ndarray:
            return np.flatnonzero(
                is_continuation[:-1] & (start_states != np.roll(end_states, 1))
            )

        # Parses from different start states converge quickly, so reparsing rarely changes a window's end state.
        stale = find_stale_windows()
        n_prev_stale = math.inf
        while _MIN_WINDOWS <= len(stale) <= n_prev_stale / 2:
            start_states[stale] = end_states[stale - 1]
            phrase_counts[stale], end_states[stale] = self._parse_together(
                windows.take(stale, axis=1), start_states[stale]
            )
            stale, n_prev_stale = find_stale_windows(), len(stale)
        for i in stale.tolist():
            while is_continuation[i] and start_states[i] != end_states[i - 1]:
                start_states[i] = end_states[i - 1]
                phrase_counts[i], end_states[i] = self._parse_alone(
                    windows[:, i], int(start_states[i])
                )
                i += 1
        return np.add.reduceat(phrase_counts, window_offsets[:-1])

    def _parse_together(
        self, windows: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros(windows.shape[1], np.int32)
        for input_bytes in windows:
            entries = self._table.take(states + self._columns.take(input_bytes))
            phrase_counts += entries & 1
            states = entries >> 1
        return phrase_counts, states

    def _parse_alone(self, window: np.ndarray, state: int) -> tuple[int, int]:
        table, phrase_count = memoryview(self._table), 0
        for column in self._columns.take(window).tolist():
            state, starts_phrase = divmod(table[state + column], 2)
            phrase_count += starts_phrase
        return phrase_count, state


def split_into_windows(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split a ragged array of non-empty texts into the padded windows and offsets that `PhraseCounter.count` takes."""
    lengths = np.diff(offsets)
    padded = np.insert(data, np.repeat(offsets[1:], -lengths % _WINDOW_SIZE), _PADDING)
    return np.ascontiguousarray(
        padded.reshape(-1, _WINDOW_SIZE).T
    ), arrays.lengths_to_offsets(-(-lengths // _WINDOW_SIZE))


class _LanguageIdentifier:
    """Per-worker classifier that holds one automaton per language."""

    def __init__(self, references: Mapping[str, bytes]) -> None:
        self._languages = np.array(sorted(references), object)
        self._counters = [
            PhraseCounter(references[language]) for language in self._languages
        ]
        bits_per_phrase = np.log2(
            [len(references[language]) for language in self._languages]
        )
        self._phrase_costs = bits_per_phrase / bits_per_phrase.max(initial=1)
        self._reduce = _TextNormalizer()

    def identify(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score of each text."""
        texts = column.fill_null("").to_pylist()
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        alpha_indices = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if alpha_indices and self._counters:
            data, offsets = self._reduce([texts[i] for i in alpha_indices])
            lengths = np.diff(offsets)
            windows = split_into_windows(data, offsets)
            phrase_counts = np.stack(
                [counter.count(*windows) for counter in self._counters], axis=1
            )
            costs = phrase_counts * self._phrase_costs
            best = costs.argmin(axis=1)
            probability = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(
                axis=1
            )
            match_ratio = 1 - (phrase_counts[np.arange(len(best)), best] - 1) / (
                lengths - 1
            )
            languages[alpha_indices], scores[alpha_indices] = (
                self._languages[best],
                probability * match_ratio,
            )
        return languages, scores


def build_reference_texts(
    labelled: DataFrame,
    documents_per_language: int = 400,
    bytes_per_language: int = 64 << 10,
    total_bytes: int = 1 << 20,
    seed: int = 0,
) -> dict[str, bytes]:
    """Build a reference text for each `lang` from a bounded sample that is independent of the partitioning.

    Up to `documents_per_language` rows are sampled by hash, and as many of their texts are included as fit in
    `bytes_per_language`, or in an equal share of `total_bytes` if that is smaller. Texts are never truncated: if none
    fits, the shortest is used. A worker needs about 250 bytes of memory per reference byte. Rows with a null label or
    no letters are ignored, and duplicate rows count once.
    """
    valid_df = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample_key = (
        random_int_below(F.lit(_SAMPLE_KEY_RANGE), seed, "doc_id", "text", "lang")
        / _SAMPLE_KEY_RANGE
    )
    valid_df = valid_df.select("lang", sample_key.alias("lot"), "text")
    language_stats = valid_df.groupBy("lang").agg(
        F.count("*").alias("n"), F.min("lot").alias("first")
    )
    language_stats = materialize(language_stats, "languages")
    byte_budget = min(bytes_per_language, total_bytes // max(1, language_stats.count()))

    # Thresholding the sample key selects roughly the right number of rows without sorting a language in one task.
    sample = valid_df.join(broadcast_if_small(language_stats), "lang")
    sample = sample.filter(
        F.col("lot") <= F.col("first") + documents_per_language / F.col("n")
    )
    sample = materialize(
        sample.select(
            "lang", "lot", F.make_valid_utf8("text").alias("text")
        ).distinct(),
        "sample",
    )
    candidates = sorted(sample.select("lang", "lot", F.octet_length("text")).collect())
    by_language = (
        list(rows)[:documents_per_language]
        for _, rows in groupby(candidates, lambda row: row.lang)
    )
    selected_keys = [
        key
        for rows in by_language
        for key in _select_keys_within_budget([row[1:] for row in rows], byte_budget)
    ]
    keys_df = labelled.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_keys, pa.float64())})
    )
    selected_df = sample.join(keys_df, "lot", "semi").select("lang", "lot", "text")
    texts_by_language = groupby(sorted(selected_df.collect()), lambda row: row.lang)
    return {
        lang: _TextNormalizer()([" ".join(row.text for row in rows)])[0].tobytes()
        for lang, rows in texts_by_language
    }


def _select_keys_within_budget(
    candidates: Sequence[tuple[float, int]], byte_budget: int
) -> list[float]:
    """Select the keys to include from (sample key, text length) pairs, allowing for a leading space and one per text."""
    keys, remaining_bytes = [], byte_budget - 1
    for _, key, length in sorted(
        (_MIN_TEXTS * length > byte_budget, key, length) for key, length in candidates
    ):
        if length < remaining_bytes:
            keys.append(key)
            remaining_bytes -= length + 1
    return keys or [min(candidates, key=lambda row: row[::-1])[0]]


def identify_languages(
    documents: DataFrame, references: Mapping[str, bytes]
) -> DataFrame:
    """Predict each row's language from `text` alone, returning `doc_id`, `lang_pred` and a `score` from 0 to 1.

    The score is the predicted language's softmax probability times the fraction of bytes that extend a match; it is
    near 0 for a script that no reference contains. Ties are broken by language name. Null texts, texts without letters,
    and all texts when there are no references get `und` with score 0. Very long texts are parsed in full, duplicate
    rows get the same prediction, other columns are ignored, and empty input yields no rows.
    """
    identifier = WorkerSingleton(
        documents.sparkSession, _LanguageIdentifier, dict(references)
    )

    def identify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(
            batches, "text", arrays.BATCH_BYTES // 2
        ):
            languages, scores = identifier.get().identify(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(languages),
                    "score": scores,
                }
            )

    texts = select_and_rebalance(
        documents, F.col("doc_id").cast("bigint"), text_or_empty()
    )
    return texts.mapInArrow(
        identify_batches, "doc_id bigint, lang_pred string, score double"
    )


def filter_by_language_score(
    documents: DataFrame, references: Mapping[str, bytes], min_score: float = 0.02
) -> DataFrame:
    """Return the rows that `identify_languages` scores above `min_score`, unchanged and without a shuffle.

    The default threshold rejects texts without letters and texts in a script that no reference contains. Raises
    `ValueError` if `references` is empty, since every row would be rejected.
    """
    if not references:
        raise ValueError(
            "no language is known; learn references from documents that have a label in lang"
        )
    identifier = WorkerSingleton(
        documents.sparkSession, _LanguageIdentifier, dict(references)
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(
            batches, "text", arrays.BATCH_BYTES // 2
        ):
            yield batch.filter(identifier.get().identify(batch["text"])[1] > min_score)

    return select_and_rebalance(documents, "*").mapInArrow(
        filter_batches, documents.schema
    )
