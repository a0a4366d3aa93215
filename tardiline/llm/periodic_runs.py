"""Detect periodic runs: spans of text that repeat the same word sequence, with a period of any length.

Periods are grouped into octaves (power-of-two ranges): 1, then 2-3, then 4-7, and so on. For each octave, boundaries
are spaced closely enough that every run must cross one, and the window of words around each boundary forms a tile.
Z-functions at the boundary measure how far each period extends in both directions within the tile. Tiles are processed
independently, and the resulting fragments are shuffled by document and period and merged into runs. A cheap prefilter
first prunes tiles that cannot contain a fragment, so ordinary prose is neither materialized nor shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardiline.llm import arrays
from tardiline.llm.corpus import select_and_rebalance, text_or_empty
from tardiline.llm.words import WordSpans, span_coverage_mask
from tardiline.operators.joins import get_shuffle_partitions
from tardiline.operators.scratch import materialize

_RUNS_TYPE = "array<struct<start: bigint, period: bigint, length: bigint>>"
_TILE_SCHEMA = "row bigint, octave bigint, boundary bigint, before bigint, words binary"
_FRAGMENT_COLUMNS = ("row", "period", "start", "end")


@dataclass(frozen=True)
class RepetitionSettings:
    """Run thresholds: at least `min_words` words and at least `min_repeats` repetitions of the smallest period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")

    def stride(self, octave: int) -> int:
        """Return the boundary spacing for periods in `[octave, 2 * octave)`.

        Any run with such a period has at least this many consecutive words that match the word one period later.
        """
        periods = range(octave, min(2 * octave, octave + self.min_words + 1))
        return min(
            max(self.min_words, self.min_repeats * period) - period
            for period in periods
        )


def find_periodic_runs(
    documents: DataFrame, repetition: RepetitionSettings = RepetitionSettings()
) -> DataFrame:
    """Return `doc_id`, `runs` (sorted structs of `start`, `period`, `length`) and the `collapsed` text for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs are maximal and may overlap. The
    collapsed text drops every word after the first period of a run and joins the rest with single spaces. Null text is
    treated as empty. Very long texts are searched in full, with their tiles distributed across tasks. Duplicate rows
    and ids are preserved, other columns are ignored, and empty input produces no rows. The input is scanned
    twice.
    """
    texts = select_and_rebalance(documents, "doc_id", text_or_empty())
    non_candidates = texts.mapInArrow(
        partial(_prefilter_rows, repetition, False), texts.schema
    )
    candidates = texts.mapInArrow(
        partial(_prefilter_rows, repetition, True), texts.schema
    )
    candidates = materialize(
        candidates.withColumn("row", F.monotonically_increasing_id()),
        "repetitive-texts",
    )

    tiles = candidates.select("row", "text").mapInArrow(
        partial(_explode_tiles, repetition), _TILE_SCHEMA
    )
    fragments = tiles.repartition(
        get_shuffle_partitions(tiles), "row", "octave", "boundary"
    ).mapInArrow(
        partial(_solve_tiles, repetition),
        ", ".join(f"{name} bigint" for name in _FRAGMENT_COLUMNS),
    )
    empty_runs = F.array().cast(_RUNS_TYPE)
    with_runs = candidates.join(_merge_fragments(fragments, repetition), "row", "left")
    with_runs = with_runs.select(
        "doc_id", "text", F.coalesce("runs", empty_runs).alias("runs")
    )
    result = with_runs.mapInArrow(_collapse_runs, with_runs.schema).unionByName(
        non_candidates.withColumn("runs", empty_runs)
    )
    return result.select("doc_id", "runs", F.col("text").alias("collapsed"))


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), max_by_repeats)


def z_function(words: list[int], end: int) -> list[int]:
    """Return the length of the longest common prefix of `words` and `words[i:]` for each index `i` below `end`."""
    size = len(words)
    z, left, right = [size] + [0] * (end - 1), 0, 0
    for i in range(1, min(end, size)):
        matched = min(right - i, z[i - left]) if i < right else 0
        while i + matched < size and words[matched] == words[i + matched]:
            matched += 1
        z[i] = matched
        if i + matched > right:
            left, right = i, i + matched
    return z


def solve_tile(
    words: list[int], boundary: int, octave: int, stride: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(period, start, end)` for each span around the boundary whose words match those one period later.

    Spans shorter than the stride, or whose period is a multiple of a smaller one, belong to no run and are skipped.
    """
    z_forward = z_function(words[boundary:], 2 * octave)
    # Concatenate the reversed prefix up to the boundary, a sentinel, and the reversed prefix up to the longest period's end.
    max_period_end = min(len(words), boundary + 2 * octave - 1)
    reversed_words = [*words[:boundary][::-1], -1, *words[:max_period_end][::-1]]
    z_backward = z_function(reversed_words, max_period_end + 2 - octave)
    min_period = 1
    for period in filter(z_forward.__getitem__, range(octave, 2 * octave)):
        backward_length = z_backward[max_period_end + 1 - period]
        if backward_length + z_forward[period] >= stride:
            while min_period + z_forward[min_period] < period:
                min_period += 1
            if min_period == period or period % min_period:
                yield period, boundary - backward_length, boundary + z_forward[period]


class _Tiling:
    """Dictionary-encodes the words of a batch as collision-free integer ids and finds its candidate tiles."""

    def __init__(self, texts: pa.Array, repetition: RepetitionSettings) -> None:
        self.words = WordSpans.of(texts)
        self._repetition = repetition
        self.numbers = self.words.spelled().dictionary_encode().indices.to_numpy()

    def boundaries(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each octave with the text indices and batch positions of boundaries whose tile may contain a fragment."""
        offsets = self.words.offsets
        sizes = np.diff(self.words.offsets)
        min_repeats = self._repetition.min_repeats
        for octave in takewhile(
            lambda octave: min_repeats * octave <= sizes.max(),
            (1 << power for power in count()),
        ):
            stride = self._repetition.stride(octave)
            tile_offsets = arrays.lengths_to_offsets(
                np.where(
                    sizes >= min_repeats * octave, -((octave - sizes) // stride), 0
                )
            )
            text_indices = arrays.parent_indices(tile_offsets)
            positions = offsets[text_indices] + stride * arrays.local_indices(
                tile_offsets
            )
            candidate_tiles = self._not_ruled_out(
                positions,
                offsets[text_indices],
                offsets[text_indices + 1],
                octave,
                stride,
            )
            yield octave, text_indices[candidate_tiles], positions[candidate_tiles]

    def _not_ruled_out(
        self,
        positions: np.ndarray,
        text_starts: np.ndarray,
        text_ends: np.ndarray,
        octave: int,
        stride: int,
    ) -> np.ndarray:
        """Return the indices of the tiles that pass the prefilter.

        A fragment covers its boundary and half a stride on one side, so its period must match at every probe there.
        """
        word_ids, half_stride = self.numbers, stride // 2
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(word_ids, (0, 2 * octave)), octave
        )
        tiles, periods = np.nonzero(
            windows[positions + octave] == word_ids[positions, None]
        )
        candidates = []
        for direction in (1, -1):
            tile, period = tiles, periods + octave
            for probe_offset in {
                half_stride,
                half_stride * 3 // 4,
                half_stride // 2,
                half_stride // 4,
            } - {0}:
                probe_positions = positions[tile] + direction * probe_offset
                is_match = (probe_positions >= text_starts[tile]) & (
                    probe_positions + period < text_ends[tile]
                )
                is_match[is_match] = (
                    word_ids[probe_positions[is_match]]
                    == word_ids[(probe_positions + period)[is_match]]
                )
                tile, period = tile[is_match], period[is_match]
            candidates.append(tile[positions[tile] + period < text_ends[tile]])
        return np.union1d(*candidates)


def _prefilter_rows(
    repetition: RepetitionSettings, suspects: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows with a candidate tile if `suspects` is true, otherwise the rest, with whitespace normalized."""
    for batch in arrays.split_batches_by_size(batches, "text"):
        tiling = _Tiling(batch["text"], repetition)
        has_tile = np.zeros(len(batch), bool)
        for _, text_indices, _ in tiling.boundaries():
            has_tile[text_indices] = True
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": tiling.words.joined()}
        ).filter(has_tile == suspects)


def _explode_tiles(
    repetition: RepetitionSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per candidate tile, spanning from the previous boundary to the next one plus the longest period."""
    for batch in arrays.split_batches_by_size(batches, "text"):
        tiling = _Tiling(batch["text"], repetition)
        for octave, text_indices, positions in tiling.boundaries():
            stride = repetition.stride(octave)
            text_starts = tiling.words.offsets[text_indices]
            tile_starts = np.maximum(positions - stride, text_starts)
            sizes = (
                np.minimum(
                    positions + stride + 2 * octave - 1,
                    tiling.words.offsets[text_indices + 1],
                )
                - tile_starts
            )
            offsets = arrays.lengths_to_offsets(sizes)
            words = tiling.numbers[
                np.repeat(tile_starts, sizes) + arrays.local_indices(offsets)
            ]
            yield pa.record_batch(
                {
                    "row": batch["row"].take(text_indices),
                    "octave": np.full(len(text_indices), octave),
                    "boundary": positions - text_starts,
                    "before": positions - tile_starts,
                    "words": arrays.binary_array(words, offsets).cast(pa.binary()),
                }
            )


def _solve_tiles(
    repetition: RepetitionSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "words"):
        fragments = [
            (
                row,
                period,
                boundary - local_boundary + start,
                boundary - local_boundary + end,
            )
            for row, octave, boundary, local_boundary, words in zip(
                *batch.to_pydict().values()
            )
            for period, start, end in solve_tile(
                np.frombuffer(words, np.int32).tolist(),
                local_boundary,
                octave,
                repetition.stride(octave),
            )
        ]
        yield pa.record_batch(
            list(np.array(fragments, np.int64).reshape(-1, len(_FRAGMENT_COLUMNS)).T),
            list(_FRAGMENT_COLUMNS),
        )


def _merge_fragments(fragments: DataFrame, repetition: RepetitionSettings) -> DataFrame:
    """Merge overlapping or adjacent fragments of the same period into sorted `runs` per `row`, dropping short runs."""
    window = Window.partitionBy("row", "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    min_length = F.greatest(
        F.lit(repetition.min_words), repetition.min_repeats * F.col("period")
    )
    return (
        fragments.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn(
            "run",
            F.count_if("is_apart").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("row", "period", "run")
        .agg(
            F.min("start").alias("start"),
            (F.max("end") - F.min("start") + F.col("period")).alias("length"),
        )
        .filter(F.col("length") >= min_length)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias(
                "runs"
            )
        )
    )


def _collapse_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_size(batches, "text"):
        words = WordSpans.of(batch["text"])
        starts, periods, lengths = map(np.asarray, batch["runs"].flatten().flatten())
        starts = starts + np.repeat(words.offsets[:-1], batch["runs"].value_lengths())
        is_repeat = span_coverage_mask(
            len(words.starts), starts + periods, starts + lengths
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": words.joined(~is_repeat),
                "runs": batch["runs"],
            }
        )
