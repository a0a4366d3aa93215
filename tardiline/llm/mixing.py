"""Resampling of sources to target mixture weights by entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate r, its expected number of copies. Rates stay as close to 1 as possible, measured by
r log r - r, subject to each source's word count meeting its target and no rate exceeding `max_copies`. The solution is
r = min(max_copies, exp(tilt * size)), with one tilt per source, found by minimising the convex dual with Newton's
method. Long documents shift more words for the same entropy cost, so they are downsampled or upsampled first.

Sources stay in DataFrames throughout, so their number is unbounded. The only data ever grouped is counts per source
and size, and blocks of a few thousand documents without their text.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardiline.functions.draws import random_sort_key
from tardiline.llm.corpus import broadcast_if_small, unique_column_name, word_count
from tardiline.operators.joins import join_null_safe
from tardiline.operators.ordered import position, scan_groups
from tardiline.operators.scratch import materialize

WeightFunction = Callable[[DataFrame], DataFrame]

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-5
_DOCUMENTS_PER_BLOCK = 512
_ROUNDING_ATTEMPTS = 64
_ROUNDING_TOLERANCE = 5e-4


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name. The key None matches the null source."""
    non_null_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = F.create_map(
        *(F.lit(part) for entry in non_null_weights.items() for part in entry)
    ).cast("map<string, double>")
    weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
        F.try_element_at(lookup, F.col("source"))
    )
    return lambda sources_df: sources_df.withColumn(
        "weight", F.coalesce(weight, F.lit(float(default_weight)))
    )


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns `weights` round-robin to sources sorted in code-point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = scan_groups(sources_df, [], ["source"], {"place": position()})
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        ).drop("place")

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return a per-row sampling plan: `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies`.

    Sizes are in words, and `target` is the source's target word count. `budget` times the total word count is allocated
    to sources by weight. Each source is capped at `max_copies` times its size, and the excess is redistributed to the
    others. Null is treated as a regular source. Text that is null or has no words gets size 0 and rate 1, unless its
    source has words but a zero target. Rows with the same id, source and size get the same number of copies. The result
    depends on `seed`, but not on row order or partitioning. Long texts are never split or truncated, other columns are
    ignored, and empty input produces empty output.
    """
    sizes_df = documents.select(
        F.col("doc_id").cast("bigint"),
        "source",
        word_count(F.col("text")).alias("size"),
    )
    distinct_docs_df = materialize(
        sizes_df.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")),
        "sizes",
    )
    histogram_df = materialize(
        distinct_docs_df.groupBy("source", "size").agg(F.sum("n_rows").alias("n_rows")),
        "size-counts",
    )
    sources_df = histogram_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n_rows")).alias("source_size"),
        F.sum("n_rows").alias("source_rows"),
        F.coalesce(F.min(F.nullif("size", F.lit(0))), F.lit(1)).alias("shortest"),
    )
    weighted_df = materialize(weight_fn(materialize(sources_df, "sources")), "weights")
    tilts_df = _solve_tilts(
        histogram_df, _with_targets(weighted_df, budget, max_copies), max_copies
    )

    rates_df = join_null_safe(distinct_docs_df, tilts_df, ["source"]).select(
        *distinct_docs_df.columns,
        "source_size",
        "target",
        _rate(max_copies).alias("rate"),
        random_sort_key(seed, "doc_id", "source", "size").alias("lot"),
        F.pmod("lot", F.ceil(F.col("source_rows") / _DOCUMENTS_PER_BLOCK)).alias(
            "block"
        ),
    )
    rounded_df = rates_df.groupBy("source", "block").applyInArrow(
        _round_block, rates_df.withColumn("copies", F.lit(0)).schema
    )
    exploded_df = rounded_df.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "n_rows"))
    )
    return exploded_df.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat or drop each row according to the plan's `copies`, leaving all columns, including the id, unchanged."""
    join_keys = {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "size": word_count(F.col("text")),
    }
    aliases = {
        name: unique_column_name(documents, f"planned_{name}")
        for name in (*join_keys, "copies", "copy")
    }
    changes_df = (
        plan.filter("copies != 1")
        .select(*join_keys, "copies")
        .distinct()
        .withColumnsRenamed(aliases)
    )
    changes_df = broadcast_if_small(materialize(changes_df, "changes"))
    size_col = unique_column_name(documents, "size")
    sized_df, join_keys["size"] = documents.withColumn(
        size_col, join_keys["size"]
    ), F.col(size_col)
    joined_df = sized_df.join(
        changes_df,
        [key.eqNullSafe(F.col(aliases[name])) for name, key in join_keys.items()],
        "left",
    )
    copies = F.array_repeat(F.lit(True), F.coalesce(aliases["copies"], F.lit(1)))
    return joined_df.withColumn(aliases["copy"], F.explode(copies)).drop(
        size_col, *aliases.values()
    )


def _with_targets(sources_df: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until the budget is met or no source can take more."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight, min_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.min(weight),
        ).first()
        if (min_weight or 0) < 0:
            raise ValueError("weights must not be negative")
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _solve_tilts(
    histogram_df: DataFrame, sources_df: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for all tilts at once. Each iteration aggregates the dual's gradient and curvature and takes a safeguarded step.

    Newton's method is applied to log(words) = log(target), which converges in fewer iterations than the untransformed
    equation. If a step would leave the bracket containing the solution, the solver falls back to bisection.
    """
    target = F.col("target")
    tilt = F.col("tilt")
    words = F.col("words")
    size = F.col("size").cast("double")
    max_tilt = math.log(max_copies + 1) / F.col("shortest")
    state_df = sources_df.select(
        "source",
        "source_size",
        "source_rows",
        "target",
        F.when(target >= max_copies * F.col("source_size"), max_tilt)
        .otherwise(0.0)
        .alias("tilt"),
        F.least(
            F.log(F.try_divide(target, "source_size")) / F.col("shortest"), F.lit(0.0)
        ).alias("low"),
        max_tilt.alias("high"),
    )
    state_columns = state_df.columns
    rate = _rate(max_copies)
    expected_words = F.col("n_rows") * size * rate
    for _ in range(_MAX_NEWTON_STEPS):
        stats = join_null_safe(histogram_df, state_df, ["source"]).groupBy(
            *state_columns
        )
        curvature = _fixed_point_sum(F.when(rate < max_copies, expected_words * size))
        stats = materialize(
            stats.agg(
                _fixed_point_sum(expected_words).alias("words"),
                curvature.alias("curvature"),
            ),
            "tilts",
        )
        is_converged = F.abs(words - target) <= F.greatest(
            _TOLERANCE * target, F.lit(0.01)
        )
        if not stats.filter(~is_converged).count():
            return stats
        low = F.when(words < target, tilt).otherwise(F.col("low"))
        high = F.when(words > target, tilt).otherwise(F.col("high"))
        newton_tilt = tilt + F.log(F.try_divide(target, words)) * F.try_divide(
            words, "curvature"
        )
        next_tilt = (
            F.when(is_converged, tilt)
            .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
            .otherwise((low + high) / 2)
        )
        state_df = stats.withColumns(
            {"tilt": next_tilt, "low": low, "high": high}
        ).select(*state_columns)
    raise ArithmeticError(f"the rates did not settle in {_MAX_NEWTON_STEPS} steps")


def _rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(
        (F.col("target") > 0) | (F.col("source_size") == 0), capped_rate
    ).otherwise(0.0)


def _fixed_point_sum(value: Column) -> Column:
    """Sum in fixed point so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 9)")).cast("double")


def _round_block(block: pa.Table) -> pa.Table:
    """Stochastically round rates to integer `copies`, keeping the block's word count close to its expected value.

    A single sample can be far off for a small block, so the best of several attempts is used.
    """
    block = block.sort_by([("size", "descending"), ("lot", "ascending")])
    rates = block["rate"].to_numpy()
    sizes = block["size"].to_numpy() * block["n_rows"].to_numpy()
    base_copies = np.floor(rates)
    rng = np.random.default_rng(block["lot"][0].as_py() % 2**64)
    best_copies, min_error = base_copies, math.inf
    for _ in range(_ROUNDING_ATTEMPTS):
        copies = base_copies + _sample_extra_copies(
            sizes, rates - base_copies, rng.random(len(sizes))
        )
        if (error := abs((copies - rates) @ sizes)) < min_error:
            best_copies, min_error = copies, error
        if min_error <= max(0.5, _ROUNDING_TOLERANCE * (rates @ sizes)):
            break
    return block.append_column("copies", pa.array(best_copies.astype(np.int32)))


def _sample_extra_copies(
    sizes: np.ndarray, probabilities: np.ndarray, random_values: np.ndarray
) -> list[bool]:
    """Sample which documents get an extra copy, longest first, so later draws offset the error of earlier ones."""
    remaining_words = expected_words = float(probabilities @ sizes)
    available_words = int(sizes[probabilities > 0].sum())
    selected = []
    for size, probability, random_value in zip(
        sizes.tolist(), probabilities.tolist(), random_values.tolist()
    ):
        available_words -= size * (probability > 0)
        excess = size - remaining_words
        shortfall = remaining_words - available_words
        is_forced = max(excess, shortfall) > 0
        selected.append(
            probability > 0
            and (
                excess < shortfall
                if is_forced
                else random_value * expected_words < probability * remaining_words
            )
        )
        remaining_words -= size * selected[-1]
        expected_words -= size * probability
    return selected
