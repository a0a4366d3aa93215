"""Permutation importance for individual features and feature groups."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardiline.functions.draws import random_sort_key
from tardiline.model.boosting import NUMERIC_FEATURES, DelayModel
from tardiline.model.encoding import CATEGORICAL_FEATURES, encoded
from tardiline.operators.ordered import position, scan_groups
from tardiline.operators.scratch import materialize
from tardiline.schemas import EDGE_KEY, EVENT_WEATHER
from tardiline.segments.features import TARGET
from tardiline.segments.observed import SEGMENT_KEY

# Correlated features look unimportant when permuted individually, so they are also permuted as groups.
FEATURE_GROUPS = {
    "weather": tuple(EVENT_WEATHER),
    "calendar": ("hour", "is_rush", "dow", "is_weekend"),
    "running": ("headway_min", "lag1_inc_sec", "origin_dep_delay_sec"),
    "place": (*EDGE_KEY, "sched_hop_min", "distance_km", "edge_hist_rate_mean"),
}

_MODEL_INPUTS = {name: name for name in NUMERIC_FEATURES} | {
    name: encoded(name) for name in CATEGORICAL_FEATURES
}
_PERMUTATION_GROUPS = {name: (name,) for name in _MODEL_INPUTS} | FEATURE_GROUPS


def permutation_importance(
    model: DelayModel, segments_df: DataFrame, seed: int = 42
) -> DataFrame:
    """Return `n_segments`, `model_mae`, `shuffled_mae` and `importance` (the MAE increase) per `feature` or group.

    The segments should be held out from training and must have targets. All features share one row permutation, so the
    rows are permuted once and all variants are scored in a single pass. Empty input produces an empty result.
    """
    encoded_df = model.codes.encode(segments_df).select(
        *SEGMENT_KEY, TARGET, *_MODEL_INPUTS.values()
    )
    baseline_df = materialize(model.score_encoded(encoded_df, "own_rate"), "scored")
    baseline_error, permuted_error = (
        F.abs(F.col(rate_col) - F.col(TARGET))
        for rate_col in ("own_rate", "shuffled_rate")
    )
    n_segments, n_scored, baseline_mae = baseline_df.agg(
        F.count("*"), F.count(baseline_error), F.avg(baseline_error)
    ).first()
    model_mae = F.lit(baseline_mae).cast("double")
    importance = F.try_divide(F.sum("rise"), F.lit(n_scored))

    permuted_df = model.score_encoded(
        _build_permuted_rows(with_donor_rows(baseline_df, seed)), "shuffled_rate"
    )
    zero_importance_df = baseline_df.limit(1).select(
        F.explode(F.lit([*_PERMUTATION_GROUPS])), F.lit(0.0)
    )
    return (
        permuted_df.select("feature", (permuted_error - baseline_error).alias("rise"))
        .union(zero_importance_df)
        .groupBy("feature")
        .agg(
            F.lit(n_segments).cast("bigint").alias("n_segments"),
            model_mae.alias("model_mae"),
            (model_mae + importance).alias("shuffled_mae"),
            importance.alias("importance"),
        )
    )


def _build_permuted_rows(paired_df: DataFrame) -> DataFrame:
    """Explode each row per `feature` or group, substituting the donor's values. Unchanged variants are skipped."""

    def differs_from_donor(group_features: tuple[str, ...]) -> Column:
        columns = (_MODEL_INPUTS[name] for name in group_features)
        return reduce(
            or_,
            (~F.col(column).eqNullSafe(F.col("donor")[column]) for column in columns),
        )

    def permute_column(name: str, column: str) -> Column:
        containing_groups = [
            group
            for group, group_features in _PERMUTATION_GROUPS.items()
            if name in group_features
        ]
        return (
            F.when(F.col("feature").isin(containing_groups), F.col("donor")[column])
            .otherwise(F.col(column))
            .alias(column)
        )

    changed_groups = F.array(
        *(
            F.when(differs_from_donor(group_features), group)
            for group, group_features in _PERMUTATION_GROUPS.items()
        )
    )
    variants_df = paired_df.withColumn("feature", F.explode(changed_groups)).dropna(
        subset="feature"
    )
    return variants_df.select(
        "feature",
        TARGET,
        "own_rate",
        *map(permute_column, _MODEL_INPUTS, _MODEL_INPUTS.values())
    )


def with_donor_rows(segments_df: DataFrame, seed: int) -> DataFrame:
    """Add a `donor` struct to each row of a materialized segments table, sampled from that table without replacement.

    Two independent random orderings are joined on row position, which makes every permutation equally likely.
    """

    def add_random_position(salt: str) -> DataFrame:
        keyed_df = segments_df.withColumn(
            "_lot", random_sort_key(seed, F.lit(salt), *SEGMENT_KEY)
        )
        return scan_groups(
            keyed_df, [], ["_lot", *SEGMENT_KEY], {"_seat": position()}
        ).drop("_lot")

    donors_df = add_random_position("donor").select(
        "_seat", F.struct(*segments_df.columns).alias("donor")
    )
    return add_random_position("receiver").join(donors_df, "_seat").drop("_seat")
