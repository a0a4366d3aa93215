"""Categorical encoding of routes, stops and weather states.

Encodings are lookup tables joined to the rows, so a network can have any number of routes and stops. The encodings
for all cross-validation models are computed in one aggregation, in which each model excludes its held-out fold.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardiline.functions.draws import random_int_below, standard_normal
from tardiline.functions.numbers import clip
from tardiline.operators.joins import join_null_safe
from tardiline.operators.ordered import position, scan_groups
from tardiline.operators.scratch import materialize
from tardiline.schemas import EDGE_KEY
from tardiline.segments.features import TARGET
from tardiline.segments.observed import SEGMENT_KEY

CATEGORICAL_FEATURES = (*EDGE_KEY, "state")
ENCODINGS_SCHEMA = "feature string, value string, code double"

NUM_LEVELS = 32
_LEVEL_SMOOTHING = 20
_LEVEL_STEEPNESS = 4.0
_TYPICAL_SCALED_TARGET_RANGE = (-2.0, 2.0)


def encoded(feature: str) -> str:
    """Return the name of a feature's encoded column."""
    return f"enc_{feature}"


def filter_labeled_segments(segments: DataFrame) -> DataFrame:
    """Return the segments with a non-null target."""
    return segments.filter(F.col(TARGET).isNotNull())


@dataclass(frozen=True)
class CategoryEncodings:
    """A materialized lookup table of `feature`, `value` and `code`, with a fallback code for unseen values."""

    table: DataFrame
    unseen: float | None

    def encode(
        self, df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
    ) -> DataFrame:
        """Add an encoded column for each feature. Null is treated as a regular category."""
        for feature in features:
            df = _join_feature_encodings(
                df, self.table.select("feature", "value", "code"), feature
            )
        unseen_code = F.lit(self.unseen).cast("double")
        return df.withColumns(
            {name: F.coalesce(name, unseen_code) for name in map(encoded, features)}
        )


@dataclass(frozen=True)
class TripFolds:
    """A split of trips into `count` folds. Model k holds out fold k, so model `count` trains on all folds."""

    count: int = 0
    seed: int = 42

    @property
    def models(self) -> range:
        return range(self.count + 1)

    def deal(self, segments: DataFrame) -> DataFrame:
        """Return the labeled segments with their assigned `trip_fold`, which is -1 if there are no folds."""
        fold = (
            random_int_below(F.lit(self.count), self.seed, "trip_id").cast("int")
            if self.count
            else F.lit(-1)
        )
        return filter_labeled_segments(segments).withColumn("trip_fold", fold)

    def per_model(self, aggregate: Callable[[Column], Column], value: Column) -> Column:
        """Return an array with the aggregate of `value` over each model's training folds. Requires `trip_fold`."""
        return F.array(
            *(
                aggregate(F.when(F.col("trip_fold") != model, value))
                for model in self.models
            )
        )


@dataclass(frozen=True)
class FoldEncodings:
    """The `CategoryEncodings` of all `TripFolds` models. `code` and `unseen` have one element per model."""

    table: DataFrame
    unseen: Sequence[float | None]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add an array of encodings for each feature, with null for models that have not seen the value."""
        for feature in CATEGORICAL_FEATURES:
            df = _join_feature_encodings(df, self.table, feature)
        return df

    def of_model(self, model: int) -> CategoryEncodings:
        encodings_df = self.table.withColumn("code", F.col("code")[model]).dropna(
            subset="code"
        )
        return CategoryEncodings(encodings_df, self.unseen[model])


def category_means(segments: DataFrame) -> DataFrame:
    """Return the labeled segment count `n` and the `mean_rate` for each `feature` and `value`."""
    return (
        _unpivot_categories(filter_labeled_segments(segments), TARGET)
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"), F.avg(TARGET).alias("mean_rate"))
    )


def compute_global_mean(segments: DataFrame) -> float | None:
    """Return the mean target over all segments."""
    return segments.agg(F.avg(TARGET)).first()[0]


def mean_codes(segments: DataFrame) -> CategoryEncodings:
    """Fit target encodings that map each value to its mean target, and unseen values to the global mean."""
    return fit_fold_mean_encodings(segments, TripFolds()).of_model(0)


def fit_fold_mean_encodings(segments: DataFrame, folds: TripFolds) -> FoldEncodings:
    """Fit the target encodings of `mean_codes` for each model."""
    labeled_df = folds.deal(segments)
    means = folds.per_model(F.avg, F.col(TARGET))
    encodings_df = (
        _unpivot_categories(labeled_df, "trip_fold", TARGET)
        .groupBy("feature", "value")
        .agg(means.alias("code"))
    )
    return FoldEncodings(
        materialize(encodings_df, "mean-codes"), labeled_df.agg(means).first()[0]
    )


def fit_identity_encodings(
    segments: DataFrame, scaled_target: Column, folds: TripFolds
) -> FoldEncodings:
    """Assign each feature value a unique code whose base-`NUM_LEVELS` digits are used as categorical features.

    `scaled_target` holds the centred and scaled target for each model, or null where it must not be used. Values with
    a similar mean target share the last digit, with rare values smoothed towards the middle, so a single split can
    separate thousands of stops. The other digits distinguish values within that group. No code ends in 0, which is
    reserved for unseen values.
    """

    def build_level_stats(model: int) -> Column:
        is_training = F.col("trip_fold") != model
        # Cast to decimal so that the sum does not depend on row order.
        clipped_target = F.when(
            is_training,
            clip(F.col("leaning")[model], _TYPICAL_SCALED_TARGET_RANGE).cast(
                "decimal(8, 6)"
            ),
        )
        smoothed_mean = F.coalesce(F.sum(clipped_target).cast("double"), F.lit(0.0)) / (
            F.count(clipped_target) + _LEVEL_SMOOTHING
        )
        level = 1 + F.floor(
            (NUM_LEVELS - 1) / (1 + F.exp(-_LEVEL_STEEPNESS * smoothed_mean))
        )
        return F.struct(
            F.lit(model).alias("model"),
            level.alias("level"),
            (-F.count_if(is_training)).alias("rarity"),
        )

    unpivoted_df = _unpivot_categories(
        folds.deal(segments).withColumn("leaning", scaled_target),
        "trip_fold",
        "leaning",
    )
    stats_df = unpivoted_df.groupBy("feature", "value").agg(
        F.array(*map(build_level_stats, folds.models)).alias("standings")
    )
    levels_df = materialize(
        stats_df.select("feature", "value", F.inline("standings")).filter("rarity < 0"),
        "levels",
    )
    ranked_df = scan_groups(
        levels_df,
        ["model", "feature", "level"],
        ["rarity", "value"],
        {"place": position()},
    )
    code = (F.col("level") + NUM_LEVELS * (F.col("place") - 1)).cast("double")
    codes = F.array(
        *(F.max(F.when(F.col("model") == model, code)) for model in folds.models)
    )
    encodings_df = ranked_df.groupBy("feature", "value").agg(codes.alias("code"))
    return FoldEncodings(
        materialize(encodings_df, "codes"), [0.0 for _ in folds.models]
    )


def augment_with_masked_rows(
    encoded_df: DataFrame, encodings: CategoryEncodings, seed: int
) -> DataFrame:
    """Add copies of some rows, labeled by `_mask`, that mask features a prediction request may lack.

    A quarter of the rows are copied with their route and stops encoded as unseen. Trees send unknown categories down
    the branch with the highest rates, so these copies teach them what to predict for a new route. Another quarter are
    copied without the trip and edge delay history, which can only be estimated for a journey, so that it is not
    confounded with the weather.
    """
    bucket = random_int_below(F.lit(4), seed, F.lit("mask"), *SEGMENT_KEY)
    sampled_mask = (
        F.when(bucket == 0, "place").when(bucket == 1, "past").otherwise("none")
    )
    masks = {
        "place": dict.fromkeys(
            map(encoded, ("route_id", "origin_stop_id", "dest_stop_id")),
            encodings.unseen,
        ),
        "past": {
            "lag1_inc_sec": 0.0,
            "origin_dep_delay_sec": 0.0,
            "edge_hist_rate_mean": None,
        },
    }
    masked_cols = {
        name: F.when(F.col("_mask") == mask, fill_value).otherwise(F.col(name))
        for mask, fill_values in masks.items()
        for name, fill_value in fill_values.items()
    }
    return encoded_df.withColumn(
        "_mask", F.explode(F.array_distinct(F.array(F.lit("none"), sampled_mask)))
    ).withColumns(masked_cols)


def count_digits(encodings: CategoryEncodings) -> dict[str, int]:
    """Return the number of digits each encoded column needs for the codes from `fit_identity_encodings`."""
    num_digits = F.length(
        F.conv(F.max("code").cast("bigint").cast("string"), 10, NUM_LEVELS)
    )
    return {
        encoded(feature): count
        for feature, count in encodings.table.groupBy("feature")
        .agg(num_digits)
        .collect()
    }


def encode_out_of_fold(
    segments: DataFrame, num_folds: int = 5, noise: float = 0.02, seed: int = 42
) -> DataFrame:
    """Add out-of-fold target encodings for training, to avoid leaking a segment's own target.

    Labeled segments are assigned to folds round-robin in edge and hour order, so each edge is distributed evenly.
    `exact_<feature>` is the value's mean target in the other folds, falling back to the global mean.
    `enc_<feature>` adds Gaussian noise scaled by `noise` times the standard deviation of that feature's encodings.
    """
    encoded_df = encode_out_of_fold_per_model(
        segments, TripFolds(seed=seed), num_folds, noise
    ).drop("trip_fold")
    col_names = [
        name
        for feature in CATEGORICAL_FEATURES
        for name in (f"exact_{feature}", encoded(feature))
    ]
    return encoded_df.withColumns({name: F.col(name)[0] for name in col_names})


def encode_out_of_fold_per_model(
    segments: DataFrame, trip_folds: TripFolds, num_folds: int = 5, noise: float = 0.02
) -> DataFrame:
    """Add the encodings of `encode_out_of_fold` as arrays with one element per model."""
    sort_cols = [*EDGE_KEY, "hour", "origin_seq", *SEGMENT_KEY]
    numbered_df = scan_groups(
        trip_folds.deal(segments), [], sort_cols, {"fold": position()}
    )
    folds_df = materialize(
        numbered_df.withColumn("fold", ((F.col("fold") - 1) % num_folds).cast("int")),
        "dealt",
    )
    means_df = materialize(
        _compute_out_of_fold_means(folds_df, trip_folds), "fold-means"
    )
    stddevs = _compute_encoding_stddevs(means_df)

    encoded_df = folds_df
    for feature in CATEGORICAL_FEATURES:
        encoded_df = _join_feature_encodings(
            encoded_df, means_df.drop("n"), feature, "fold"
        )
    output_cols = {}
    for feature in CATEGORICAL_FEATURES:
        exact, gaussian = F.col(encoded(feature)), standard_normal(
            trip_folds.seed, F.lit(feature), *SEGMENT_KEY
        )
        jittered = (
            exact[model] + noise * stddevs.get((feature, model), 0.0) * gaussian
            for model in trip_folds.models
        )
        output_cols |= {f"exact_{feature}": exact, encoded(feature): F.array(*jittered)}
    return encoded_df.withColumns(output_cols)


def _compute_out_of_fold_means(folds_df: DataFrame, trip_folds: TripFolds) -> DataFrame:
    """Return each model's in-fold segment count `n` and out-of-fold mean `code` per feature, value and fold."""
    category_window = Window.partitionBy("feature", "value")
    target = F.col(TARGET)

    def out_of_fold_mean(model: int, global_mean: float | None) -> Column:
        fold_stats = (
            F.coalesce(F.col(name)[model], F.lit(0)) for name in ("total", "n")
        )
        return F.coalesce(
            F.try_divide(
                *(F.sum(stat).over(category_window) - stat for stat in fold_stats)
            ),
            F.lit(global_mean),
        )

    codes = map(
        out_of_fold_mean,
        trip_folds.models,
        folds_df.agg(trip_folds.per_model(F.avg, target)).first()[0],
    )
    return (
        _unpivot_categories(folds_df, "trip_fold", "fold", TARGET)
        .groupBy("feature", "value", "fold")
        .agg(
            trip_folds.per_model(F.sum, target).alias("total"),
            trip_folds.per_model(F.count, target).alias("n"),
        )
        .select("feature", "value", "fold", "n", F.array(*codes).alias("code"))
    )


def _compute_encoding_stddevs(means_df: DataFrame) -> dict[tuple[str, int], float]:
    """Return the population standard deviation of the encodings per feature and model, weighted by segment count."""
    keys = ["feature", "model"]
    exploded_df = means_df.select(
        "feature", F.posexplode(F.arrays_zip("n", "code")).alias("model", "mean")
    )
    exploded_df = exploded_df.select(*keys, "mean.*").filter("n > 0")
    weighted_means_df = exploded_df.groupBy(*keys).agg(
        (F.sum(F.col("n") * F.col("code")) / F.sum("n")).alias("centre")
    )
    variance = F.sum(F.col("n") * F.pow(F.col("code") - F.col("centre"), 2)) / F.sum(
        "n"
    )
    stddev = F.when(F.min("code") < F.max("code"), F.sqrt(variance)).otherwise(0.0)
    # Safe to broadcast: there is only one row per feature and model.
    rows = (
        exploded_df.join(F.broadcast(weighted_means_df), keys)
        .groupBy(*keys)
        .agg(stddev)
        .collect()
    )
    return {(feature, model): value for feature, model, value in rows}


def _unpivot_categories(df: DataFrame, *id_cols: str) -> DataFrame:
    return df.unpivot(list(id_cols), list(CATEGORICAL_FEATURES), "feature", "value")


def _join_feature_encodings(
    df: DataFrame, encodings_df: DataFrame, feature: str, *extra_join_keys: str
) -> DataFrame:
    feature_df = encodings_df.filter(F.col("feature") == feature).drop("feature")
    lookup_df = feature_df.withColumnsRenamed(
        {"value": feature, "code": encoded(feature)}
    )
    return join_null_safe(df, lookup_df, [feature, *extra_join_keys])
