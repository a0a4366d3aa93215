"""Training data in MLlib's input format, prepared once for all cross-validation models."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardiline.functions.draws import random_int_below
from tardiline.model.boosting import (
    CATEGORICAL,
    NUMERIC_FEATURES,
    Boosting,
    FeatureSchema,
)
from tardiline.model.encoding import (
    CATEGORICAL_FEATURES,
    NUM_LEVELS,
    CategoryEncodings,
    FoldEncodings,
    TripFolds,
    count_digits,
    encoded,
    encode_out_of_fold_per_model,
    fit_fold_mean_encodings,
    fit_identity_encodings,
    augment_with_masked_rows,
)
from tardiline.operators.concurrent import run_concurrently
from tardiline.operators.scratch import enable_checkpoints
from tardiline.segments.features import TARGET
from tardiline.segments.observed import SEGMENT_KEY

Histogram = dict[float, int]

_ENCODED_COLUMNS = tuple(map(encoded, CATEGORICAL_FEATURES))

# With absolute loss, an MLlib tree shifts a prediction by up to the step size in label units, however small
# the residual is. One label unit is this multiple of the typical standard deviation among similar segments:
# large enough to converge in few trees, and small enough not to overshoot.
_LABEL_UNIT = 3.5

_TRIPS_PER_VALIDATION_TRIP = 5
_ROWS_PER_TASK = (2_000, 1_000_000)


@dataclass(frozen=True)
class TrainingSet:
    """One model's checkpointed training data: a `_row` ID, `_features`, `_label` and `_rate` (null for masked copies).

    A fifth of the trips are flagged `_is_validation` and used to tune the leaf size and number of trees, unless there
    are too few trips to split. MLlib requires at least as many rows as a digit has levels, so very small tables hold
    `copies` of each row. Concurrent fits size their partitioning for their `core_share` of the cluster.
    """

    rows: DataFrame
    schema: FeatureSchema
    codes: CategoryEncodings
    settings: Boosting
    is_split: bool
    copies: int
    n_rows: int
    core_share: float = 1.0


@dataclass(frozen=True)
class PreparedData:
    """Shuffled, checkpointed segments with each model's encodings and link parameters (centre, spread and scale)."""

    rows: DataFrame
    codes: FoldEncodings
    links: Sequence[tuple[float, float, float]]
    settings: Boosting

    def examples(self, model: int) -> TrainingSet:
        """Build the training set for one `TripFolds` model without shuffling the rows."""
        encodings = self.codes.of_model(model)
        digits = {}
        rate = F.col(TARGET)
        encoded_df = self.rows.filter(F.col("trip_fold") != model).withColumns(
            {name: F.col(name)[model] for name in _ENCODED_COLUMNS}
        )
        if self.settings.model_type == CATEGORICAL:
            encoded_df = augment_with_masked_rows(
                encoded_df, encodings, self.settings.seed
            )
            digits = count_digits(encodings)
            rate = F.when(F.col("_mask") == "none", rate)
        feature_cols = [*NUMERIC_FEATURES, *_ENCODED_COLUMNS]
        schema = FeatureSchema(
            self.settings.model_type,
            feature_cols,
            digits,
            encodings.unseen,
            *self.links[model],
        )
        target_cols = {"_label": schema.label_of(F.col(TARGET)), "_rate": rate}
        df = _checkpoint_with_row_ids(
            schema.assemble(encoded_df)
            .withColumns(target_cols)
            .select("_features", "_is_validation", *target_cols)
        )
        n_training, n_validation = df.agg(
            F.count_if(~df["_is_validation"]), F.count_if("_is_validation")
        ).first()
        if (copies := math.ceil(NUM_LEVELS / (n_training or n_validation))) > 1:
            df = _checkpoint_with_row_ids(
                df.withColumn("_row", F.explode(F.sequence(F.lit(1), F.lit(copies))))
            )
        n_rows = copies * (n_training + n_validation)
        return TrainingSet(
            df,
            schema,
            encodings,
            self.settings,
            bool(n_training and n_validation),
            copies,
            n_rows,
        )


def prepare_training_data(
    features_df: DataFrame, config: Boosting, n_folds: int = 0
) -> PreparedData:
    """Encode and shuffle the labeled rows of a materialized training table.

    To prevent leakage, none of a model's inputs, including its label scale, depend on targets in its held-out fold.
    """
    spark = features_df.sparkSession
    folds = TripFolds(n_folds, config.seed)
    segments = folds.deal(features_df)
    is_validation = (
        random_int_below(
            F.lit(_TRIPS_PER_VALIDATION_TRIP), config.seed, F.lit("watched"), "trip_id"
        )
        == 0
    )
    target_histograms, stddev_histograms = run_concurrently(
        spark,
        lambda: _compute_target_histograms(segments, folds),
        lambda: _compute_deviation_histograms(segments, folds),
    )
    if not all(target_histograms):
        raise ValueError("no segment has a target to learn from")
    link_params = list(map(_compute_link_params, target_histograms, stddev_histograms))
    if config.model_type == CATEGORICAL:
        scaled_target = F.array(
            *(
                (F.col(TARGET) - centre) / (2 * spread)
                for centre, spread, _ in link_params
            )
        )
        encodings = fit_identity_encodings(
            features_df, F.when(~is_validation, scaled_target), folds
        )
        encoded_df = encodings.encode(segments)
    else:
        encodings, encoded_df = run_concurrently(
            spark,
            lambda: fit_fold_mean_encodings(features_df, folds),
            lambda: encode_out_of_fold_per_model(features_df, folds),
        )

    # MLlib's results depend on partitioning, so derive it from the data alone, not the core count or input files.
    partitioned_df = encoded_df.repartition(
        _choose_num_partitions(sum(target_histograms[-1].values())), *SEGMENT_KEY
    ).sortWithinPartitions(*SEGMENT_KEY)
    df = partitioned_df.select(
        *SEGMENT_KEY, *NUMERIC_FEATURES, *_ENCODED_COLUMNS, TARGET, "trip_fold"
    )
    df = df.withColumn("_is_validation", is_validation)
    enable_checkpoints(spark)
    return PreparedData(
        df.checkpoint() if n_folds else df, encodings, link_params, config
    )


def _checkpoint_with_row_ids(df: DataFrame) -> DataFrame:
    """Add `_row` IDs and checkpoint, which preserves partitions and avoids shipping the encoding plan per tree level."""
    return df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def _compute_link_params(
    targets: Histogram, scatters: Histogram
) -> tuple[float, float, float]:
    """Return the median target, the spread (half the interquartile range, unless that is 0) and the label scale."""
    q1, median, q3 = (
        _histogram_quantile(targets, quantile) for quantile in (0.25, 0.5, 0.75)
    )
    mean_abs_deviation = sum(
        count * abs(value - median) for value, count in targets.items()
    ) / sum(targets.values())
    spread = (q3 - q1) / 2 or mean_abs_deviation or 1.0
    median_stddev = _histogram_quantile(scatters, 0.5) if scatters else 0.0
    return median, spread, _LABEL_UNIT * min(median_stddev or spread, spread) / spread


def _compute_target_histograms(
    segments: DataFrame, folds: TripFolds
) -> list[Histogram]:
    bins = (
        segments.groupBy(_to_significant_digits(TARGET))
        .agg(folds.per_model(F.count, F.col(TARGET)))
        .collect()
    )
    return [
        {value: counts[model] for value, counts in sorted(bins) if counts[model]}
        for model in folds.models
    ]


def _compute_deviation_histograms(
    segments: DataFrame, folds: TripFolds
) -> list[Histogram]:
    """Return each model's histogram of target standard deviations per edge and weather state, weighted by count."""

    def summarize_target(target: Column) -> Column:
        return F.struct(
            F.round(F.stddev(target), 6).alias("scatter"), F.count(target).alias("n")
        )

    stats_df = segments.groupBy(*CATEGORICAL_FEATURES).agg(
        folds.per_model(summarize_target, F.col(TARGET)).alias("models")
    )
    stats_df = stats_df.select(F.posexplode("models").alias("model", "group")).filter(
        "group.n > 1"
    )
    bins = sorted(
        stats_df.groupBy("model", _to_significant_digits("group.scatter"))
        .agg(F.sum("group.n"))
        .collect()
    )
    return [
        {value: count for bin_model, value, count in bins if bin_model == model}
        for model in folds.models
    ]


def _to_significant_digits(col_name: str) -> Column:
    """Round to three significant digits. Unlike a quantile sketch, the resulting histogram is partition-independent."""
    return F.format_string("%.2e", col_name).cast("double")


def _histogram_quantile(histogram: Histogram, quantile: float) -> float:
    cumulative_counts = list(accumulate(histogram.values()))
    return list(histogram)[
        bisect_left(cumulative_counts, quantile * cumulative_counts[-1])
    ]


def _choose_num_partitions(n_rows: int) -> int:
    """Scale partition count and size with the square root of the row count, up to the maximum rows per task."""
    min_rows, max_rows = _ROWS_PER_TASK
    return max(math.isqrt(n_rows // min_rows), math.ceil(n_rows / max_rows))
