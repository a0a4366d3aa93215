"""Tune a model's leaf size and number of trees on validation trips, then fit it.

MLlib's built-in early stopping has no patience setting and evaluates the label, not the rate. Trees are therefore
trained in batches, each continuing from the residuals of the previous ones, with the error evaluated between batches.

On large tables MLlib fits only the first tree, and `binned` builds the same remaining trees at a fraction of the cost.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardiline.model.binned import BoostingHistory, boost, get_bin_thresholds
from tardiline.model.boosting import Boosting, DelayModel
from tardiline.model.encoding import NUM_LEVELS
from tardiline.model.examples import TrainingSet, prepare_training_data
from tardiline.model.sign_trees import LEAST_SPLIT_GAIN, to_mllib_trees
from tardiline.operators.concurrent import run_concurrently
from tardiline.operators.scratch import rolling_checkpoint

Trees = list[DecisionTreeRegressionModel]

# MLlib starts every fit with a tree that predicts label means. Scaling the residuals and step size by this factor keeps
# all of that tree's splits below the minimum gain; later trees see only residual signs, which scaling preserves.
_SHRINK = 2.0**-100

# Round errors before comparing them so that floating-point summation order cannot break ties.
_ERROR_DECIMALS = 9

# Checkpoint often: all trees since the last checkpoint are serialized into every task at every tree level.
_TREES_PER_CHECKPOINT = 3

# Below this row count job startup dominates, and MLlib's jobs have the advantage of not needing Python workers.
_ROWS_WORTH_BINNING = 50_000

# At or below this many rows per core, cores spend most of a binned fit idle between jobs.
_ROWS_THAT_LEAVE_A_CORE_IDLE = 150_000


@dataclass(frozen=True)
class Trial:
    """The result for one leaf size: the rate MAE after each round, and `first_trees(n)` to get the first n trees."""

    leaf_rows: int
    first_trees: Callable[[int], Trees]
    training_errors: list[float]
    validation_errors: list[float]

    @property
    def best_error(self) -> float:
        return min(self.validation_errors)

    @property
    def best_round(self) -> int:
        """The smallest number of trees that achieves the lowest validation error."""
        return self.validation_errors.index(self.best_error) + 1


@dataclass(frozen=True)
class TuningResult:
    """One trial per leaf size, all run on the same training set."""

    examples: TrainingSet
    trials: Sequence[Trial]

    @property
    def best(self) -> Trial:
        """The trial with the lowest validation error. Ties go to the larger leaf size."""
        return min(self.trials, key=lambda trial: (trial.best_error, -trial.leaf_rows))

    def best_model(self) -> DelayModel:
        """Return the best trial's model at its best round, without refitting on the validation trips."""
        return _build_model(self.examples, self.best.first_trees(self.best.best_round))

    def refitted_model(self) -> DelayModel:
        """Refit on both training and validation trips with the best leaf size and number of trees."""
        return fit_with_params(self.examples, self.best.leaf_rows, self.best.best_round)

    def curves(self) -> DataFrame:
        """Return the learning curves: training and validation MAE for every leaf size and round tried."""
        rows = [
            (trial.leaf_rows, n_trees, *errors)
            for trial in self.trials
            for n_trees, errors in enumerate(
                zip(trial.training_errors, trial.validation_errors), 1
            )
        ]
        schema = (
            "leaf_rows int, n_trees int, training_mae double, validation_mae double"
        )
        return self.examples.rows.sparkSession.createDataFrame(rows, schema)


def fit_model(features_df: DataFrame, settings: Boosting = Boosting()) -> DelayModel:
    """Tune the leaf size and number of trees, then fit on all labeled rows of a materialized training table."""
    return tune_model(features_df, settings).refitted_model()


def tune_model(features_df: DataFrame, settings: Boosting = Boosting()) -> TuningResult:
    """Run `tune` on a materialized training table."""
    return tune(prepare_training_data(features_df, settings).examples(0))


def tune(examples: TrainingSet) -> TuningResult:
    """Try each leaf size with early stopping. With too few trips to split, train and validate on all of them."""
    df, is_validation = examples.rows, F.col("_is_validation")
    if not examples.is_split:
        df = df.union(df.withColumn("_is_validation", ~is_validation))
    if _should_use_binned_trainer(examples):

        def should_continue(history: BoostingHistory) -> bool:
            return (
                rounds_due(_round_errors(history.validation_errors), examples.settings)
                > 0
            )

        return TuningResult(
            examples,
            _run_binned_trials(
                replace(examples, rows=df),
                examples.settings.leaf_sizes,
                should_continue,
            ),
        )
    trial_tasks = (
        partial(_run_mllib_trial, examples, df, size)
        for size in examples.settings.leaf_sizes
    )
    return TuningResult(examples, run_concurrently(df.sparkSession, *trial_tasks))


def tune_and_refit(examples: TrainingSet) -> tuple[TuningResult, DelayModel]:
    """Return the result of `tune` and its `refitted_model`. Intended for long tuning runs.

    If tuning leaves cores idle, they speculatively fit every leaf size on the full dataset. No tree depends on later
    ones, so the first trees of the selected leaf size are the same as those of a separate refit.
    """
    spark = examples.rows.sparkSession
    settings = examples.settings
    has_idle_cores = (
        examples.n_rows
        <= _ROWS_THAT_LEAVE_A_CORE_IDLE * spark.sparkContext.defaultParallelism
    )
    if not (has_idle_cores and _should_use_binned_trainer(examples)):
        tuning_result = tune(examples)
        return tuning_result, tuning_result.refitted_model()
    tree_limits = dict.fromkeys(settings.leaf_sizes, settings.max_trees)

    def tune_and_update_limits() -> TuningResult:
        final_limits = dict.fromkeys(tree_limits, 0)
        try:
            tuning_result = tune(examples)
            final_limits[tuning_result.best.leaf_rows] = tuning_result.best.best_round
            return tuning_result
        finally:
            tree_limits.update(final_limits)

    tuning_result, trials = run_concurrently(
        spark,
        tune_and_update_limits,
        partial(_fit_trials_on_full_data, examples, tree_limits),
    )
    return tuning_result, _build_model_from_trial(
        examples, trials[tuning_result.best.leaf_rows], tuning_result.best.best_round
    )


def fit_with_params(examples: TrainingSet, leaf_rows: int, n_trees: int) -> DelayModel:
    """Fit a model on the full dataset with the given leaf size and number of trees."""
    if _should_use_binned_trainer(examples):
        return _build_model_from_trial(
            examples,
            _fit_trials_on_full_data(examples, {leaf_rows: n_trees})[leaf_rows],
            n_trees,
        )
    regressor = _build_regressor(examples, leaf_rows).setMaxIter(n_trees)
    return DelayModel(regressor.fit(examples.rows), examples.schema, examples.codes)


def rounds_due(errors: Sequence[float], settings: Boosting) -> int:
    """Return the rounds left before stopping. Small improvements reset patience once they add up to `min_gain`."""
    last_improvement = 0
    for i, error in enumerate(errors):
        if error < errors[last_improvement] * (1 - settings.min_gain):
            last_improvement = i
    return min(settings.max_trees, last_improvement + 1 + settings.patience) - len(
        errors
    )


def _should_use_binned_trainer(examples: TrainingSet) -> bool:
    """Return True for large fits without subsampling. Subsampled trees depend on MLlib's random number generation."""
    settings = examples.settings
    return (
        examples.n_rows >= _ROWS_WORTH_BINNING
        and min(settings.row_share, settings.column_share) == 1
    )


def _fit_trials_on_full_data(
    examples: TrainingSet, n_trees: Mapping[int, int]
) -> dict[int, Trial]:
    """Fit at least `n_trees[size]` trees per leaf size on the full dataset. The counts may be lowered concurrently."""

    def needs_more_trees(history: BoostingHistory) -> bool:
        return 1 + len(history.trees) < n_trees[history.leaf_rows]

    # These trials are not used for model selection, so null out the rate to skip computing their errors.
    column_overrides = {
        "_is_validation": F.lit(False),
        "_rate": F.lit(None).cast("double"),
    }
    full_dataset = replace(examples, rows=examples.rows.withColumns(column_overrides))
    return {
        trial.leaf_rows: trial
        for trial in _run_binned_trials(full_dataset, list(n_trees), needs_more_trees)
    }


def _build_model_from_trial(
    examples: TrainingSet, trial: Trial, n_trees: int
) -> DelayModel:
    """Build a model from a trial's first `n_trees` trees, with the params MLlib would have set when fitting it."""
    model = _build_model(examples, trial.first_trees(n_trees))
    for param, value in (
        _build_regressor(examples, trial.leaf_rows)
        .setMaxIter(n_trees)
        .extractParamMap()
        .items()
    ):
        model.trees.set(model.trees.getParam(param.name), value)
    return model


def _run_binned_trials(
    examples: TrainingSet,
    leaf_sizes: Sequence[int],
    should_continue: Callable[[BoostingHistory], bool],
) -> list[Trial]:
    spark = examples.rows.sparkSession
    train_df = examples.rows.filter(~F.col("_is_validation")).select(
        "_features", "_label"
    )
    initial_models = run_concurrently(
        spark,
        *(
            partial(_build_regressor(examples, size).setMaxIter(1).fit, train_df)
            for size in leaf_sizes
        ),
    )
    initial_trees = {
        size: model.trees[0] for size, model in zip(leaf_sizes, initial_models)
    }
    thresholds = get_bin_thresholds(initial_models[0], train_df, examples.schema)
    histories = boost(examples, initial_trees, thresholds, should_continue)

    def get_first_trees(size: int, n_trees: int) -> Trees:
        return [
            initial_trees[size],
            *to_mllib_trees(spark, histories[size].trees[: n_trees - 1], thresholds),
        ]

    return [
        Trial(
            size,
            partial(get_first_trees, size),
            _round_errors(history.training_errors),
            _round_errors(history.validation_errors),
        )
        for size, history in histories.items()
    ]


def _round_errors(errors: Sequence[float]) -> list[float]:
    return [round(error, _ERROR_DECIMALS) for error in errors]


def _run_mllib_trial(examples: TrainingSet, rows: DataFrame, leaf_rows: int) -> Trial:
    settings = examples.settings
    predictions_df = rows.withColumn("_label_estimate", F.lit(0.0))
    trees, errors = [], {False: [], True: []}
    with rolling_checkpoint(rows.sparkSession) as checkpoint:
        while n_rounds := rounds_due(errors[True], settings):
            train_df = predictions_df.filter(~F.col("_is_validation"))
            if trees:
                new_trees = _fit_additional_trees(
                    examples, train_df, leaf_rows, len(trees), n_rounds
                )
            else:
                new_trees = (
                    _build_regressor(examples, leaf_rows)
                    .setMaxIter(n_rounds)
                    .fit(train_df.select("_features", "_label"))
                    .trees
                )
            trees += new_trees
            # Checkpoint so that each tree scores each row only once, however many batches follow.
            predictions_df = checkpoint(
                _update_predictions(
                    examples,
                    predictions_df,
                    new_trees,
                    _get_tree_weights(settings, len(trees))[-n_rounds:],
                )
            )
            for is_validation, *batch_errors in _compute_errors_by_iteration(
                predictions_df, n_rounds
            ):
                errors[is_validation] += batch_errors
    return Trial(
        leaf_rows, lambda n_trees: trees[:n_trees], errors[False], errors[True]
    )


def _fit_additional_trees(
    examples: TrainingSet,
    predictions_df: DataFrame,
    leaf_rows: int,
    n_existing_trees: int,
    n_trees: int,
) -> Trees:
    """Continue boosting from `_label_estimate`, returning the trees that an uninterrupted fit would have added.

    MLlib's initial tree, which predicts a single mean, is forced to zero and dropped. To do so, the sum of the
    residuals is subtracted from the most extreme residual in the opposite direction, which is the least likely to
    change sign. With row subsampling the mean is only close to zero, so the trees match only approximately.
    """
    settings = examples.settings
    residual = F.col("_label") - F.col("_label_estimate")
    extreme_row_ids = (
        agg_func(F.struct(residual, "_row"))["_row"] for agg_func in (F.min, F.max)
    )
    residual_sum, min_row_id, max_row_id = predictions_df.agg(
        F.sum(residual), *extreme_row_ids
    ).first()
    zero_mean_residual = residual - F.when(
        F.col("_row") == (min_row_id if residual_sum > 0 else max_row_id), residual_sum
    ).otherwise(0.0)
    regressor = (
        _build_regressor(examples, leaf_rows)
        .setMaxIter(1 + n_trees)
        .setStepSize(_SHRINK * settings.step)
    )
    if min(settings.row_share, settings.column_share) < 1:
        regressor.setSeed(settings.seed + n_existing_trees - 1)
    return regressor.fit(
        predictions_df.select(
            "_features", (_SHRINK * zero_mean_residual).alias("_label")
        )
    ).trees[1:]


def _update_predictions(
    examples: TrainingSet,
    predictions_df: DataFrame,
    trees: Trees,
    weights: Sequence[float],
) -> DataFrame:
    """Add the trees' predictions to `_label_estimate`, storing the absolute rate error after each tree in `_misses`."""
    contributions = []
    for i, (tree, weight) in enumerate(zip(trees, weights, strict=True)):
        predictions_df = (
            tree.setFeaturesCol("_features")
            .setPredictionCol(f"_tree_{i}")
            .transform(predictions_df)
        )
        contributions.append(weight * F.col(f"_tree_{i}"))
    _, *staged_predictions = accumulate(contributions, initial=F.col("_label_estimate"))
    abs_errors = F.transform(
        F.array(*staged_predictions),
        lambda label: F.abs(examples.schema.rate_of(label) - F.col("_rate")),
    )
    output_cols = (
        staged_predictions[-1].alias("_label_estimate"),
        abs_errors.alias("_misses"),
    )
    return predictions_df.select(*examples.rows.columns, *output_cols)


def _compute_errors_by_iteration(
    predictions_df: DataFrame, n_trees: int
) -> list[tuple]:
    """Return one row per split: its `_is_validation` flag, then its MAE after each of the last `n_trees` trees."""
    mae_cols = (
        F.round(F.avg(F.col("_misses")[i]), _ERROR_DECIMALS) for i in range(n_trees)
    )
    return (
        predictions_df.filter(F.col("_rate").isNotNull())
        .groupBy("_is_validation")
        .agg(*mae_cols)
        .collect()
    )


def _build_model(examples: TrainingSet, trees: Trees) -> DelayModel:
    """Combine trees from any number of batches into one model, using a constructor MLlib exposes only in the JVM."""
    spark = examples.rows.sparkSession
    jvm_regression = spark._jvm.org.apache.spark.ml.regression
    new_java_array = GBTRegressionModel._new_java_array
    java_model = jvm_regression.GBTRegressionModel(
        GBTRegressionModel._randomUID(),
        new_java_array(
            [tree._java_obj for tree in trees],
            jvm_regression.DecisionTreeRegressionModel,
        ),
        new_java_array(
            _get_tree_weights(examples.settings, len(trees)), spark._jvm.double
        ),
        len(examples.schema.columns()),
    )
    gbt_model = (
        GBTRegressionModel(java_model)
        .setFeaturesCol("_features")
        .setPredictionCol("_label_estimate")
    )
    return DelayModel(gbt_model, examples.schema, examples.codes)


def _get_tree_weights(settings: Boosting, n_trees: int) -> list[float]:
    return [1.0] + [float(settings.step)] * (n_trees - 1)


def _build_regressor(examples: TrainingSet, leaf_rows: int) -> GBTRegressor:
    settings = examples.settings
    return GBTRegressor(
        featuresCol="_features",
        labelCol="_label",
        predictionCol="_label_estimate",
        lossType="absolute",
        maxDepth=settings.max_depth,
        maxBins=NUM_LEVELS,
        stepSize=settings.step,
        minInstancesPerNode=leaf_rows * examples.copies,
        minInfoGain=LEAST_SPLIT_GAIN,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.column_share)),
        # At the preset depths, traversing the tree is cheaper than caching every row's node ID at every level.
        cacheNodeIds=False,
        checkpointInterval=_TREES_PER_CHECKPOINT,
        seed=settings.seed,
    )
