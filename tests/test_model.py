"""Tests for feature encoding, model fitting and validation."""

import math
import random
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tardiline import files
from tardiline.functions.draws import standard_normal
from tardiline.model.boosting import (
    NUMERIC_FEATURES,
    PRESETS,
    TARGET_ENCODED,
    Boosting,
)
from tardiline.model.encoding import CATEGORICAL_FEATURES, TripFolds, encoded
from tardiline.model.examples import prepare_training_data
from tardiline.model.fitting import (
    fit_with_params,
    fit_model,
    rounds_due,
    tune,
    tune_model,
)
from tardiline.model.queries import target_encoding_oof
from tardiline.model.sql import OUT_OF_FOLD_ENCODINGS
from tardiline.schemas import STOPS
from tardiline.segments.features import TARGET, with_history_by_time
from tardiline.segments.observed import SEGMENT_KEY
from tardiline.segments.records import TripRecords
from tardiline.segments.sql import HEADWAY_ACROSS_TRIPS
from tardiline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    sample_data_dir,
    collect_stage_metrics,
    values,
)

FAST_BOOSTING_CONFIG = Boosting(max_depth=3, max_trees=4)
CUT_OFF = datetime(2024, 3, 1)


@pytest.fixture(scope="module")
def records(spark):
    return TripRecords.read(spark, sample_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def stops(spark):
    return read_table(spark, sample_data_dir("sf0.01"), STOPS)


@pytest.fixture(scope="module")
def features(records, stops):
    return records.stored_features(stops)


@pytest.fixture(scope="module")
def features_by_time(records, stops):
    return records.stored_features(stops, with_history_by_time)


def relative_mae(scored_pdf):
    """Return the model's MAE divided by the MAE of a baseline that predicts the median."""
    labeled = scored_pdf.dropna(subset=TARGET)
    return (labeled[TARGET] - labeled.predicted_rate).abs().mean() / (
        labeled[TARGET] - labeled[TARGET].median()
    ).abs().mean()


def make_synthetic_segments(spark, rates_by_stop, visits):
    """Build segments whose rate depends only on the origin stop. All other features are null."""
    rows = [
        (f"trip{visit}", segment_no, stop_id, rate)
        for visit in range(visits)
        for segment_no, (stop_id, rate) in enumerate(rates_by_stop.items())
    ]
    df = make_df(
        spark,
        f"trip_id string, segment_no int, origin_stop_id string, {TARGET} double",
        rows,
    )
    null_feature_types = dict.fromkeys(NUMERIC_FEATURES, "double") | dict.fromkeys(
        set(CATEGORICAL_FEATURES) - {"origin_stop_id"}, "string"
    )
    return df.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in null_feature_types.items()}
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_out_of_fold_encodings_match_sql_and_have_expected_noise(spark):
    data_dir = sample_data_dir("sf0.001")
    encodings = target_encoding_oof(spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(OUT_OF_FOLD_ENCODINGS).to_arrow_table()
    assert_same_rows(encodings.drop_columns("noisy_encoding"), expected)
    for _, feature in encodings.to_pandas().groupby("feature"):
        noise = (feature.noisy_encoding - feature.encoding) / (
            0.02 * feature.encoding.std(ddof=0)
        )
        assert (noise.mean(), noise.std()) == pytest.approx((0, 1), abs=0.12)


def test_real_headway_feature_matches_sql(records, stops):
    headways = records.stored_features(stops, real_headway=True).select(
        "trip_id", "segment_no", "headway_min"
    )
    expected = (
        connect_duckdb(sample_data_dir("sf0.01"))
        .sql(HEADWAY_ACROSS_TRIPS)
        .to_arrow_table()
    )
    assert_same_rows(headways, expected.select(headways.columns))


def test_model_handles_high_cardinality_stop_ids(spark):
    rng = random.Random(4)
    rates = {f"{stop:05d}": rng.choice([-20.0, 0.0, 40.0]) for stop in range(3000)}
    segments = make_synthetic_segments(spark, rates, visits=6)
    config = replace(FAST_BOOSTING_CONFIG, row_share=0.9)
    scored_df = fit_model(segments, config).score(segments)
    assert relative_mae(scored_df.toArrow().to_pandas()) < 0.5
    assert values(scored_df) == values(
        fit_model(segments.repartition(7), config).score(segments)
    )


@pytest.mark.parametrize("n_snowy", [50, 20])
def test_model_learns_full_effect_of_rare_weather(spark, n_snowy):
    is_snowy = (F.col("segment_no") == 0) & F.col("trip_id").isin(
        [f"trip{visit}" for visit in range(n_snowy)]
    )
    base_df = make_synthetic_segments(
        spark, dict.fromkeys(map(str, range(200)), 0.0), visits=50
    )
    rate = F.when(is_snowy, 100.0).otherwise(4.0) + standard_normal(
        1, "trip_id", "segment_no"
    )
    segments = base_df.withColumns(
        {"origin_stop_id": F.lit("A"), "is_snow": is_snowy.cast("double"), TARGET: rate}
    )
    scored_df = fit_model(segments, Boosting(max_trees=6)).score(segments)
    assert values(scored_df.where(is_snowy), "predicted_rate") == pytest.approx(
        [100] * n_snowy, rel=0.1
    )


def test_model_learns_peak_hours_of_routes_with_equal_means(spark):
    case_index = F.col("segment_no")
    rate = F.lit([20.0, 4.0, 4.0, 20.0])[case_index] + 0.1 * standard_normal(
        1, "trip_id", "segment_no"
    )
    segments = make_synthetic_segments(
        spark, dict.fromkeys("abcd", 0.0), visits=200
    ).withColumns(
        {
            "origin_stop_id": F.lit("A"),
            "route_id": F.lit(["east", "east", "west", "west"])[case_index],
            "hour": F.lit([8.0, 17.0, 8.0, 17.0])[case_index],
            TARGET: rate,
        }
    )
    scored_df = (
        fit_model(segments, FAST_BOOSTING_CONFIG)
        .score(segments)
        .select("segment_no", "predicted_rate")
        .distinct()
    )
    assert [rate for _, rate in values(scored_df)] == pytest.approx(
        [20, 4, 4, 20], abs=1
    )


def test_model_is_independent_of_parallelism(spark, features, monkeypatch):
    def fit_and_predict(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        return values(
            fit_model(features.repartition(n_cores), FAST_BOOSTING_CONFIG).score(
                features
            ),
            "predicted_rate",
        )

    assert fit_and_predict(2) == fit_and_predict(5)


def test_early_stopping_tolerates_plateau_and_accumulates_small_gains():
    config = Boosting(patience=3, min_gain=0.01, max_trees=9)
    assert rounds_due([], config) == 4
    assert rounds_due([10, 10, 10.1, 10], config) == 0
    assert rounds_due([10, 10.1, 10, 9], config) == 3
    assert rounds_due([10, 9.96, 9.92, 9.88], config) == 3
    assert rounds_due([9, 8, 7, 6, 5, 4, 3, 2], config) == 1


def test_sampled_preset_trains_incrementally(features):
    config = Boosting(sampled=True, max_trees=5, patience=2, leaf_sizes=[50])
    assert (config.max_depth, config.row_share, config.column_share) == (6, 0.9, 0.9)
    assert tune_model(features, config).best.best_round == 5


def test_model_fits_single_segment(spark):
    segments = make_synthetic_segments(spark, {"A": 7.0}, visits=1)
    assert values(
        fit_model(segments, FAST_BOOSTING_CONFIG).score(segments), "predicted_rate"
    ) == [7]


def test_incremental_training_matches_single_fit(features):
    config = Boosting(
        max_depth=3, max_trees=7, patience=2, min_gain=0.0, leaf_sizes=[20]
    )
    examples = prepare_training_data(features.where("segment_no < 4"), config).examples(
        0
    )
    tuning = tune(examples)
    is_validation = F.col("_is_validation")
    single_fit_model = fit_with_params(
        replace(examples, rows=examples.rows.where(~is_validation)), 20, 7
    )
    predictions = [
        model.trees.transform(examples.rows)
        for model in (tuning.best_model(), single_fit_model)
    ]
    assert tuning.best.best_round == 7
    assert_same_rows(*(df.select("_row", "_label_estimate") for df in predictions))
    abs_error = F.abs(
        examples.schema.rate_of(F.col("_label_estimate")) - F.col("_rate")
    )
    assert tuning.best.best_error == pytest.approx(
        predictions[1].where(is_validation).agg(F.avg(abs_error)).first()[0]
    )


def test_incremental_training_does_not_reevaluate_earlier_trees(features, monkeypatch):
    config = Boosting(
        max_depth=2, max_trees=4, patience=1, min_gain=0.0, leaf_sizes=[20]
    )
    examples = prepare_training_data(features.where("segment_no < 4"), config).examples(
        0
    )
    original_fit = GBTRegressor.fit
    plans = []

    def record_plan_and_fit(estimator, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", record_plan_and_fit)
    assert len(tune(examples).best.validation_errors) == 4
    assert ["UDF" in plan for plan in plans] == [False] * 3


def test_tuning_retains_one_checkpoint_across_incremental_fits(
    spark, features, monkeypatch
):
    config = Boosting(
        TARGET_ENCODED,
        max_depth=2,
        max_trees=4,
        patience=1,
        min_gain=0.0,
        leaf_sizes=[20],
    )
    examples = prepare_training_data(features.where("segment_no < 4"), config).examples(
        0
    )
    original_fit = GBTRegressor.fit
    checkpoint_counts = []

    def list_checkpoints():
        return set(files.list_dir(spark, spark.sparkContext.getCheckpointDir()))

    def count_checkpoints_and_fit(estimator, df):
        checkpoint_counts.append(len(list_checkpoints() - initial_checkpoints))
        return original_fit(estimator, df)

    initial_checkpoints = list_checkpoints()
    monkeypatch.setattr(GBTRegressor, "fit", count_checkpoints_and_fit)
    tune(examples)
    assert checkpoint_counts == [0, 1, 1]
    assert list_checkpoints() <= initial_checkpoints and examples.rows.count() > 0


def test_tuning_selects_large_leaves_for_noisy_targets(spark):
    noise = {
        name: standard_normal(seed, *SEGMENT_KEY)
        for seed, name in enumerate([TARGET, "temp_c", "hour"])
    }
    segments = make_synthetic_segments(
        spark, dict.fromkeys("abcde", 0.0), visits=300
    ).withColumns(noise)
    assert (
        tune_model(segments, Boosting(max_trees=2, leaf_sizes=[1, 300])).best.leaf_rows
        == 300
    )


@pytest.mark.parametrize("model_type", PRESETS)
def test_folds_share_preprocessing_without_target_leakage(spark, features, model_type):
    config = replace(FAST_BOOSTING_CONFIG, model_type=model_type)
    folds_df = TripFolds(5, config.seed).deal(features)
    perturbed_df = folds_df.withColumn(
        TARGET, F.when(F.col("trip_fold") == 2, 250.0).otherwise(F.col(TARGET))
    )
    baseline, perturbed = (
        prepare_training_data(df.drop("trip_fold"), config, 5)
        for df in (folds_df, perturbed_df)
    )

    def collect_training_matrix(training_data, fold):
        rows = training_data.examples(fold).rows.collect()
        return np.array([[row["_label"], *row["_features"].toArray()] for row in rows])

    np.testing.assert_allclose(
        collect_training_matrix(baseline, 2),
        collect_training_matrix(perturbed, 2),
        atol=1e-9,
    )
    assert baseline.links[3] != perturbed.links[3]
    assert (
        sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, lambda: baseline.examples(3))
        )
        < 100
    )
