"""Tests for boosting on binned blocks, which reproduces MLlib's models but uses MLlib only for the first tree."""

from contextlib import contextmanager
from threading import Barrier

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tardiline import files
from tardiline.functions.draws import random_int_below, standard_normal
from tardiline.model import binned, fitting
from tardiline.model.boosting import NUMERIC_FEATURES, Boosting
from tardiline.model.encoding import CATEGORICAL_FEATURES
from tardiline.model.examples import prepare_training_data
from tardiline.model.sign_trees import SignTree
from tardiline.operators.scratch import materialize, rolling_cache
from tardiline.segments.features import TARGET

BOOSTING_CONFIG = Boosting(max_depth=6, max_trees=4, patience=2, leaf_sizes=(3, 400))
SHALLOW_BOOSTING_CONFIG = Boosting(
    max_depth=2, max_trees=3, patience=2, leaf_sizes=(3, 400)
)


@pytest.fixture(scope="module")
def segments(spark):
    """Generate synthetic segments whose rate depends on stop, hour and temperature. Some temperatures are null."""
    numeric_cols = {
        name: random_int_below(F.lit(2 + 5 * seed), seed, "id") * 1.0
        for seed, name in enumerate(NUMERIC_FEATURES)
    }
    categorical_cols = {
        name: random_int_below(F.lit(3**seed), -seed, "id").cast("string")
        for seed, name in enumerate(CATEGORICAL_FEATURES, 1)
    }
    key_cols = {
        "trip_id": F.floor(F.col("id") / 10).cast("string"),
        "segment_no": (F.col("id") % 10).cast("int"),
    }
    temperature_col = {"temp_c": F.when(F.col("id") % 7 > 0, standard_normal(1, "id"))}
    rate = (
        F.crc32("origin_stop_id") % 9 * F.col("hour")
        + F.nvl("temp_c", F.lit(3))
        + standard_normal(2, "id")
    )
    df = spark.range(36_000).withColumns(
        numeric_cols | categorical_cols | key_cols | temperature_col
    )
    return materialize(df.withColumn(TARGET, rate), "segments")


@pytest.fixture(scope="module")
def examples(segments):
    return prepare_training_data(segments, BOOSTING_CONFIG).examples(0)


def test_trees_are_independent_of_task_and_block_size(examples, monkeypatch):
    def fit_trees():
        return [
            tree.toDebugString
            for tree in fitting.fit_with_params(examples, 20, 2).trees.trees[1:]
        ]

    baseline_trees = fit_trees()
    for name, value in {
        "_ROWS_PER_TASK": (5_000, 5_000),
        "_BLOCK_ROWS": 100,
        "_TALLIES_TO_DRIVER": 2,
    }.items():
        monkeypatch.setattr(binned, name, value)
    assert fit_trees() == baseline_trees


def test_rolling_cache_retains_two_rdds_and_one_checkpoint_until_exit(spark):
    rdds = [spark.sparkContext.parallelize([0, 100], 2)]
    with rolling_cache(spark) as cache:
        for iteration in range(1, 13):
            rdds.append(cache(rdds[-1].map(lambda value: value + 1)))
            assert rdds[-1].sum() == 100 + 2 * iteration
            assert sum(rdd.is_cached for rdd in rdds) <= 2
        checkpoints = [rdd.getCheckpointFile() for rdd in rdds if rdd.isCheckpointed()]
        assert [files.exists(spark, path) for path in checkpoints] == [False, True]
    assert not any(rdd.is_cached for rdd in rdds) and not files.exists(
        spark, checkpoints[-1]
    )


@pytest.fixture(scope="module")
def few_examples(segments):
    return prepare_training_data(
        segments.filter("id < 3000"), SHALLOW_BOOSTING_CONFIG
    ).examples(0)


def test_concurrent_refit_matches_sequential_refit(few_examples, monkeypatch):
    barrier = Barrier(2, timeout=120)

    def boost_after_barrier(*args):
        barrier.wait()
        return binned.boost(*args)

    monkeypatch.setattr(fitting, "_ROWS_WORTH_BINNING", 1)
    with monkeypatch.context() as patch:
        patch.setattr(fitting, "boost", boost_after_barrier)
        tuning, concurrent = fitting.tune_and_refit(few_examples)
    sequential = tuning.refitted_model()
    assert (
        concurrent.trees.transform(few_examples.rows).collect()
        == sequential.trees.transform(few_examples.rows).collect()
    )
    assert (
        concurrent.trees.getNumTrees
        == concurrent.trees.getMaxIter()
        == tuning.best.best_round
    )
    assert concurrent.trees.getMinInstancesPerNode() == tuning.best.leaf_rows


def test_tuning_failure_cancels_concurrent_refit(few_examples, monkeypatch):
    boosting_runs = {}

    def fail_tuning(_):
        raise OSError("made-up fault")

    def spy_on_boost(*args):
        boosting_runs.update(binned.boost(*args))
        return boosting_runs

    for name, value in {
        "_ROWS_WORTH_BINNING": 1,
        "tune": fail_tuning,
        "boost": spy_on_boost,
    }.items():
        monkeypatch.setattr(fitting, name, value)
    with pytest.raises(OSError, match="made-up fault"):
        fitting.tune_and_refit(few_examples)
    assert [run.trees for run in boosting_runs.values()] == [[], []]


def test_tree_class_is_not_pickled_per_job(few_examples, monkeypatch):
    original_reducer = cloudpickle.Pickler.reducer_override
    tree_class_matches = []

    def spy_on_reducer(pickler, value):
        tree_class_matches.append(value is SignTree)
        return original_reducer(pickler, value)

    monkeypatch.setattr(fitting, "_ROWS_WORTH_BINNING", 1)
    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", spy_on_reducer)
    assert fitting.fit_with_params(few_examples, 20, 3).trees.getNumTrees == 3
    assert tree_class_matches and sum(tree_class_matches) <= 2


def test_later_rounds_cache_predictions_without_recaching_rows(
    few_examples, monkeypatch
):
    cached_sizes = []

    @contextmanager
    def spy_on_rolling_cache(spark):
        with rolling_cache(spark) as cache:

            def cache_and_record_size(rdd):
                cached_sizes.append(
                    cache(rdd).map(lambda item: len(cloudpickle.dumps(item))).sum()
                )
                return rdd

            yield cache_and_record_size

    monkeypatch.setattr(fitting, "_ROWS_WORTH_BINNING", 1)
    monkeypatch.setattr(binned, "rolling_cache", spy_on_rolling_cache)
    assert fitting.fit_with_params(few_examples, 20, 3).trees.getNumTrees == 3
    assert max(cached_sizes[-2:]) < 16 * few_examples.n_rows


def test_refit_does_not_compute_training_errors(few_examples):
    trial = fitting._fit_trials_on_full_data(few_examples, {20: 3})[20]
    assert trial.training_errors == [] and len(trial.first_trees(4)) == 3
