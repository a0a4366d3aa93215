"""End-to-end tests for the model training queries, using a synthetic town dataset with known delay rates."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tardiline.model import fitting
from tardiline.model import queries as model
from tardiline.segments.features import TARGET
from tests.support import run_concurrently
from tests.town import N_TRIPS, write_town_dataset

QUERIES = (
    model.train_categorical,
    model.train_target_encoded,
)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("town")
    write_town_dataset(data_dir)
    original_rounds_due = fitting.rounds_due
    with pytest.MonkeyPatch.context() as patch:
        # A few trees are enough to fit this dataset, and waiting for early stopping would dominate the runtime.
        patch.setattr(
            fitting,
            "rounds_due",
            lambda errors, params: original_rounds_due(
                errors, replace(params, max_trees=4)
            ),
        )
        futures = run_concurrently(
            lambda query: query(spark, str(data_dir)).toArrow().to_pandas(), QUERIES
        )
    return lambda query: futures[query].result()


@pytest.mark.parametrize("query", [model.train_categorical, model.train_target_encoded])
def test_every_segment_is_scored(result, query):
    predictions = result(query)
    assert len(predictions) == 3 * N_TRIPS + 2
    assert np.isfinite(predictions.predicted_rate).all()
    assert (predictions.predicted_rate - predictions[TARGET]).abs().mean() < 1
