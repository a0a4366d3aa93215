"""Tests that permutation importance rescores only segments whose feature values change."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tardiline.model.boosting import NUMERIC_FEATURES
from tardiline.model.encoding import CATEGORICAL_FEATURES, encoded
from tardiline.model.importance import permutation_importance
from tardiline.segments.features import TARGET


def make_hourly_model(scored_dfs):
    """Create a stub model that predicts `hour` as the rate and records each input DataFrame in `scored_dfs`."""

    def score_encoded(df, output_col):
        scored_dfs.append(df)
        return df.withColumn(output_col, F.col("hour"))

    return SimpleNamespace(
        codes=SimpleNamespace(encode=lambda df: df), score_encoded=score_encoded
    )


@pytest.fixture
def segments(spark):
    constant_cols = dict.fromkeys(
        [*NUMERIC_FEATURES, *map(encoded, CATEGORICAL_FEATURES)], F.lit(1.0)
    )
    overrides = {
        "hour": F.col("id") % 2 * 1.0,
        TARGET: F.col("id") % 2 * 1.0,
        "temp_c": F.lit(None).cast("double"),
    }
    return spark.range(40).withColumns(
        constant_cols | overrides | {"trip_id": F.lit("a"), "segment_no": F.col("id")}
    )


def test_unchanged_rows_are_not_rescored(segments):
    scored_dfs = []
    importances = permutation_importance(
        make_hourly_model(scored_dfs), segments
    ).collect()
    rescored_counts = dict(scored_dfs[-1].groupBy("feature").count().collect())
    assert (
        rescored_counts.keys() == {"hour", "calendar"} and rescored_counts["hour"] < 40
    )
    assert len(importances) == 24
    for row in importances:
        assert (row.n_segments, row.importance) == (
            40,
            rescored_counts.get(row.feature, 0) / 40,
        )


def test_empty_input_returns_no_rows(segments):
    assert (
        permutation_importance(make_hourly_model([]), segments.limit(0)).collect() == []
    )
