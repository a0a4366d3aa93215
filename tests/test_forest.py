"""Tests for array-based trees, which match MLlib's predicted rates with little Python overhead per tree."""

import cProfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from tardiline.functions.draws import standard_normal
from tardiline.model.boosting import CATEGORICAL, FeatureSchema

SCHEMA = FeatureSchema(CATEGORICAL, ["number", "code"], {"code": 2}, 0.0, 1.0, 2.0, 0.5)
N_TREES, DEPTH = 8, 6


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Fit and save a GBT model on synthetic rows. Return its path and the rows with MLlib's predicted `rate`."""
    features = {
        "number": F.when(F.col("id") % 9 > 0, standard_normal(1, "id")),
        "code": F.col("id") % 1024 * 1.0,
    }
    df = SCHEMA.assemble(
        spark.range(5000, numPartitions=1).withColumns(
            features | {"label": standard_normal(2, "id")}
        )
    )
    model = GBTRegressor(featuresCol="_features", maxIter=N_TREES, maxDepth=DEPTH).fit(
        df
    )
    model.save(model_dir := str(tmp_path_factory.mktemp("forest") / "trees"))
    scored_df = model.transform(df).select(
        *features, SCHEMA.rate_of(F.col("prediction")).alias("rate")
    )
    return model_dir, scored_df.toArrow().to_pandas()


def count_function_calls(func, *args):
    with cProfile.Profile() as profile:
        func(*args)
    return sum(entry.callcount for entry in profile.getstats())


def test_assemble_builds_dense_vector_with_nominal_digit_features(spark):
    df = SCHEMA.assemble(
        spark.range(1).select(F.lit(0.0).alias("number"), F.lit(0.0).alias("code"))
    )
    vector = df.first()["_features"]
    assert isinstance(vector, DenseVector) and list(vector) == [0, 0, 0]
    nominal_attrs = df.schema["_features"].metadata["ml_attr"]["attrs"]["nominal"]
    assert [(attr["idx"], attr["num_vals"]) for attr in nominal_attrs] == [
        (1, 32),
        (2, 32),
    ]
