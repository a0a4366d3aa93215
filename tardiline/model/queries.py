"""Encoding, training and validation queries over the segments in a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.model import encoding
from tardiline.model.boosting import CATEGORICAL, TARGET_ENCODED, Boosting
from tardiline.model.fitting import fit_model
from tardiline.operators.scratch import materialize
from tardiline.schemas import STOPS
from tardiline.segments.features import TARGET, with_history_by_time
from tardiline.segments.observed import SEGMENT_KEY
from tardiline.segments.priors import compute_segment_rates
from tardiline.segments.records import TripRecords
from tardiline.sources.tables import read_table


def target_encoding_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean delay rate for each category value, along with the global mean."""
    segments_df = _materialize_categories_and_targets(spark, folder)
    global_mean = F.lit(encoding.compute_global_mean(segments_df)).cast("double")
    return encoding.category_means(segments_df).withColumn("global_mean", global_mean)


def target_encoding_oof(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-fold target encoding of each segment's categorical features, with and without noise."""
    encoded_df = encoding.encode_out_of_fold(
        _materialize_categories_and_targets(
            spark, folder, *SEGMENT_KEY, "hour", "origin_seq"
        )
    )
    feature_structs = (
        F.struct(
            F.lit(feature).alias("feature"),
            F.col(feature).alias("value"),
            "fold",
            F.col(f"exact_{feature}").alias("encoding"),
            F.col(encoding.encoded(feature)).alias("noisy_encoding"),
        )
        for feature in encoding.CATEGORICAL_FEATURES
    )
    return encoded_df.select(*SEGMENT_KEY, F.inline(F.array(*feature_structs)))


def train_categorical(spark: SparkSession, folder: str, **settings: float) -> DataFrame:
    """Fit on numeric and categorical features, with optional `Boosting` overrides, and score every segment."""
    return _fit_and_score(_features(spark, folder), Boosting(CATEGORICAL, **settings))


def train_target_encoded(
    spark: SparkSession, folder: str, **settings: float
) -> DataFrame:
    """Fit on numeric and target-encoded features, with optional `Boosting` overrides, and score every segment."""
    return _fit_and_score(
        _features(spark, folder), Boosting(TARGET_ENCODED, **settings)
    )


def _materialize_categories_and_targets(
    spark: SparkSession, folder: str, *extra_cols: str
) -> DataFrame:
    segments_df = TripRecords.read(spark, folder).rated_segments()
    return materialize(
        segments_df.select(*encoding.CATEGORICAL_FEATURES, TARGET, *extra_cols),
        "targets",
    )


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return TripRecords.read(spark, folder).stored_features(
        read_table(spark, folder, STOPS)
    )


def _fit_and_score(features_df: DataFrame, settings: Boosting) -> DataFrame:
    return (
        fit_model(features_df, settings)
        .score(features_df)
        .select(*SEGMENT_KEY, TARGET, "predicted_rate")
    )
