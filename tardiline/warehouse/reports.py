"""Aggregate reports on delay facts by weather, route and hour. Input facts must have a `weight` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardiline.functions.delays import severity
from tardiline.functions.times import rush_flag
from tardiline.operators.medians import (
    weighted_count_if,
    describe_groups,
    describe_value_counts,
    tally,
)
from tardiline.operators.scratch import materialize


def summarize_delays_by_weather(facts: DataFrame) -> DataFrame:
    """Compute mean and median delay by transport mode and by freezing, precipitation and snow cover flags."""
    weather_flags = {
        "is_freezing": F.col("temperature") <= 0,
        "is_wet": F.col("precipitation") > 0,
        "has_snow_cover": F.col("snow_depth") > 0,
    }
    group_keys = ["route_type", *weather_flags]
    return describe_groups(
        facts.withColumns(weather_flags), group_keys, "delay", "weight"
    ).select(
        *group_keys,
        F.col("n_rows").alias("n_facts"),
        F.col("n_values").alias("n_delays"),
        F.col("mean").alias("mean_delay"),
        F.col("median").alias("median_delay"),
    )


def profile_route_hours(facts: DataFrame) -> DataFrame:
    """Compute severity band counts and the median delay per route, direction and hour of day."""
    group_keys = ["route_id", "direction_id", "hod"]
    bands = {"n_low": "LOW", "n_med": "MED", "n_high": "HIGH"}
    band_counts = (
        weighted_count_if(severity(F.col("value")) == band).alias(name)
        for name, band in bands.items()
    )
    value_counts = materialize(tally(facts, group_keys, "delay", "weight"), "tallies")
    return describe_value_counts(value_counts, group_keys, *band_counts).select(
        *group_keys,
        rush_flag(F.col("hod")).alias("is_rush"),
        F.col("n_rows").alias("n_facts"),
        *bands,
        F.col("median").alias("median_delay"),
    )
