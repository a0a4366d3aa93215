"""Queries over the parsed snapshots of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tardiline.operators.scratch import materialize
from tardiline.realtime.completions import (
    COMPLETED_STOPS,
    diff_consecutive_snapshots,
    detect_completions,
)
from tardiline.realtime.forecasts import compute_accuracy_by_lead, forecast_errors
from tardiline.realtime.updates import get_latest_stop_updates
from tardiline.schemas import FEED_SNAPSHOTS
from tardiline.sources.tables import read_table


def snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each snapshot, keeping the last update per trip and stop sequence."""
    return get_latest_stop_updates(
        read_table(spark, folder, FEED_SNAPSHOTS), "snapshot_path", "feed"
    )


def completed_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last delay reported for each stop before it disappeared from its feed."""
    return detect_completions(read_table(spark, folder, FEED_SNAPSHOTS)).select(
        *COMPLETED_STOPS.columns
    )


def completed_stops_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Return completed stops, excluding false completions caused by corrupt snapshots and including open stops."""
    stops = detect_completions(
        read_table(spark, folder, FEED_SNAPSHOTS), skip_corrupt=True, close_open=True
    )
    return stops.select(*COMPLETED_STOPS.columns, "reason")


def snapshot_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stops removed, retained and added between consecutive snapshots, to help detect outages."""
    return diff_consecutive_snapshots(read_table(spark, folder, FEED_SNAPSHOTS))


def feed_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's forecast error against the final reported delay by lead time, as a baseline for the model."""
    return compute_accuracy_by_lead(
        materialize(
            forecast_errors(read_table(spark, folder, FEED_SNAPSHOTS)),
            "forecast-errors",
        )
    )
