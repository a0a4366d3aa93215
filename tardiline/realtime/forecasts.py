"""Measure the accuracy of each feed's own forecasts against its final reported delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardiline.operators.medians import describe_groups
from tardiline.operators.ordered import max_before, scan_groups
from tardiline.operators.scratch import materialize
from tardiline.realtime.completions import track_stops
from tardiline.realtime.updates import STOP_KEY

_LEAD_KEY = ["feed", "lead_min"]
_ACTUAL_KEY = [*STOP_KEY, "completed_in"]


def forecast_errors(snapshots: DataFrame, step_min: int = 5) -> DataFrame:
    """Return one row per forecast with its stop key, `completed_in` snapshot number, `lead_min` and `error_sec`.

    A stop's forecasts are its earlier arrival delays in the run of consecutive snapshots that ends in its
    completion. Lead time is rounded down to a multiple of `step_min`. Stops that are still open are excluded.
    """
    snapshot_order, observations = track_stops(snapshots)
    valid_df = observations.filter(
        (F.col("trip_id") != "")
        & (F.col("actual_arrival_delay").isNotNull() | ~F.col("stays"))
    )
    projected_df = valid_df.select(
        "feed", *STOP_KEY, "snapshot_no", "stays", "feed_epoch", "actual_arrival_delay"
    )
    # In reverse snapshot order, the nearest preceding completion is the one that ends the record's own run.
    reversed_df = materialize(projected_df, "sightings").withColumn(
        "countdown", -F.col("snapshot_no")
    )
    completion = F.when(
        ~F.col("stays"), F.struct("countdown", "feed_epoch", "actual_arrival_delay")
    )
    with_actuals = scan_groups(
        reversed_df,
        ["feed", *STOP_KEY],
        ["countdown"],
        {"actual": max_before(completion)},
    )

    lead_sec = F.col("actual.feed_epoch") - F.col("feed_epoch")
    latest_snapshots = snapshot_order.filter(F.isnull("next")).select(
        "feed", F.col("snapshot_no").alias("completed_in")
    )
    return (
        with_actuals.filter(
            F.col("stays")
            & (F.col("feed_epoch") > 0)
            & (F.col("feed_epoch") < F.col("actual.feed_epoch"))
        )
        .select(
            "feed",
            *STOP_KEY,
            (-F.col("actual.countdown")).alias("completed_in"),
            (F.call_function("div", lead_sec, F.lit(60 * step_min)) * step_min).alias(
                "lead_min"
            ),
            (
                F.col("actual_arrival_delay").cast("bigint")
                - F.col("actual.actual_arrival_delay")
            ).alias("error_sec"),
        )
        .dropna(subset="error_sec")
        .join(latest_snapshots, ["feed", "completed_in"], "anti")
    )


def compute_accuracy_by_lead(errors: DataFrame) -> DataFrame:
    """Aggregate materialized `forecast_errors` into counts, bias, MAE and median absolute error per feed and lead time."""
    per_actual = errors.groupBy(*_LEAD_KEY, *_ACTUAL_KEY).agg(
        F.sum("error_sec").alias("total")
    )
    totals = per_actual.groupBy(*_LEAD_KEY).agg(
        F.count("*").alias("n_actuals"), F.sum("total").alias("total")
    )
    abs_error_stats = describe_groups(
        errors.withColumn("size", F.abs("error_sec")), _LEAD_KEY, "size"
    )
    return abs_error_stats.join(totals, _LEAD_KEY).select(
        *_LEAD_KEY,
        F.col("n_values").alias("n_forecasts"),
        "n_actuals",
        (F.col("total") / F.col("n_values")).alias("bias_sec"),
        F.col("mean").alias("mae_sec"),
        F.col("median").alias("median_abs_error_sec"),
    )
