"""Data quality profiles of the delay history. Each takes a single pass, however many columns and stages it covers."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardiline.functions.times import is_winter
from tardiline.operators.scratch import materialize
from tardiline.warehouse.cleaning import DELAY_COLUMNS
from tardiline.warehouse.versions import COMPLETE, MISSING, ScheduleVersions

# 2 ** 14 registers give a standard error of 0.8 percent.
_SKETCH_SIZE_LOG2 = 14


def count_nulls(parsed_delays: DataFrame) -> DataFrame:
    """Count nulls per column, `before` and `after` dropping rows with a null `trip_id`."""
    stages = {"before": F.lit(True), "after": F.col("trip_id").isNotNull()}
    row_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(name).alias("column_name"),
            F.count_if(in_stage & F.isnull(name)).alias("n_null"),
            F.count_if(in_stage).alias("n_rows"),
        )
        for stage, in_stage in stages.items()
        for name in DELAY_COLUMNS
    ]
    return _aggregate_to_rows(parsed_delays, row_structs)


def count_seasons(clean_delays: DataFrame) -> DataFrame:
    """Count delays inside and outside the winter season, for the `clean` table and its `winter` subset."""
    in_winter = F.col("is_winter")
    row_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.count_if(in_stage).alias("n_rows"),
            F.count_if(in_stage & ~in_winter).alias("may_oct"),
            F.count_if(in_stage & in_winter).alias("nov_apr"),
        )
        for stage, in_stage in {"clean": F.lit(True), "winter": in_winter}.items()
    ]
    return _aggregate_to_rows(
        clean_delays.select(is_winter(F.col("date")).alias("is_winter")), row_structs
    )


def count_trip_stops(log: DataFrame) -> DataFrame:
    """Return one row with the row count and the exact number of distinct (trip, stop) pairs, including nulls."""
    pair_counts = log.groupBy("trip_id", "stop_id").count()
    return pair_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_pairs"),
    )


def approx_count_trip_stops(clean_delays: DataFrame) -> DataFrame:
    """Count rows and approximate distinct (trip, stop) pairs per month, for `undated` delays and for `all` delays.

    Only HyperLogLog sketches are shuffled, and the total is the union of the monthly sketches.
    """
    period = F.coalesce(
        F.substring(F.col("date").cast("string"), 1, 7), F.lit("undated")
    )
    sketch = F.hll_sketch_agg(
        F.xxhash64("trip_id", F.isnull("stop_id"), "stop_id"), _SKETCH_SIZE_LOG2
    )
    per_period_df = clean_delays.groupBy(period.alias("period")).agg(
        F.count("*").alias("n_rows"), sketch.alias("pairs")
    )
    total_df = per_period_df.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.hll_union_agg("pairs").alias("pairs"),
    )
    estimate = F.hll_sketch_estimate("pairs").alias("approx_pairs")
    return per_period_df.unionByName(total_df).select("period", "n_rows", estimate)


def compute_date_coverage(
    clean_delays: DataFrame,
    versions: ScheduleVersions,
    weather: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return the delay count, `schedule` status and hours of weather for each day from `start_date` to `end_date`.

    `status` is `ready` or lists the inputs that need a backfill, and `status_total` counts the days with that status.
    The inclusive range defaults to the span of all days with delays or a schedule. Delays dated 1970, which come from
    feeds without a timestamp, do not extend it. A reversed range returns no rows.
    """
    version_sizes = materialize(versions.sizes(), "version-sizes")
    delay_counts = materialize(
        clean_delays.groupBy("date").agg(F.count("*").alias("n_delays")),
        "delays-per-date",
    )
    known_dates = version_sizes.select("date").union(
        delay_counts.select("date").filter(F.year("date") != 1970)
    )
    start = F.coalesce(F.lit(start_date), F.min("date"))
    end = F.coalesce(F.lit(end_date), F.max("date"))
    date_spine = known_dates.agg(
        F.when(start <= end, F.sequence(start, end)).alias("days")
    ).select(F.explode("days").alias("date"))
    weather_hours = (
        weather.filter(F.col("hod").between(0, 23))
        .groupBy(F.col("obs_date").alias("date"))
        .agg(F.count_distinct("hod").alias("n_weather_hours"))
    )
    gap_conditions = {
        "no_delays": F.col("n_delays") == 0,
        "no_schedule": F.col("schedule") != COMPLETE,
        "no_weather": F.col("n_weather_hours") < 24,
    }
    missing_inputs = F.concat_ws(
        "+", *(F.when(is_missing, name) for name, is_missing in gap_conditions.items())
    )
    return (
        date_spine.join(delay_counts, "date", "left")
        .join(
            version_sizes.select("date", F.col("status").alias("schedule")),
            "date",
            "left",
        )
        .join(weather_hours, "date", "left")
        .fillna({"n_delays": 0, "schedule": MISSING, "n_weather_hours": 0})
        .withColumns(
            {
                "is_ready": missing_inputs == "",
                "status": F.when(missing_inputs == "", "ready").otherwise(
                    missing_inputs
                ),
            }
        )
        .withColumn("status_total", F.count("*").over(Window.partitionBy("status")))
    )


def _aggregate_to_rows(df: DataFrame, row_structs: list[Column]) -> DataFrame:
    return df.agg(F.array(*row_structs).alias("lines")).select(F.inline("lines"))
