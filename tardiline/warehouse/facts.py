"""Build delay facts: delays enriched with route, distance along the trip and weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardiline.functions.numbers import finite
from tardiline.operators.joins import prepare_skew_join_lookup
from tardiline.operators.scratch import materialize
from tardiline.schemas import WEATHER_MEASURES, TableSchema, columns_of_type
from tardiline.warehouse.versions import ScheduleVersions, cast_stop_times

FACTS = TableSchema(
    "delay_facts",
    {
        "date": "date",
        "hod": "int",
        **columns_of_type("string", "trip_id", "stop_id"),
        "delay": "int",
        **columns_of_type(
            "string", "route_id", "route_type", "direction_id", "shape_dist_traveled"
        ),
        **columns_of_type("double", *WEATHER_MEASURES),
    },
)

_HOUR_KEY = ["date", "hod"]


def hourly_weather(weather: DataFrame) -> DataFrame:
    """Return weather readings by `date` and `hod`, with non-finite values set to null. Hours are not deduplicated."""
    measures = (finite(F.col(name)).alias(name) for name in WEATHER_MEASURES)
    return weather.select(F.col("obs_date").alias("date"), "hod", *measures)


def join_facts(
    delays: DataFrame, versions: ScheduleVersions, weather: DataFrame
) -> DataFrame:
    """Left-join each delay to its day's trip, route and stop time and to its hour's weather.

    Duplicate join keys, such as a stop that a trip visits twice, fan out the delay row. All days are joined in a
    single query plan, since the version is part of every schedule join key.
    """
    trip_key, route_key, stop_time_key = _join_keys(versions)
    return (
        delays.join(
            versions.stop_times.select(*stop_time_key, "shape_dist_traveled"),
            stop_time_key,
            "left",
        )
        .join(
            versions.trips.select(*trip_key, "route_id", "direction_id"),
            trip_key,
            "left",
        )
        .join(versions.routes.select(*route_key, "route_type"), route_key, "left")
        .join(hourly_weather(weather), _HOUR_KEY, "left")
        .select(
            *(name for name in versions.key if name not in FACTS.columns),
            *FACTS.columns,
        )
    )


def build_weighted_facts(
    delays: DataFrame, versions: ScheduleVersions, weather: DataFrame
) -> DataFrame:
    """Return the `join_facts` rows without the distance, with each row representing `weight` identical rows.

    Duplicates in the schedule and weather are counted before the join, so reports avoid the join fan-out.
    """
    trip_key, route_key, stop_time_key = _join_keys(versions)
    duplicate_stop_times = _count_by_key(
        versions.stop_times, stop_time_key, "copies"
    ).filter(F.col("copies") > 1)
    lookups = [
        (materialize(duplicate_stop_times, "repeated-calls"), stop_time_key),
        (
            _count_by_key(
                versions.trips, [*trip_key, "route_id", "direction_id"], "copies"
            ),
            trip_key,
        ),
        (
            _count_by_key(versions.routes, [*route_key, "route_type"], "copies"),
            route_key,
        ),
        (
            _count_by_key(
                hourly_weather(weather), [*_HOUR_KEY, *WEATHER_MEASURES], "copies"
            ),
            _HOUR_KEY,
        ),
    ]
    facts = delays.withColumn("weight", F.lit(1).cast("bigint"))
    for lookup, join_key in lookups:
        weight = F.col("weight") * F.coalesce("copies", F.lit(1))
        facts = (
            facts.join(lookup, join_key, "left")
            .withColumn("weight", weight)
            .drop("copies")
        )
    return facts


def audit_join_matches(
    delays: DataFrame, versions: ScheduleVersions, weather: DataFrame
) -> DataFrame:
    """Count the delays per date that `join_facts` leaves unmatched or fans out, using only per-key row counts."""
    trip_key, route_key, stop_time_key = _join_keys(versions)
    trip_matches = (
        versions.trips.join(
            prepare_skew_join_lookup(
                _count_by_key(versions.routes, route_key, "routes")
            ),
            route_key,
            "left",
        )
        .groupBy(*trip_key)
        .agg(F.sum(F.coalesce("routes", F.lit(1))).alias("trips"))
    )
    match_counts = (
        _count_by_key(delays, [*stop_time_key, "hod"], "delays")
        .join(
            _count_by_key(versions.stop_times, stop_time_key, "stop_times"),
            stop_time_key,
            "left",
        )
        .join(prepare_skew_join_lookup(trip_matches), trip_key, "left")
        .join(
            _count_by_key(hourly_weather(weather), _HOUR_KEY, "hours"),
            _HOUR_KEY,
            "left",
        )
    )
    n_trips, n_stop_times, n_hours = (
        F.coalesce(name, F.lit(1)) for name in ("trips", "stop_times", "hours")
    )
    facts_per_delay = n_trips * n_stop_times * n_hours
    checks = {
        "n_no_trip": F.isnull("trips"),
        "n_no_stop_time": F.isnull("stop_times"),
        "n_no_weather": F.isnull("hours"),
        "n_multiplied": facts_per_delay > 1,
    }
    return match_counts.groupBy("date").agg(
        F.sum("delays").alias("n_delays"),
        F.sum(F.col("delays") * facts_per_delay).alias("n_facts"),
        *(
            F.sum(F.when(condition, F.col("delays")).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
    )


def join_by_sequence(delays: DataFrame, versions: ScheduleVersions) -> DataFrame:
    """Join route and distance to the delays, returning exactly one row per delay. Requires a `stop_sequence` column.

    The sequence disambiguates repeated visits to a stop on a loop. Duplicate schedule rows resolve to the minimum.
    """
    trip_key = [*versions.key, "trip_id"]
    stop_time_key = [*trip_key, "stop_id", "stop_sequence"]
    distances = (
        cast_stop_times(versions.stop_times)
        .groupBy(*stop_time_key)
        .agg(F.min("shape_dist_traveled").alias("shape_dist_traveled"))
    )
    return (
        delays.join(prepare_skew_join_lookup(distances), stop_time_key, "left")
        .join(prepare_skew_join_lookup(versions.single_trips()), trip_key, "left")
        .select(*delays.columns, "route_id", "direction_id", "shape_dist_traveled")
    )


def _join_keys(versions: ScheduleVersions) -> tuple[list[str], list[str], list[str]]:
    """Return the join keys for the versioned trips, routes and stop times tables."""
    return (
        [*versions.key, "trip_id"],
        [*versions.key, "route_id"],
        [*versions.key, "trip_id", "stop_id"],
    )


def _count_by_key(
    df: DataFrame, key_columns: Sequence[str], count_column: str
) -> DataFrame:
    return df.groupBy(*key_columns).agg(F.count("*").alias(count_column))
