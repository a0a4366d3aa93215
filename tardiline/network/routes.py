"""Ordered stop lists for each route and direction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.functions.draws import random_int_below
from tardiline.operators.scratch import materialize
from tardiline.operators.selection import top_k_per_group
from tardiline.sources.sinks import write_text_lines

ROUTE_DIRECTION_KEY = ("route_id", "direction_id")
STOP_ORDER = "route_stop_order"

_STOP_ORDER_SCHEMA = "map<string, map<string, array<string>>>"


def build_stop_lists(stop_times_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Return one row per route and direction, with a representative `trip_id` and that trip's ordered `stops`.

    The representative is the trip with the highest stop sequence, which skips short-turn trips; ties go to the
    smallest trip ID. Each list holds only one trip's stops, regardless of how many trips the route has.
    """
    last_seq_df = stop_times_df.groupBy("trip_id").agg(
        F.max("stop_sequence").alias("last_seq")
    )
    candidates_df = last_seq_df.join(
        trips_df.dropna(subset=ROUTE_DIRECTION_KEY), "trip_id"
    )
    representatives_df = top_k_per_group(
        candidates_df, ROUTE_DIRECTION_KEY, [F.desc("last_seq"), F.asc("trip_id")], 1
    )
    ordered_stops = F.sort_array(F.collect_list(F.struct("stop_sequence", "stop_id")))
    return (
        stop_times_df.join(
            materialize(
                representatives_df.select(*ROUTE_DIRECTION_KEY, "trip_id"),
                "representatives",
            ),
            "trip_id",
        )
        .groupBy(*ROUTE_DIRECTION_KEY, "trip_id")
        .agg(ordered_stops["stop_id"].alias("stops"))
    )


def write_stop_lists(stop_lists_df: DataFrame, path: str) -> None:
    """Write the stop lists as JSON Lines, one line per route: `{"route": {"direction": ["stop", ...]}}`."""
    stops_by_direction = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("direction_id", "stops")))
    )
    routes_df = stop_lists_df.groupBy("route_id").agg(
        stops_by_direction.alias("directions")
    )
    write_text_lines(
        routes_df.select(F.to_json(F.create_map("route_id", "directions"))), path
    )


def read_stop_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_stop_lists` into `route_id`, `direction_id` and `stops` columns."""
    return (
        spark.read.text(path)
        .select(
            F.explode(F.from_json("value", _STOP_ORDER_SCHEMA)).alias(
                "route_id", "directions"
            )
        )
        .select("route_id", F.explode("directions").alias("direction_id", "stops"))
    )


def generate_random_journeys(
    stop_lists_df: DataFrame, k: int, seed: int, min_hops: int = 3, max_hops: int = 7
) -> DataFrame:
    """Generate one random journey for each of the first `k` route directions with at least `min_hops` hops."""
    n_stops = F.col("n_stops")
    origin_pos = F.col("origin_pos")
    hop_limit = F.least(F.lit(max_hops), n_stops - 1 - origin_pos)
    start_pos = random_int_below(
        n_stops - min_hops, seed, F.lit("start"), *ROUTE_DIRECTION_KEY
    )
    n_hops = min_hops + random_int_below(
        hop_limit - min_hops + 1, seed, F.lit("length"), *ROUTE_DIRECTION_KEY
    )
    return (
        stop_lists_df.withColumn("n_stops", F.size("stops"))
        .filter(n_stops > min_hops)
        .orderBy(*ROUTE_DIRECTION_KEY)
        .limit(k)
        .withColumn("origin_pos", start_pos.cast("int"))
        .withColumn("n_hops", n_hops.cast("int"))
        .select(
            *ROUTE_DIRECTION_KEY,
            "n_stops",
            "origin_pos",
            "n_hops",
            F.get("stops", origin_pos).alias("origin_stop_id"),
            F.get("stops", origin_pos + F.col("n_hops")).alias("dest_stop_id"),
        )
    )
