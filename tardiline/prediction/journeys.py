"""Resolve journey requests against their routes.

Each route's directions, stops and hops are nested in a single row. One join on the route therefore gives a
request everything it needs, avoiding the shuffle of exploding journeys into hops and regrouping them.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.functions.delays import DEFAULT_HEADWAY_MINUTES
from tardiline.functions.numbers import finite, to_flag
from tardiline.functions.times import DEFAULT_WEEKDAY, rush_flag, weekend_flag
from tardiline.network.routes import ROUTE_DIRECTION_KEY
from tardiline.operators.scratch import materialize
from tardiline.schemas import EDGE_KEY, EVENT_MEASURES, EVENT_WEATHER, JOURNEY_REQUESTS
from tardiline.sources.tables import read_table

UNKNOWN_ROUTE = "unknown_route"
BAD_STOP_ORDER = "bad_stop_order"
NOT_ADJACENT = "not_adjacent"
INVALID_REQUEST = "invalid_request"

# Features that are constant across all hops of a journey.
CONTEXT_FEATURES = (
    "hour",
    "is_rush",
    "dow",
    "is_weekend",
    *EVENT_WEATHER,
    "distance_km",
    "headway_min",
)

# Maps each per-hop feature to its field in the hop struct.
HOP_FEATURES = {
    **{name: name for name in EDGE_KEY},
    "sched_hop_min": "sched_hop_min",
    "edge_hist_rate_mean": "prior_rate",
}

# Requests have no coordinates, so this distance is assumed for every hop.
DEFAULT_DISTANCE_KM = 0.8

# Fraction of the departure delay used as the first hop's lag feature (the delay gained just before it).
FIRST_LAG_FRACTION = 0.25


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read a data folder's requests and rebalance them, since they are small on disk but expensive to process."""
    return read_table(spark, folder, JOURNEY_REQUESTS).hint("rebalance")


def group_hops_by_direction(onward_hops: DataFrame) -> DataFrame:
    """Return one row per route direction with ordered `stops` and `hops` arrays, each bounded by one trip's length."""
    hop = F.struct(
        "stop_pos", *(name for name in onward_hops.columns if name != "stop_pos")
    )
    grouped = onward_hops.groupBy(*ROUTE_DIRECTION_KEY).agg(
        F.sort_array(F.collect_list(hop)).alias("hops")
    )
    return grouped.withColumn("stops", F.col("hops.origin_stop_id"))


def build_route_index(directions: DataFrame) -> DataFrame:
    """Materialize one row per route, with its `directions` sorted in matching priority order."""
    direction = F.struct(
        "direction_id",
        *(name for name in directions.columns if name not in ROUTE_DIRECTION_KEY),
    )
    routes = directions.groupBy("route_id").agg(
        F.sort_array(F.collect_list(direction)).alias("directions")
    )
    return materialize(routes, "routes")


def resolve_requests(
    requests: DataFrame,
    routes: DataFrame,
    adjacent: bool = False,
    lenient: bool = False,
) -> DataFrame:
    """Add each request's first matching `direction` with `origin_pos` and `dest_pos`, or an `error` if rejected.

    A stop's position is its first occurrence in the stop list. With `adjacent`, the destination must directly
    follow the origin. Unless `lenient` is set, the departure hour and weather are required.
    """

    def with_stop_positions(direction: Column) -> Column:
        positions = (
            (F.array_position(direction["stops"], F.col(f"{endpoint}_stop_id")) - 1)
            .cast("int")
            .alias(f"{endpoint}_pos")
            for endpoint in ("origin", "dest")
        )
        return F.struct(direction.alias("direction"), *positions)

    def matches_request(candidate: Column) -> Column:
        n_hops = candidate["dest_pos"] - candidate["origin_pos"]
        return (candidate["origin_pos"] >= 0) & (
            n_hops == 1 if adjacent else n_hops >= 1
        )

    error = (
        F.when(F.isnull("directions"), UNKNOWN_ROUTE)
        .when(F.isnull("fit"), NOT_ADJACENT if adjacent else BAD_STOP_ORDER)
        .when(F.lit(False) if lenient else _has_missing_context(), INVALID_REQUEST)
    )
    return (
        requests.join(routes, "route_id", "left")
        .withColumn(
            "fit",
            F.get(
                F.filter(
                    F.transform("directions", with_stop_positions), matches_request
                ),
                0,
            ),
        )
        .withColumn("error", error)
        .withColumn("fit", F.when(F.isnull("error"), F.col("fit")))
        .select(*requests.columns, "error", "fit.direction.direction_id", "fit.*")
    )


def plan_hops(resolved_requests: DataFrame) -> DataFrame:
    """Add `CONTEXT_FEATURES`, `origin_dep_delay_sec` and `hops` to resolved requests; rejected ones get no hops.

    Explicit request values always take precedence, even if they contradict other fields; missing values are
    derived or defaulted. The route index must have been built with hops.
    """

    def value_or_default(name: str, default: Column | float) -> Column:
        return (
            F.coalesce(finite(F.col(name)), F.lit(default))
            if name in resolved_requests.columns
            else F.lit(default)
        )

    weekday = value_or_default("dow", DEFAULT_WEEKDAY)
    origin_pos = F.col("origin_pos")
    dest_pos = F.col("dest_pos")
    return resolved_requests.withColumns(
        {
            "hour": F.col("departure_hour"),
            "is_rush": value_or_default("is_rush", rush_flag(F.col("departure_hour"))),
            "dow": weekday,
            "is_weekend": value_or_default("is_weekend", weekend_flag(weekday)),
            **{name: finite(F.col(name)) for name in EVENT_MEASURES},
            "is_rain": value_or_default("is_rain", to_flag(F.col("state") == "rain")),
            "is_snow": value_or_default("is_snow", to_flag(F.col("state") == "snow")),
            "distance_km": F.lit(DEFAULT_DISTANCE_KM),
            "headway_min": value_or_default("headway_min", DEFAULT_HEADWAY_MINUTES),
            "origin_dep_delay_sec": value_or_default("origin_departure_delay_sec", 0.0),
            "hops": F.slice("direction.hops", origin_pos + 1, dest_pos - origin_pos),
        }
    ).drop("direction")


def explode_hops(planned_journeys: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per planned hop with `keep_cols`, `hop_no`, the hop's fields and all model features.

    `lag1_inc_sec` is set for the first hop only; for later hops it depends on the preceding predictions.
    """
    departure_delay = F.col("origin_dep_delay_sec")
    is_first_hop = F.col("place") == 0
    return planned_journeys.select(
        *keep_cols,
        *CONTEXT_FEATURES,
        departure_delay,
        F.posexplode("hops").alias("place", "hop"),
    ).select(
        *keep_cols,
        (F.col("place") + 1).alias("hop_no"),
        "hop.*",
        *CONTEXT_FEATURES,
        F.when(is_first_hop, FIRST_LAG_FRACTION * departure_delay).alias(
            "lag1_inc_sec"
        ),
        F.when(is_first_hop, departure_delay)
        .otherwise(0.0)
        .alias("origin_dep_delay_sec"),
        F.col("hop.prior_rate").alias("edge_hist_rate_mean"),
    )


def _has_missing_context() -> Column:
    required_cols = [
        F.col("departure_hour"),
        F.col("state"),
        *(finite(F.col(name)) for name in EVENT_MEASURES),
    ]
    return reduce(or_, (column.isNull() for column in required_cols))
