"""Daily versions of the schedule tables."""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.functions.numbers import parse_decimal, parse_integer
from tardiline.functions.times import schedule_seconds
from tardiline.schemas import DAILY_ROUTES, DAILY_STOP_TIMES, DAILY_TRIPS
from tardiline.sources.tables import read_table

COMPLETE = "complete"
PARTIAL = "partial"
MISSING = "missing"


@dataclass(frozen=True)
class ScheduleVersions:
    """String-typed trips, routes and stop times, versioned by `key`: `date` and optionally `feed`."""

    trips: DataFrame
    routes: DataFrame
    stop_times: DataFrame
    key: tuple[str, ...] = ("date",)

    @classmethod
    def of(
        cls,
        trips: DataFrame,
        routes: DataFrame,
        stop_times: DataFrame,
        per_feed: bool = False,
    ) -> Self:
        """Build schedule versions from three tables that each have a `feed_date` column."""
        tables = (
            table.withColumnRenamed("feed_date", "date")
            for table in (trips, routes, stop_times)
        )
        return cls(*tables, key=("feed", "date") if per_feed else ("date",))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        tables = (DAILY_TRIPS, DAILY_ROUTES, DAILY_STOP_TIMES)
        return cls.of(*(read_table(spark, data_dir, table) for table in tables))

    def on_dates(self, dates: list[date]) -> Self:
        """Filter to the given dates so that other versions are pruned from the scan."""
        date_filter = F.col("date").isin(dates)
        tables = (
            table.filter(date_filter)
            for table in (self.trips, self.routes, self.stop_times)
        )
        return type(self)(*tables, key=self.key)

    def single_trips(self) -> DataFrame:
        """Deduplicate to one row per version and trip, keeping the first by route and direction (nulls last)."""
        first_route = F.min(
            F.struct(
                F.isnull("route_id"),
                "route_id",
                F.isnull("direction_id"),
                "direction_id",
            )
        )
        trips = self.trips.groupBy(*self.key, "trip_id").agg(first_route.alias("line"))
        return trips.select(*self.key, "trip_id", "line.route_id", "line.direction_id")

    def sizes(self) -> DataFrame:
        """Return `n_trips`, `n_routes`, `n_stop_times` and a complete or partial `status` for each version."""
        tables = {
            "n_trips": self.trips,
            "n_routes": self.routes,
            "n_stop_times": self.stop_times,
        }
        tagged_dfs = (
            table.select(*self.key, F.lit(name).alias("counter"))
            for name, table in tables.items()
        )
        return (
            reduce(DataFrame.unionByName, tagged_dfs)
            .groupBy(*self.key)
            .agg(*(F.count_if(F.col("counter") == name).alias(name) for name in tables))
            .withColumn(
                "status", F.when(F.least(*tables) > 0, COMPLETE).otherwise(PARTIAL)
            )
        )

    def availability(self, delays: DataFrame) -> DataFrame:
        """Return `sizes` and `n_delays` for each version the delays reference, marking absent versions as missing."""
        delay_counts = delays.groupBy(*self.key).agg(F.count("*").alias("n_delays"))
        return (
            delay_counts.join(self.sizes(), list(self.key), "left")
            .fillna(0)
            .fillna({"status": MISSING})
        )

    def joinable(self, delays: DataFrame) -> DataFrame:
        """Keep delays whose date has a complete schedule version, with no fallback to adjacent dates."""
        complete_dates = (
            self.sizes().filter(F.col("status") == COMPLETE).select("date").distinct()
        )
        # One row per calendar day is small enough to broadcast at any scale.
        return delays.join(F.broadcast(complete_dates), "date", "semi")


def cast_stop_times(stop_times: DataFrame) -> DataFrame:
    """Cast string stop time columns to their types. `has_bad_cell` flags rows with an unparseable non-null value."""
    parsers = {
        "stop_sequence": ("stop_sequence", parse_integer),
        "arrival_sec": ("arrival_time", schedule_seconds),
        "departure_sec": ("departure_time", schedule_seconds),
        "shape_dist_traveled": ("shape_dist_traveled", parse_decimal),
    }
    source_cols = [source for source, _ in parsers.values()]
    typed_df = stop_times.select(
        *(name for name in stop_times.columns if name not in source_cols),
        *(
            parse(F.col(source)).alias(name)
            for name, (source, parse) in parsers.items()
        ),
        F.struct(*source_cols).alias("text"),
    )
    parse_failures = (
        F.isnull(name) & F.col("text")[source].isNotNull()
        for name, (source, _) in parsers.items()
    )
    return typed_df.withColumn("has_bad_cell", reduce(or_, parse_failures)).drop("text")
