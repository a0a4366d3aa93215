"""A single schedule version and its derived tables."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from tardiline.network.routes import build_stop_lists
from tardiline.network.timetable import (
    build_timetable,
    build_scheduled_hops,
    parse_stop_times,
    aggregate_edge_minutes,
)
from tardiline.operators.scratch import materialize
from tardiline.schemas import STOP_TIMES, TRIPS
from tardiline.sources.tables import read_table


@dataclass(frozen=True)
class Schedule:
    """Trips and their stop times from `parse_stop_times`. Each derived table is materialized once, on first access."""

    trips: DataFrame
    stop_times: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            read_table(spark, folder, TRIPS),
            parse_stop_times(read_table(spark, folder, STOP_TIMES)),
        )

    def of_trips(self, trip_ids_df: DataFrame, pruning_filter: Column) -> Self:
        """Materialize the schedule for the given trips. `pruning_filter` prunes the scan and must match all of them."""
        pruned_dfs = (
            self.trips.filter(pruning_filter),
            self.stop_times.filter(pruning_filter),
        )
        return type(self)(
            *(
                materialize(df.join(trip_ids_df, "trip_id", "semi"), "schedule")
                for df in pruned_dfs
            )
        )

    @cached_property
    def timetable(self) -> DataFrame:
        return materialize(build_timetable(self.stop_times), "timetable")

    @cached_property
    def edge_minutes(self) -> DataFrame:
        return materialize(
            aggregate_edge_minutes(build_scheduled_hops(self.timetable, self.trips)),
            "edge-minutes",
        )

    @cached_property
    def stop_lists(self) -> DataFrame:
        return materialize(build_stop_lists(self.stop_times, self.trips), "stop-lists")
