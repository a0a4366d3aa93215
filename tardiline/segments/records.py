"""Build segment, training and ground-truth tables from stop events and their schedule."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.network.schedule import Schedule
from tardiline.operators.ordered import GroupSizeEstimate, estimate_group_sizes
from tardiline.operators.scratch import materialize
from tardiline.schemas import EDGE_KEY, EVENT_WEATHER, STOP_EVENTS
from tardiline.segments.features import (
    ROUTE_HEADWAY_KEY,
    TRIP_HEADWAY_KEY,
    TARGET,
    with_distance,
    with_headway,
    with_history_by_hour,
    with_target,
)
from tardiline.segments.observed import (
    SEGMENT_KEY,
    join_schedule,
    pair_consecutive_stops,
    with_calendar,
)
from tardiline.sources.tables import read_table

HistoryTransform = Callable[[DataFrame], DataFrame]

TRAINING_COLUMNS = (
    *SEGMENT_KEY,
    *EDGE_KEY,
    "origin_seq",
    "dest_seq",
    "hour",
    "is_rush",
    "dow",
    "is_weekend",
    *EVENT_WEATHER,
    "sched_hop_min",
    "distance_km",
    "headway_min",
    "lag1_inc_sec",
    "origin_dep_delay_sec",
    "inc_delay_sec",
    TARGET,
    "edge_hist_rate_mean",
)


@dataclass(frozen=True)
class TripRecords:
    """Observed stop events and their schedule. Each trip ID identifies a single vehicle run."""

    events: DataFrame
    schedule: Schedule

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(read_table(spark, folder, STOP_EVENTS), Schedule.read(spark, folder))

    @cached_property
    def trip_sizes(self) -> GroupSizeEstimate:
        return estimate_group_sizes(self.events.dropna(subset="trip_id"), ["trip_id"])

    def segments(self) -> DataFrame:
        """Build segments from all events with a non-null `trip_id`; see `pair_consecutive_stops`."""
        return self._paired_on(self.schedule.stop_times)

    def rated_segments(self) -> DataFrame:
        """Return the segments with their scheduled duration and target delay rate."""
        return with_target(
            self._paired_on(self.schedule.timetable), self.schedule.edge_minutes
        )

    @cached_property
    def stored_segments(self) -> DataFrame:
        """Segments with the target and within-trip headway, materialized once for downstream reuse."""
        segments = with_headway(
            self._paired_on(self.schedule.timetable), TRIP_HEADWAY_KEY, self.trip_sizes
        )
        return materialize(
            with_target(segments, self.schedule.edge_minutes), "segments"
        )

    def stored_features(
        self,
        stops: DataFrame,
        with_history: HistoryTransform = with_history_by_hour,
        real_headway: bool = False,
    ) -> DataFrame:
        """Materialize the output of `build_training_table` for model fitting.

        If `real_headway` is set, headway is measured across all trips on a route instead of within each trip.
        """
        segments = self.stored_segments
        if real_headway:
            segments = materialize(
                with_headway(segments, ROUTE_HEADWAY_KEY), "segments"
            )
        return materialize(
            build_training_table(segments, stops, with_history), "features"
        )

    def _paired_on(self, stop_times: DataFrame) -> DataFrame:
        events = with_calendar(self.events.dropna(subset="trip_id"))
        salted = self.trip_sizes.is_large is not None
        return pair_consecutive_stops(
            join_schedule(events, self.schedule.trips, stop_times, salted),
            self.trip_sizes,
        )


def build_training_table(
    segments_with_target: DataFrame,
    stops: DataFrame,
    with_history: HistoryTransform = with_history_by_hour,
) -> DataFrame:
    """Return one row per segment with all model features, the target and the departure timestamp."""
    return with_distance(with_history(segments_with_target), stops).select(
        *TRAINING_COLUMNS, "event_ts"
    )


def build_ground_truth(segments: DataFrame) -> DataFrame:
    """Return each materialized segment with its actual incremental delay and the features known at departure."""
    return with_headway(segments, ROUTE_HEADWAY_KEY).select(
        *SEGMENT_KEY,
        *EDGE_KEY,
        F.col("inc_delay_sec").alias("inc_delay_sec_true"),
        "origin_dep_delay_sec",
        "hour",
        "dow",
        "is_weekend",
        "headway_min",
        *EVENT_WEATHER,
    )
