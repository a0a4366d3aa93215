"""Network lookup tables used for prediction."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.functions.delays import DEFAULT_HOP_MINUTES, prior_weight
from tardiline.network.routes import (
    ROUTE_DIRECTION_KEY,
    STOP_ORDER,
    read_stop_lists,
    write_stop_lists,
)
from tardiline.network.schedule import Schedule
from tardiline.network.timetable import EDGE_MINUTES
from tardiline.operators.concurrent import run_concurrently
from tardiline.schemas import EDGE_KEY
from tardiline.segments.priors import Priors
from tardiline.sources.sinks import read_csv, write_csv
from tardiline.sources.versions import VersionStore


@dataclass(frozen=True)
class RouteLookups:
    """Lookup tables for stop order, scheduled minutes per edge and edge priors."""

    stop_lists: DataFrame
    edge_minutes: DataFrame
    priors: Priors

    @classmethod
    def learn(cls, schedule: Schedule, segments: DataFrame) -> Self:
        tasks = (
            lambda: schedule.stop_lists,
            lambda: schedule.edge_minutes,
            lambda: Priors.learn(segments),
        )
        return cls(*run_concurrently(segments.sparkSession, *tasks))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        folder = VersionStore(spark, folder).current_location()
        # Load the priors first, because this rejects a partially written folder.
        priors = Priors.load(spark, folder)
        stop_lists = read_stop_lists(spark, f"{folder}/{STOP_ORDER}")
        return cls(
            stop_lists,
            read_csv(spark, f"{folder}/{EDGE_MINUTES.name}", EDGE_MINUTES.ddl),
            priors,
        )

    def write(self, folder: str, with_priors: bool = True) -> None:
        tasks = [
            lambda: write_stop_lists(self.stop_lists, f"{folder}/{STOP_ORDER}"),
            lambda: write_csv(self.edge_minutes, f"{folder}/{EDGE_MINUTES.name}"),
        ]
        if with_priors:
            tasks.append(lambda: self.priors.write(folder))
        run_concurrently(self.stop_lists.sparkSession, *tasks)

    def onward_hops(self) -> DataFrame:
        """Return one row per `stop_pos` in each stop list, describing the hop that starts there.

        Each row has the edge key, `sched_hop_min`, `prior_rate`, `prior_n` and the prior weight `alpha`. The
        destination is null for the last stop in a list.
        """
        stop_pairs = F.arrays_zip(
            F.col("stops").alias("origin_stop_id"),
            F.slice("stops", 2, F.size("stops")).alias("dest_stop_id"),
        )
        scheduled_hops = (
            self.stop_lists.select(
                *ROUTE_DIRECTION_KEY, F.posexplode(stop_pairs).alias("stop_pos", "ends")
            )
            .select("stop_pos", *ROUTE_DIRECTION_KEY, "ends.*")
            .join(self.edge_minutes, list(EDGE_KEY), "left")
            .select("stop_pos", *EDGE_KEY, F.col("hop_min_med").alias("sched_hop_min"))
            .fillna({"sched_hop_min": DEFAULT_HOP_MINUTES})
        )
        return self.priors.look_up(scheduled_hops).withColumn(
            "alpha", prior_weight(F.col("prior_n"))
        )
