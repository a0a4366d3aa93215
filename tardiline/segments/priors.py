"""Compute, save and load edge priors, the baseline delay rate of each edge."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline import files
from tardiline.functions.delays import (
    DEFAULT_HOP_MINUTES,
    DEFAULT_RATE,
    delay_rate,
    hop_minutes,
)
from tardiline.operators.concurrent import run_concurrently
from tardiline.operators.medians import describe_value_counts, exact_median, tally
from tardiline.operators.scratch import materialize
from tardiline.operators.selection import top_k_per_group
from tardiline.schemas import EDGE_KEY, TableSchema, columns_of_type
from tardiline.sources.marks import PART_OMITTED, read_part_statuses, saving
from tardiline.sources.sinks import empty_table, write_csv
from tardiline.sources.tables import read_csv_table
from tardiline.sources.versions import VersionStore

EDGE_RATES = TableSchema(
    "edge_rate_baseline",
    {
        **columns_of_type("string", *EDGE_KEY),
        **columns_of_type("double", "edge_rate_med", "edge_rate_mean"),
        "n": "bigint",
    },
    optional={"edge_rate_mean": None, "n": 0},
)
PRIORS_DIR = "priors"
_GLOBAL_MEDIAN_FILE = "global_rate_median.json"


def compute_segment_rates(segments: DataFrame) -> DataFrame:
    """Return each segment's trip, edge and delay `rate` per scheduled minute between its two observed stops."""
    minutes = hop_minutes((F.col("dest_arrival_sec") - F.col("departure_sec")) / 60)
    with_minutes = segments.withColumn("minutes", minutes)
    return with_minutes.select(
        "trip_id",
        *EDGE_KEY,
        delay_rate(F.col("inc_delay_sec"), F.col("minutes")).alias("rate"),
    )


def compute_rate_counts(segments: DataFrame) -> DataFrame:
    """Materialize the value counts of segment rates per edge, from which all exact priors are derived."""
    return materialize(
        tally(compute_segment_rates(segments), EDGE_KEY, "rate"), "rate-tallies"
    )


def edge_rates(rate_counts: DataFrame) -> DataFrame:
    """Return each edge's median rate, mean rate and segment count as `EDGE_RATES`. Null keys are retained."""
    return describe_value_counts(rate_counts, EDGE_KEY).select(
        *EDGE_KEY,
        F.col("median").alias("edge_rate_med"),
        F.col("mean").alias("edge_rate_mean"),
        F.col("n_rows").alias("n"),
    )


def estimate_edge_rates(rates: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate `edge_rates` in a single aggregation, using a bounded-size quantile sketch for the median."""
    return rates.groupBy(*EDGE_KEY).agg(
        F.percentile_approx("rate", 0.5, _sketch_accuracy(rank_error)).alias(
            "approx_rate_med"
        ),
        F.avg("rate").alias("edge_rate_mean"),
        F.count("*").alias("n"),
    )


def estimate_global_rate(rates: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return a single row with the count of non-null rates and their approximate median."""
    median = F.percentile_approx("rate", 0.5, _sketch_accuracy(rank_error))
    return rates.agg(F.count("rate").alias("n_rates"), median.alias("approx_rate_med"))


def get_worst_edges(edges: DataFrame, edge_minutes: DataFrame, k: int) -> DataFrame:
    """Return the top `k` scheduled edges per route by median rate, with their typical incremental delay."""
    rate = F.col("edge_rate_med")
    scheduled_edges = edges.filter(rate.isNotNull()).join(edge_minutes, list(EDGE_KEY))
    # Round so that floating-point noise does not break ties between edges with the same rate.
    order_by = [F.round(rate, 6).desc(), F.desc("n"), *map(F.asc, EDGE_KEY[1:])]
    inc_delay = rate * F.coalesce("hop_min_med", F.lit(DEFAULT_HOP_MINUTES))
    return top_k_per_group(scheduled_edges, ["route_id"], order_by, k).select(
        "route_id",
        "place",
        *EDGE_KEY[1:],
        rate,
        "n",
        inc_delay.alias("typical_gain_sec"),
    )


@dataclass(frozen=True)
class Priors:
    """Materialized per-edge rates, plus the global median rate used as the fallback for unobserved edges."""

    edges: DataFrame
    global_median: float | None

    @classmethod
    def learn(cls, segments: DataFrame) -> Self:
        rate_counts = compute_rate_counts(segments)
        edges, global_median = run_concurrently(
            segments.sparkSession,
            lambda: materialize(edge_rates(rate_counts), "edge-rates"),
            lambda: exact_median(rate_counts, "value", weight="copies"),
        )
        return cls(edges, global_median)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load saved priors. A missing edge table loads as empty, and a missing global median as None.

        If the table has no `n` column, observation counts default to 0. If `folder` is a versioned bundle, the
        current version is loaded.
        """
        folder = VersionStore(spark, folder).current_location()
        table_path = f"{folder}/{EDGE_RATES.name}"
        median_path = f"{folder}/{_GLOBAL_MEDIAN_FILE}"
        is_current = read_part_statuses(spark, folder).get(PRIORS_DIR) != PART_OMITTED
        has_table, has_median = (
            is_current and files.exists(spark, path)
            for path in (table_path, median_path)
        )
        return cls(
            (
                read_csv_table(spark, table_path, EDGE_RATES)
                if has_table
                else empty_table(spark, EDGE_RATES.ddl)
            ),
            files.read_json(spark, median_path) if has_median else None,
        )

    def save(self, folder: str) -> None:
        """Overwrite the priors in `folder`. If the save is interrupted, subsequent loads fail."""
        with saving(self.edges.sparkSession, folder, [PRIORS_DIR]):
            self.write(folder)

    def write(self, folder: str) -> None:
        """Write the prior files only, for callers that wrap several parts in their own `saving` context."""
        write_csv(self.edges, f"{folder}/{EDGE_RATES.name}")
        files.write_json(
            self.edges.sparkSession,
            f"{folder}/{_GLOBAL_MEDIAN_FILE}",
            self.global_median,
        )

    def look_up(self, hops: DataFrame) -> DataFrame:
        """Add each hop's `prior_rate` and its segment count `prior_n`, which is 0 when the fallback rate is used."""
        edge_priors = self.edges.filter(F.col("edge_rate_med").isNotNull()).select(
            *EDGE_KEY,
            F.col("edge_rate_med").alias("prior_rate"),
            F.col("n").alias("prior_n"),
        )
        fallback_rate = (
            DEFAULT_RATE if self.global_median is None else self.global_median
        )
        return hops.join(edge_priors, list(EDGE_KEY), "left").fillna(
            {"prior_rate": fallback_rate, "prior_n": 0}
        )


def _sketch_accuracy(rank_error: float) -> int:
    """Return 10x the nominal accuracy for `rank_error`, to allow for rank rounding and merging many sketches."""
    return round(10 / rank_error)
