"""Incrementally maintain exact edge priors from late and out-of-order stop events.

A new event can only split a segment of its own trip. Each batch therefore retracts its trips' previous contributions
to the rate counts and adds the updated ones; other trips are never recomputed. Events are clustered by trip and rate
counts by stop, so a batch reads little more than its own trips and edges.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardiline.network.schedule import Schedule
from tardiline.operators.concurrent import run_concurrently
from tardiline.operators.joins import join_null_safe
from tardiline.operators.key_ranges import build_key_range_filter
from tardiline.operators.medians import tally
from tardiline.operators.scratch import materialize
from tardiline.schemas import EDGE_KEY, STOP_EVENTS, TableSchema, columns_of_type
from tardiline.segments.priors import EDGE_RATES, edge_rates, compute_segment_rates
from tardiline.segments.records import TripRecords
from tardiline.streaming.runner import BATCH_BYTES, run_batches, watch_inbox
from tardiline.streaming.stores import MergedLog

RATE_COUNTS = TableSchema(
    "rate_tallies",
    {**columns_of_type("string", *EDGE_KEY), "value": "double", "copies": "bigint"},
)
# A version with a null `n` is a tombstone: the edge has no segments left.
EDGE_VERSIONS = TableSchema(
    EDGE_RATES.name, {**EDGE_RATES.columns, "as_of_batch": "bigint"}
)

# The most selective column of the edge key.
_EDGE_KEY = "origin_stop_id"


def stream_edge_priors(
    spark: SparkSession,
    inbox: str,
    output: str,
    tables: str,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> StreamingQuery:
    """Update the stored edge table after each batch of stop events so that it reflects all events so far.

    The schedule is read from the `tables` directory and must not change during the lifetime of the stream.
    """
    schedule = Schedule.read(spark, tables)
    event_log = MergedLog(spark, output, STOP_EVENTS, lambda df: df, "trip_id")
    count_log = MergedLog(spark, output, RATE_COUNTS, _merge_rate_counts, _EDGE_KEY)
    edge_log = _open_edge_versions(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropna(subset="trip_id")
        trips = materialize(batch.select("trip_id").distinct(), "batch-trips")
        trip_range_filter = build_key_range_filter(trips, "trip_id")
        previous_events = event_log.rows(
            lambda df: df.filter(trip_range_filter).join(trips, "trip_id", "semi"),
            batch_id - 1,
        )
        stored_events, trip_schedule = run_concurrently(
            spark,
            lambda: materialize(previous_events, "earlier-events"),
            lambda: schedule.of_trips(trips, trip_range_filter),
        )
        count_deltas, _ = run_concurrently(
            spark,
            lambda: _compute_count_deltas(
                TripRecords(stored_events, trip_schedule),
                TripRecords(stored_events.unionByName(batch), trip_schedule),
            ),
            lambda: event_log.add(batch, batch_id),
        )
        count_log.add(count_deltas, batch_id)
        changed_edges = materialize(
            count_deltas.select(*EDGE_KEY).distinct(), "touched-edges"
        )
        edge_range_filter = build_key_range_filter(changed_edges, _EDGE_KEY)
        current_counts = count_log.rows(
            lambda df: join_null_safe(
                df.filter(edge_range_filter), changed_edges, EDGE_KEY, "semi"
            ),
            batch_id,
        )
        versions = join_null_safe(
            changed_edges, edge_rates(materialize(current_counts, "tallies")), EDGE_KEY
        )
        edge_log.add(
            versions.withColumn("as_of_batch", F.lit(batch_id).cast("bigint")), batch_id
        )

    return run_batches(
        watch_inbox(spark, inbox, STOP_EVENTS, batch_bytes),
        output,
        process_batch,
        every,
    )


def read_edge_priors(spark: SparkSession, output: str) -> DataFrame:
    """Read the edge table as of the last completed batch."""
    return (
        _open_edge_versions(spark, output).rows().dropna(subset="n").drop("as_of_batch")
    )


def _open_edge_versions(spark: SparkSession, output: str) -> MergedLog:
    return MergedLog(spark, output, EDGE_VERSIONS, _get_latest_versions, _EDGE_KEY)


def _merge_rate_counts(changes: DataFrame) -> DataFrame:
    return _drop_zero_counts(tally(changes, EDGE_KEY, "value", "copies"))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    version = F.struct(*(name for name in versions.columns if name not in EDGE_KEY))
    return (
        versions.groupBy(*EDGE_KEY)
        .agg(F.max_by(version, "as_of_batch").alias("version"))
        .select(*EDGE_KEY, "version.*")
    )


def _compute_count_deltas(before: TripRecords, after: TripRecords) -> DataFrame:
    retractions, additions = (
        compute_segment_rates(records.segments()).withColumn("sign", F.lit(sign))
        for records, sign in ((before, -1), (after, 1))
    )
    return materialize(
        _drop_zero_counts(
            tally(retractions.unionByName(additions), EDGE_KEY, "rate", weight="sign")
        ),
        "tally-changes",
    )


def _drop_zero_counts(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("copies") != 0)
