"""Maintain a table of the latest known delay for every trip and stop from the snapshot stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardiline.operators.joins import prepare_skew_join_lookup
from tardiline.realtime.completions import FEED_ORDER, feed_sort_key
from tardiline.realtime.updates import STOP_KEY, get_latest_stop_updates
from tardiline.schemas import FEED_SNAPSHOTS, STOP_RECORD_COLUMNS, TableSchema
from tardiline.streaming.runner import BATCH_BYTES, run_batches, watch_inbox
from tardiline.streaming.stores import MergedLog

_STATE_KEY = ("feed", *STOP_KEY)
_POSITION_COLUMNS = {"feed_date": "date", "snapshot_path": "string"}

STOP_STATES = TableSchema(
    "stop_states", {"feed": "string", **STOP_RECORD_COLUMNS, **_POSITION_COLUMNS}
)
FEED_HEADS = TableSchema("feed_heads", {"feed": "string", **_POSITION_COLUMNS})


def stream_stop_states(
    spark: SparkSession,
    inbox: str,
    output: str,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of snapshots into `STOP_STATES`. A late snapshot never overwrites a newer record."""
    stop_states, feed_heads = _open_state_tables(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stop_states.add(
            stop_states.merge(get_latest_stop_updates(batch, "feed", *FEED_ORDER)),
            batch_id,
        )
        feed_heads.add(feed_heads.merge(batch.select(*FEED_HEADS.columns)), batch_id)

    return run_batches(
        watch_inbox(spark, inbox, FEED_SNAPSHOTS, batch_bytes),
        output,
        process_batch,
        every,
    )


def read_stop_states(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest record of every stop seen, with `is_live` true if its feed's latest snapshot still lists it.

    The flag is computed at read time, since storing it would force each batch to rewrite stops it does not contain.
    """
    stop_states, feed_heads = (
        table.rows() for table in _open_state_tables(spark, output)
    )
    stop_states = stop_states.join(
        prepare_skew_join_lookup(
            feed_heads.select("feed", feed_sort_key().alias("head"))
        ),
        "feed",
        "left",
    )
    is_live = F.coalesce(feed_sort_key() >= F.col("head"), F.lit(True))
    return stop_states.withColumn("is_live", is_live).drop("head", "feed_date")


def _open_state_tables(spark: SparkSession, output: str) -> tuple[MergedLog, MergedLog]:
    return (
        MergedLog(
            spark,
            output,
            STOP_STATES,
            lambda df: _get_latest_records(df, *_STATE_KEY),
            "trip_id",
        ),
        MergedLog(
            spark,
            output,
            FEED_HEADS,
            lambda df: _get_latest_records(df, "feed"),
            "feed",
        ),
    )


def _get_latest_records(df: DataFrame, *key_columns: str) -> DataFrame:
    record = F.struct(*(name for name in df.columns if name not in key_columns))
    return (
        df.groupBy(*key_columns)
        .agg(F.max_by(record, feed_sort_key()).alias("record"))
        .select(*key_columns, "record.*")
    )
