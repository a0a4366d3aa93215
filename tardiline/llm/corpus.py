"""Shared helpers for corpus operators: case folding, word splitting and joins for filtering documents."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MAX_BROADCAST_ROWS = 500_000
_MAX_BROADCAST_BYTES = 32 << 20
_SMALL_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<directory>/<name>.parquet` with all its columns."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses `lower`, which is many times faster than `translate`."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def is_held_out(n_folds: int) -> Column:
    """Check whether a document is in the one fold of `n_folds` held out from training. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def select_and_rebalance(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns for expensive per-row work, repartitioning if the input is too small for one split per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    selected = df.select(*columns)
    return (
        selected.repartition(n_cores)
        if size_bytes < n_cores * _SMALL_BYTES_PER_CORE
        else selected
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if its row count and size as text are small; otherwise the join shuffles."""
    if df.count() > _MAX_BROADCAST_ROWS:
        return df
    size_bytes = df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= _MAX_BROADCAST_BYTES else df


def null_safe_anti_join(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[Column]
) -> DataFrame:
    """Return the rows whose `keys` match no row of the materialized `exclusions`, using null-safe equality."""
    exclusions = exclusions.toDF(
        *(unique_column_name(df, name) for name in exclusions.columns)
    )
    join_conditions = [
        key.eqNullSafe(F.col(name))
        for key, name in zip(keys, exclusions.columns, strict=True)
    ]
    return df.join(broadcast_if_small(exclusions), join_conditions, "left_anti")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return `name`, with underscores appended as needed to avoid colliding with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
