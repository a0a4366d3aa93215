"""Helpers for null-safe, salted and skew joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SALTS_PER_PARTITION = 8


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` using null-safe equality. The result keeps the key columns of `df`."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot_key: Column | None,
    by: str,
) -> DataFrame:
    """Left join, salting hot keys with a hash of the `by` column and replicating their lookup rows for each salt."""
    if is_hot_key is None:
        return df.join(lookup_df, list(keys), "left")
    num_salts = F.when(
        is_hot_key, _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(by), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def prepare_skew_join_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys with a DataFrame that may be skewed.

    Spark splits a skewed join only when it shuffles both sides for that join, and it skips the shuffle for a side
    that the aggregation has already partitioned. Coalescing discards that output partitioning without moving data.
    """
    return aggregated_df.coalesce(get_shuffle_partitions(aggregated_df))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly stops Spark coalescing small partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
