"""Top-k selection and sampling for large tables. Each task keeps only its top rows, which avoids a full sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardiline.functions.draws import random_sort_key


def first_n_rows(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows in ascending order with nulls last, numbered from 1 in `row_no`."""
    sort_cols = [F.asc_nulls_last(name) for name in order_by]
    row_number = F.row_number().over(Window.orderBy(*sort_cols))
    return df.orderBy(*sort_cols).limit(n).select(row_number.alias("row_no"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def sample_exactly(df: DataFrame, keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """Return a uniform sample of `n` rows (all rows if there are fewer), determined only by the seed and the keys."""
    return df.orderBy(random_sort_key(seed, *keys), *keys).limit(n)
