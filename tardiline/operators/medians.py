"""Exact medians for groups of any size.

Spark's `median` keeps all of a group's distinct values in one task's memory. This module pre-aggregates to value
counts before any shuffle and finds the median from cumulative counts, which `scan_groups` distributes across tasks.
Value counts can be added and subtracted, so rollups and streaming jobs reuse them without the original rows.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardiline.operators.ordered import group_sum, scan_groups, sum_before
from tardiline.operators.scratch import materialize

_NUM_BINS = 4096


def tally(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Count the occurrences of each value, including null, per group. Returns `keys`, `value` and `copies`.

    `weight` names a frequency column holding the number of original rows that each row represents.
    """
    count_expr = F.count("*") if weight is None else F.sum(weight)
    return df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        count_expr.alias("copies")
    )


def describe_value_counts(
    value_counts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `median`, `mean`, `n_values` (non-null), `n_rows` and `extra_aggs` per group.

    `value_counts` should be materialized. For an even number of values, the median is the mean of the middle two.
    """
    value = F.col("value").cast("double")
    non_null_count = F.when(value.isNotNull(), F.col("copies")).otherwise(0)
    cumulative_df = scan_groups(
        value_counts,
        keys,
        ["value"],
        {"below": sum_before(non_null_count), "total": group_sum(non_null_count)},
    )
    is_middle_value = F.col("total").between(
        2 * F.col("below"), 2 * (F.col("below") + non_null_count)
    )
    return cumulative_df.groupBy(*keys).agg(
        F.avg(F.when(is_middle_value, value)).alias("median"),
        F.try_divide(F.sum(value * non_null_count), F.sum(non_null_count)).alias(
            "mean"
        ),
        weighted_count_if(value.isNotNull()).alias("n_values"),
        weighted_count_if(F.lit(True)).alias("n_rows"),
        *extra_aggs,
    )


def describe_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute value counts from raw rows and summarize them with `describe_value_counts`."""
    return describe_value_counts(
        materialize(tally(df, keys, value_col, weight), "tallies"), keys
    )


def exact_median(
    df: DataFrame, value_col: str, weight: str | None = None
) -> float | None:
    """Return the median of a materialized column of finite numbers, or None if it has no non-null values.

    No sort is needed. Each pass builds a fixed-size histogram of the remaining range and narrows the range to the
    bin containing the median, so a few scans of the column are enough even for trillions of values.
    """
    value = F.col(value_col)
    range_aggs = [
        F.min(value),
        F.max(value),
        F.count("*") if weight is None else F.sum(weight),
    ]
    low, high, total = df.filter(value.isNotNull()).agg(*range_aggs).first()
    if not total:
        return None
    count_below = 0
    while low < high:
        in_range_df = df.filter(value.between(low, high))
        histogram = in_range_df.groupBy(
            F.width_bucket(value, F.lit(low), F.lit(high), _NUM_BINS)
        ).agg(*range_aggs)
        _, bin_mins, bin_maxes, bin_counts = zip(*sorted(histogram.collect()))
        start_ranks = list(accumulate(bin_counts, initial=count_below))
        lower_bin, upper_bin = (
            bisect_right(start_ranks, rank) - 1
            for rank in ((total - 1) // 2, total // 2)
        )
        if lower_bin != upper_bin:
            return (bin_maxes[lower_bin] + bin_mins[upper_bin]) / 2
        low = bin_mins[lower_bin]
        high = bin_maxes[lower_bin]
        count_below = start_ranks[lower_bin]
    return float(low)


def weighted_count_if(condition: Column) -> Column:
    """Return an aggregate over value counts that counts the original rows matching `condition`."""
    return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))
