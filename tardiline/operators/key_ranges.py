"""Key range filters for Parquet predicate pushdown."""

import math
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_RANGES = 128
# Ranges with more keys than this cover most of the gaps between keys, so evaluating each one is not worth the cost.
_MAX_KEYS_PER_RANGE = 4


def build_key_range_filter(
    df: DataFrame, key: str, most_ranges: int = _MAX_RANGES
) -> Column:
    """Build a predicate on `key` that matches every key in the materialized `df`, including null, and few others.

    Small key sets use equality checks, larger ones use narrow ranges, and very large ones use a single min/max range.
    The predicate therefore has a bounded size and is cheapest when it is least selective. Join with `df` afterwards to
    remove false positives. In a table sorted by the key, only the pages that overlap a range are read.
    """
    column = F.col(key)
    max_keys = _MAX_KEYS_PER_RANGE * most_ranges
    key_rows = (
        df.select(key)
        .distinct()
        .orderBy(column.asc_nulls_first())
        .limit(max_keys + 1)
        .collect()
    )
    keys = [value for (value,) in key_rows if value is not None]
    if len(key_rows) > max_keys:
        ranges = [(keys[0], df.agg(F.max(key)).first()[0])]
    else:
        ranges = [
            (batch[0], batch[-1])
            for batch in batched(keys, max(1, math.ceil(len(keys) / most_ranges)))
        ]
    predicates = [
        column == low if low == high else column.between(low, high)
        for low, high in ranges
    ]
    return _any_of([column.isNull() & F.lit(len(keys) < len(key_rows)), *predicates])


def _any_of(predicates: list[Column]) -> Column:
    """Combine the predicates with OR in a balanced tree, which stays shallow enough for predicate pushdown."""
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )
