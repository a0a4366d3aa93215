"""Aggregate checksums over rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows_checksum(*columns: str) -> Column:
    """Return an order-independent aggregate checksum that counts duplicate rows and is additive across partitions."""
    # xxhash64 skips nulls, so include null flags to detect a value shifting into an adjacent column.
    return F.sum(F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)"))
