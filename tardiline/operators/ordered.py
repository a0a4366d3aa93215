"""Skew-tolerant window functions.

A Spark window sorts each group in a single task, so a hub stop, a busy edge or a repeatedly logged trip becomes a
straggler. `scan_groups` first estimates group sizes from a sample. Normal groups use a plain window. Large groups
are range-partitioned into blocks; the window runs within each block and is then combined with the carry from the
other blocks. Sampling only determines the block boundaries: the result is exact for any choice of boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tardiline.functions.numbers import to_flag
from tardiline.operators.scratch import materialize

MIN_BLOCK_ROWS_SETTING = "spark.tardiline.minBlockRows"
_MIN_BLOCK_ROWS = 25_000
_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 8192
_SAMPLES_PER_BLOCK = 32


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into steps that can be computed block by block."""

    within_block: Callable[[WindowSpec], Column]
    block_summary: Callable[[Column], Column]
    across_blocks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def position() -> WindowScan:
    """Return a scan for the 1-based row number within the group."""
    return WindowScan(
        lambda window: F.row_number().over(window).cast("bigint"),
        lambda _: F.count("*"),
        _sum_before,
        _add,
    )


def previous_row(*columns: str) -> WindowScan:
    """Return a scan for the previous row's `columns` as a struct (lag); null for a group's first row."""
    return WindowScan(
        lambda window: F.lag(F.struct(*columns)).over(window),
        lambda sort_key: F.max_by(F.struct(*columns), sort_key),
        lambda summary, window: F.lag(summary).over(window),
        F.coalesce,
    )


def next_row(*columns: str) -> WindowScan:
    """Return a scan for the next row's `columns` as a struct (lead); null for a group's last row."""
    return WindowScan(
        lambda window: F.lead(F.struct(*columns)).over(window),
        lambda sort_key: F.min_by(F.struct(*columns), sort_key),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


def sum_before(value: Column) -> WindowScan:
    """Return a scan for the running sum over the group's preceding rows; 0 if there are none."""
    return WindowScan(
        lambda window: _sum_before(value, window),
        lambda _: F.sum(value),
        _sum_before,
        _add,
    )


def max_before(value: Column) -> WindowScan:
    """Return a scan for the running maximum over the group's preceding rows; null if there are none."""
    return WindowScan(
        lambda window: _max_before(value, window),
        lambda _: F.max(value),
        _max_before,
        F.greatest,
    )


def group_sum(value: Column) -> WindowScan:
    """Return a scan for the sum over the entire group."""
    return WindowScan(
        lambda window: _group_sum(value, window),
        lambda _: F.sum(value),
        _group_sum,
        lambda own_block, all_blocks: F.coalesce(all_blocks, own_block),
    )


@dataclass(frozen=True)
class GroupSizeEstimate:
    """The target rows per block and a predicate matching rows of large groups (None if no group is large)."""

    block_rows: float
    is_large: Column | None


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], min_block_rows: int = _MIN_BLOCK_ROWS
) -> GroupSizeEstimate:
    """Estimate group sizes from a sample of the key columns. The estimate is also valid for any finer grouping.

    Lower `min_block_rows` when each row is expensive to process.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_BLOCK_ROWS_SETTING, str(min_block_rows)))
    max_blocks = min(
        _MAX_BLOCKS,
        _BLOCKS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
    )
    if not keys:
        n_rows = df.count()
        return GroupSizeEstimate(
            max(1, min(min_rows, n_rows / _BLOCKS_PER_PARTITION), n_rows / max_blocks),
            F.lit(True),
        )

    fraction = _sample_fraction(min_rows)
    group_hash = F.xxhash64(*keys)
    sample_counts = (
        df.select(group_hash.alias("group"))
        .sample(fraction, seed=0)
        .groupBy("group")
        .count()
    )
    n_sampled, max_count = sample_counts.agg(F.sum("count"), F.max("count")).first()
    block_rows = max(min_rows, (n_sampled or 0) / fraction / max_blocks)
    if (max_count or 0) <= 2 * block_rows * fraction:
        return GroupSizeEstimate(block_rows, None)
    # Safe to collect: each large group spans more than two blocks, so there are fewer large groups than blocks.
    large_groups = sample_counts.filter(
        F.col("count") > 2 * block_rows * fraction
    ).collect()
    return GroupSizeEstimate(
        block_rows, group_hash.isin([row.group for row in large_groups])
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, WindowScan],
    size_estimate: GroupSizeEstimate | None = None,
) -> DataFrame:
    """Add or replace one column per scan, computed over a window partitioned by `keys`.

    Null is treated as a regular key value, and empty `keys` make the whole table one group. `order_by` sorts ascending
    with nulls last and must be unique within a group. `df` should be cheap to recompute. If it is not, pass the
    `size_estimate` of a cheaper table with the same keys; the rows of large groups are then materialized first.
    """
    estimate = size_estimate or estimate_group_sizes(df, keys)
    if estimate.is_large is None:
        return _scan_with_window(df, keys, order_by, scans)
    large_groups_df = df.filter(estimate.is_large)
    if size_estimate is not None:
        large_groups_df = materialize(large_groups_df, "large-groups")
    scanned_df = _scan_in_blocks(
        large_groups_df, keys, order_by, scans, estimate.block_rows
    )
    return (
        scanned_df.unionByName(
            _scan_with_window(df.filter(~estimate.is_large), keys, order_by, scans)
        )
        if keys
        else scanned_df
    )


def _scan_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_by))
    return df.withColumns(
        {name: scan.within_block(window) for name, scan in scans.items()}
    )


def _scan_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, WindowScan],
    block_rows: float,
) -> DataFrame:
    keyed_df = df.withColumns(
        {"_group": _place(keys, []), "_place": _place(keys, order_by)}
    )
    boundaries = _sample_block_boundaries(keyed_df, block_rows)
    blocks_df = _with_block_id(keyed_df, boundaries)
    # Force one task per block. Otherwise Spark would coalesce the blocks of a group whose rows compress well.
    scanned_df = _scan_with_window(
        blocks_df.repartitionById(len(boundaries) + 1, "_block"),
        [*keys, "_block"],
        order_by,
        scans,
    )
    if boundaries:
        carries_df = F.broadcast(_compute_block_carries(blocks_df, scans))
        combined_cols = {
            name: scan.combine(F.col(name), F.col("_carried")[name])
            for name, scan in scans.items()
        }
        rekeyed_df = scanned_df.withColumn("_group", _place(keys, []))
        scanned_df = rekeyed_df.join(
            carries_df, ["_group", "_block"], "left"
        ).withColumns(combined_cols)
    return scanned_df.select(*dict.fromkeys([*df.columns, *scans]))


def _place(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Build a struct sort key from `keys`, then `order_by`. Structs sort nulls first, so is-null flags put them last."""
    fields = [F.col(name) for name in keys] or [F.lit(True)]
    for name in order_by:
        fields += [F.isnull(name), F.col(name)]
    return F.struct(*(field.alias(f"f{index}") for index, field in enumerate(fields)))


def _sample_block_boundaries(keyed_df: DataFrame, block_rows: float) -> list[str]:
    """Return the sort keys at which blocks start, in order, as JSON strings.

    The sample has a fixed number of rows per block, so its size does not grow with the table.
    """
    fraction = _sample_fraction(block_rows)
    spacing = round(block_rows * fraction)
    round_tripped_key = F.from_json(
        F.to_json("_place"), keyed_df.schema["_place"].dataType
    )
    boundaries = F.filter(
        F.sort_array(F.collect_list(round_tripped_key)),
        lambda _, index: (index + 1) % spacing == 0,
    )
    return (
        keyed_df.sample(fraction, seed=1)
        .agg(F.transform(boundaries, lambda boundary: F.to_json(boundary)))
        .first()[0]
    )


def _with_block_id(keyed_df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Add `_block`, the number of boundaries at or before the row, using a binary search with one projection per step.

    The boundaries are literals in the query plan, so block assignment is deterministic across tasks and retries.
    """
    boundaries_type = ArrayType(keyed_df.schema["_place"].dataType)
    block_id = F.col("_block")
    blocks_df = keyed_df.withColumn("_block", F.lit(0))
    for stride in (
        2**step for step in reversed(range(len(boundaries).bit_length() or 1))
    ):
        midpoints = F.from_json(
            F.lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"),
            boundaries_type,
        )
        blocks_df = blocks_df.withColumn(
            "_block",
            2 * block_id + to_flag(F.get(midpoints, block_id) <= F.col("_place")),
        )
    return blocks_df


def _compute_block_carries(
    blocks_df: DataFrame, scans: Mapping[str, WindowScan]
) -> DataFrame:
    """Compute each block's carry from the other blocks in its group. Returns at most two rows per boundary.

    The block summaries need a full pass over the data, so they are materialized instead of computed during a broadcast.
    """
    group_window = Window.partitionBy("_group")
    carry_cols = [
        scan.across_blocks(F.col(name), group_window.orderBy("_block")).alias(name)
        for name, scan in scans.items()
    ]
    summary_aggs = (
        scan.block_summary(F.col("_place")).alias(name) for name, scan in scans.items()
    )
    return (
        materialize(
            blocks_df.groupBy("_group", "_block").agg(*summary_aggs), "block-summaries"
        )
        .withColumns(
            {
                "_carried": F.struct(*carry_cols),
                "_is_cut": F.count("*").over(group_window) > 1,
            }
        )
        .filter("_is_cut")
        .select("_group", "_block", "_carried")
    )


def _sample_fraction(block_rows: float) -> float:
    return min(1.0, _SAMPLES_PER_BLOCK / block_rows)


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _max_before(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _group_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _add(own_block: Column, other_blocks: Column) -> Column:
    return own_block + F.coalesce(other_blocks, F.lit(0))
