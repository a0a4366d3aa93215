"""Exact similarity join for dense clusters (crowds): sets too similar for any filter to prune, e.g. templated pages.

Each cluster is partitioned into blocks of bounded size. A task takes a pair of blocks (a tile), computes all pairwise
intersection sizes by matrix multiplication and returns only a spanning forest of the similar sets. Candidate pairs
are never materialized as rows, and each set is shuffled once per block of its cluster rather than once per member.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardiline.llm import arrays
from tardiline.llm.components import merge_components, empty_labels, with_component
from tardiline.operators.joins import prepare_skew_join_lookup, get_shuffle_partitions
from tardiline.operators.scratch import materialize

_BLOCK_SHINGLES = 1 << 19
_MOST_BLOCK_SETS = 2048
# Shingles that generate fewer pairs than this are cheaper to count pairwise than as a dense matrix column.
_DENSE_PAIRS = 256
_COLUMNS_AT_ONCE = 2048


def link_dense_buckets(
    members: DataFrame, shingle_sets: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all similar sets among the `members` of overlapping buckets.

    Each member has a `bucket`, a `node` and its current `component`. The largest component of a cluster is not
    compared with itself, so the cost of a huge duplicate group depends on the few other sets in its cluster.
    """
    bucket_roots = prepare_skew_join_lookup(
        members.groupBy("bucket").agg(F.min("node").alias("a"))
    )
    clusters = merge_components(
        empty_labels(shingle_sets.sparkSession),
        members.join(bucket_roots, "bucket").selectExpr("a", "node AS b"),
    )
    nodes = materialize(
        with_component(
            members.select("node", "component").distinct(), clusters, name="crowd"
        ),
        "crowds",
    )
    component_sizes = nodes.groupBy("crowd", "component").count()
    largest = component_sizes.groupBy("crowd").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    cluster_sets = nodes.join(prepare_skew_join_lookup(largest), "crowd").join(
        shingle_sets.dropDuplicates(["node"]), "node"
    )
    cluster_sets = materialize(
        cluster_sets.withColumn("is_minor", F.col("component") != F.col("largest")),
        "crowded-sets",
    )

    is_minor = F.col("is_minor")
    weight = F.greatest(
        F.size("shingles") / _BLOCK_SHINGLES, F.lit(1 / _MOST_BLOCK_SETS)
    )
    n_minor, n_major = (
        F.ceil(F.sum(F.when(condition, weight))) for condition in (is_minor, ~is_minor)
    )
    block_counts = cluster_sets.groupBy("crowd").agg(
        n_minor.alias("n_minor"), n_major.alias("n_major")
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_minor, F.pmod(node_hash, "n_minor")).otherwise(
        F.col("n_minor") + F.pmod(node_hash, "n_major")
    )
    last_partner = (
        F.col("n_minor") + F.when(is_minor, F.col("n_major")).otherwise(0) - 1
    )
    tiles = (
        cluster_sets.join(prepare_skew_join_lookup(block_counts), "crowd")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        .withColumn(
            "tile",
            F.struct(
                "crowd", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
        .select("tile", "block", "node", "component", "shingles")
    )
    grouped_tiles = tiles.repartition(get_shuffle_partitions(tiles), "tile").groupBy(
        "tile"
    )
    return grouped_tiles.applyInArrow(
        lambda tile: _spanning_edges(tile, threshold_percent), "a bigint, b bigint"
    )


def intersection_sizes(ours: pa.ListArray, theirs: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between each set in `ours` (rows) and each set in `theirs` (columns)."""
    (left_values, left_offsets), (right_values, right_offsets) = map(
        arrays.flat_lists, (ours, theirs)
    )
    unique_values, codes = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left_values)])
    left_rows = arrays.parent_indices(left_offsets)
    right_rows = arrays.parent_indices(right_offsets)
    right_counts = np.bincount(right_codes, minlength=len(unique_values))
    is_dense = (
        np.bincount(left_codes, minlength=len(unique_values)) * right_counts
        >= _DENSE_PAIRS
    )

    n_pairs = np.where(is_dense, 0, right_counts)[left_codes]
    positions = np.repeat(
        arrays.lengths_to_offsets(right_counts)[left_codes], n_pairs
    ) + arrays.local_indices(arrays.lengths_to_offsets(n_pairs))
    flat_indices = (
        np.repeat(left_rows, n_pairs) * len(theirs)
        + right_rows[np.argsort(right_codes)][positions]
    )
    counts = np.bincount(flat_indices, minlength=len(ours) * len(theirs)).reshape(
        len(ours), len(theirs)
    )

    dense_columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, is_dense.sum(), _COLUMNS_AT_ONCE):
        build_matrix = partial(
            _incidence_matrix, min(_COLUMNS_AT_ONCE, is_dense.sum() - start)
        )
        left_matrix = build_matrix(
            len(ours), left_rows, dense_columns[left_codes] - start
        )
        counts += (
            left_matrix
            @ build_matrix(
                len(theirs), right_rows, dense_columns[right_codes] - start
            ).T
        ).astype(np.int64)
    return counts


def _incidence_matrix(
    width: int, height: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((height, width), np.float32)
    in_bounds = (columns >= 0) & (columns < width)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


def _spanning_edges(tile: pa.Table, threshold_percent: int) -> pa.Table:
    blocks = tile["block"].to_numpy()
    nodes = tile["node"].to_numpy()
    shingle_sets = tile["shingles"].combine_chunks()
    left_rows = np.flatnonzero(blocks == blocks.min())
    right_rows = np.flatnonzero(blocks == blocks.max())
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    overlaps = intersection_sizes(
        shingle_sets.take(left_rows), shingle_sets.take(right_rows)
    )
    is_similar = (
        100 + threshold_percent
    ) * overlaps >= threshold_percent * np.add.outer(
        sizes[left_rows], sizes[right_rows]
    )

    components = tile["component"].to_numpy().copy()
    edges = []
    for row in np.flatnonzero(is_similar.any(axis=1)):
        source, neighbours = left_rows[row], right_rows[is_similar[row]]
        neighbours = neighbours[components[neighbours] != components[source]]
        neighbour_components, first_indices = np.unique(
            components[neighbours], return_index=True
        )
        edges += [(nodes[source], node) for node in nodes[neighbours[first_indices]]]
        components[np.isin(components, neighbour_components)] = components[source]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])
