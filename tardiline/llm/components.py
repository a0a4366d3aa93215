"""Incremental connected components for a graph whose edges arrive in batches.

Each node hooks onto its smallest neighbour, pointer jumping flattens the resulting trees, and the edges between
trees form a much smaller contracted graph for the next iteration. Both loops take a logarithmic number of iterations,
each of which is materialized. They use only joins and aggregations that Spark can split, so a single component may
contain any fraction of the nodes.

A labels DataFrame maps each `node` to its `component`, identified by the smallest node in it (the root). Root nodes
have no row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardiline.operators.scratch import materialize
from tardiline.sources.sinks import empty_table


def empty_labels(spark: SparkSession) -> DataFrame:
    """Return the labels of a graph with no edges."""
    return empty_table(spark, "node bigint, component bigint")


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return updated labels after merging the components of nodes `a` and `b` for every edge."""
    cross_edges = _cross_component_edges(edges, labels)
    while cross_edges.count():
        roots = _compress_paths(
            cross_edges.groupBy(F.col("b").alias("node")).agg(
                F.min("a").alias("component")
            )
        )
        labels = materialize(
            with_component(labels, roots, "component", "component").unionByName(roots),
            "labels",
        )
        cross_edges = _cross_component_edges(cross_edges, roots)
    return labels


def with_component(
    df: DataFrame, labels: DataFrame, node_col: str = "node", name: str = "component"
) -> DataFrame:
    """Add or replace column `name` with the component of the node in `node_col`."""
    joined = df.join(
        labels.toDF("_labelled", "_label"),
        F.col(node_col) == F.col("_labelled"),
        "left",
    )
    return joined.withColumn(name, F.coalesce("_label", node_col)).drop(
        "_labelled", "_label"
    )


def distinct_pairs(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the distinct unordered node pairs from two columns as `a` < `b`, dropping self-loops."""
    return (
        df.select(
            F.least(src_col, dst_col).alias("a"),
            F.greatest(src_col, dst_col).alias("b"),
        )
        .filter("a < b")
        .distinct()
    )


def _cross_component_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = with_component(
        with_component(edges, labels, "a", "a"), labels, "b", "b"
    )
    return materialize(distinct_pairs(relabelled, "a", "b"), "links")


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        parents = materialize(parents, "parents")
        grandparents = with_component(parents, parents, "component", "grandparent")
        if not grandparents.filter("grandparent != component").count():
            return parents
        parents = grandparents.select("node", F.col("grandparent").alias("component"))
