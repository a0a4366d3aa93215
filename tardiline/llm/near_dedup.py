"""Near-duplicate detection with MinHash, LSH banding and star-shaped candidate generation.

1. Documents with identical shingle sets are deduplicated into one node, so exact copies add no further cost.
2. Each node in a bucket is paired with a single hub, giving n - 1 candidates instead of all pairs. Candidates are
   verified against their full shingle sets, and the verified edges define connected components.
3. A star misses edges between nodes that are not similar to its hub. These can only occur in buckets that still
   span multiple components. The nodes in those buckets are re-bucketed by their rarest shingles, which preserves
   every similar pair (prefix and position filtering; Xiao, Wang, Lin and Yu, 2008) and separates documents that
   only share a passage. A second round of star pairing follows. Finally, each node outside its bucket's largest
   component becomes a hub itself, provided there are only a few such nodes.
4. Buckets with more such nodes are compared exactly in blocks (see `crowds`), which bounds the stars per bucket.

Bucket sizes are never capped, so an edge is missed only if its two sets match in no band. With the default settings,
that probability is 3 in a million at the threshold and much lower above it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardiline.llm import arrays, shingles
from tardiline.llm.components import (
    merge_components,
    distinct_pairs,
    empty_labels,
    with_component,
)
from tardiline.llm.corpus import (
    broadcast_if_small,
    select_and_rebalance,
    text_or_empty,
    null_safe_anti_join,
)
from tardiline.llm.crowds import link_dense_buckets
from tardiline.operators.joins import prepare_skew_join_lookup, join_null_safe
from tardiline.operators.scratch import materialize

_MAX_STAR_ROUNDS = 4


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`."""

    words: int = 5
    percent: int = 80
    bands: int = 32
    bins_per_band: int = 5


def find_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each row.

    Text that is null or has no words produces no shingles and matches nothing. Each row is evaluated on its own text,
    so duplicate rows get the same result. A null id represents a component only if the component has no other id.
    Other columns are ignored, long texts are not truncated, and empty input returns no rows. The input is read twice.
    """
    texts = select_and_rebalance(
        documents, F.col("doc_id").cast("bigint"), text_or_empty()
    )
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    nodes = materialize(_deduplicate_shingle_sets(sketches), "nodes")

    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    hubs = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    members = materialize(
        node_buckets.join(
            broadcast_if_small(materialize(hubs.drop("n"), "hubs")), "bucket"
        ),
        "members",
    )
    shingle_sets = materialize(
        _recompute_shingle_sets(
            texts, nodes.join(members, "node", "left_semi"), similarity
        ),
        "sets",
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        return _verify_pairs(
            distinct_pairs(candidates, "hub", "node"), shingle_sets, similarity
        )

    labels = merge_components(
        empty_labels(documents.sparkSession), verify_candidates(members)
    )
    unresolved_nodes = (
        _filter_multi_component_buckets(members, labels)
        .select("node", "component")
        .distinct()
    )
    prefix_members = materialize(
        _bucket_by_rare_shingles(
            shingle_sets.join(unresolved_nodes, "node"), similarity
        ),
        "rare-shingles",
    )
    prefix_members = materialize(_apply_size_filter(prefix_members), "rare-shingles")
    if (
        prefix_members := materialize(
            _filter_multi_component_buckets(prefix_members, labels), "rare-shingles"
        )
    ).count():
        labels = merge_components(
            labels, verify_candidates(_pair_with_bucket_centres(prefix_members))
        )
        prefix_members = materialize(
            _filter_multi_component_buckets(prefix_members, labels), "rare-shingles"
        )
    if prefix_members.count():
        minority_members = materialize(
            _outside_largest_component(prefix_members), "minorities"
        )
        dense_buckets = materialize(
            minority_members.groupBy("bucket")
            .count()
            .filter(F.col("count") > _MAX_STAR_ROUNDS),
            "crowded",
        )
        edges = verify_candidates(
            _pair_hubs_with_members(
                minority_members.join(dense_buckets, "bucket", "anti"), prefix_members
            )
        )
        if dense_buckets.count():
            edges = edges.union(
                link_dense_buckets(
                    prefix_members.join(dense_buckets, "bucket", "semi"),
                    shingle_sets,
                    similarity.percent,
                )
            )
        labels = merge_components(labels, edges)
    return _assign_document_components(sketches, nodes, labels)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Drop rows whose `doc_id` is not the smallest in its component, preserving all input columns."""
    duplicate_ids = (
        find_near_duplicates(documents, similarity)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return null_safe_anti_join(
        documents, materialize(duplicate_ids, "near-copies"), [F.col("doc_id")]
    )


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    shingle_size = similarity.words
    num_bands = similarity.bands
    num_bins = similarity.bands * similarity.bins_per_band

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches, "text"):
            values, offsets = shingles.shingle_sets(batch["text"], shingle_size)
            buckets = shingles.band_buckets(
                shingles.sketches(values, offsets, num_bins), num_bands
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": shingles.fingerprints(values, offsets),
                    "buckets": arrays.list_array(
                        buckets.ravel(), num_bands * np.arange(len(offsets))
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, fingerprint binary, buckets array<bigint>",
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with its smallest `doc_id` and row count (`copies`)."""
    aggregations = (
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("buckets").alias("buckets"),
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0").groupBy("fingerprint").agg(*aggregations)
    )
    return distinct_sets.withColumn("node", F.monotonically_increasing_id())


def _recompute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Recompute `shingles` from the text of the given nodes, to avoid storing them for every document."""
    shingle_size = similarity.words

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches, "text"):
            values, offsets = shingles.shingle_sets(batch["text"], shingle_size)
            shingle_sets = batch.select(["node"]).append_column(
                "shingles", arrays.list_array(values.view(np.int64), offsets)
            )
            # The join on doc_id returns every text with that id, so keep only those matching the node's fingerprint.
            yield shingle_sets.filter(
                pc.equal(shingles.fingerprints(values, offsets), batch["fingerprint"])
            )

    node_lookup = broadcast_if_small(
        materialize(nodes.select("doc_id", "node", "fingerprint"), "wanted")
    )
    return join_null_safe(texts, node_lookup, ["doc_id"], "inner").mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    joined = pairs.join(shingle_sets.toDF("b", "of_b"), "b").join(
        shingle_sets.toDF("a", "of_a"), "a"
    )
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    total_size = F.size("of_a") + F.size("of_b")
    is_similar = (100 + similarity.percent) * overlap.cast(
        "bigint"
    ) >= similarity.percent * total_size.cast("bigint")
    return joined.filter(is_similar).select("a", "b")


def _filter_multi_component_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, labelled with their `component`."""
    labelled = with_component(members, labels)
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(_has_multiple_components().alias("is_mixed"))
        .filter("is_mixed")
    )
    return labelled.join(prepare_skew_join_lookup(mixed_buckets), "bucket", "left_semi")


def _has_multiple_components() -> Column:
    return F.min("component") != F.max("component")


def _bucket_by_rare_shingles(
    shingle_sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Assign each node a `bucket` for every shingle that could be the rarest one it shares with a similar set.

    Given the rarest shared shingle, the overlap is at most the number of the node's shingles from that position on,
    in rarest-first order. This bounds the size of the other set (`reach`) and, at an 80 percent threshold, prunes all
    but the rarest fifth of the shingles.
    """
    exploded = shingle_sets.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("bucket"),
    )
    shared_shingles = (
        exploded.groupBy("bucket")
        .agg(F.count("*").alias("n"), _has_multiple_components().alias("is_mixed"))
        .filter("n > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("n"), "bucket")
    ranked = exploded.join(
        prepare_skew_join_lookup(shared_shingles), "bucket"
    ).withColumn("overlap", F.dense_rank().over(frequency_window))
    max_overlap = F.col("overlap").cast("bigint")
    size = F.col("size").cast("bigint")
    max_match_size = (
        F.floor((100 + similarity.percent) * max_overlap / similarity.percent) - size
    )
    prefix_shingles = ranked.filter(
        F.col("is_mixed") & (100 * max_overlap >= similarity.percent * size)
    )
    return prefix_shingles.select(
        "bucket", "node", "size", max_match_size.alias("reach")
    )


def _apply_size_filter(members: DataFrame) -> DataFrame:
    """Drop members for which even the smallest set in the bucket is too large to match."""
    min_sizes = members.groupBy("bucket").agg(F.min("size").alias("smallest"))
    return (
        members.join(prepare_skew_join_lookup(min_sizes), "bucket")
        .filter("reach >= smallest")
        .drop("smallest")
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each bucket's members with the one that has the least unique content (for edited copies, the original)."""
    centrality = F.struct(F.col("reach") / F.col("size"), F.xxhash64("bucket", "node"))
    centre = F.max_by(F.struct("node", "component", "size", "reach"), centrality).alias(
        "centre"
    )
    return _pair_hubs_with_members(
        prepare_skew_join_lookup(
            members.groupBy("bucket").agg(centre).select("bucket", "centre.*")
        ),
        members,
    )


def _outside_largest_component(members: DataFrame) -> DataFrame:
    """Return members outside their bucket's largest component. As hubs, they cover every cross-component pair."""
    component_sizes = members.groupBy("bucket", "component").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    return members.join(largest_components, ["bucket", "component"], "left_anti")


def _pair_hubs_with_members(hubs: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each hub with the members of its bucket that are in a different component and pass the size filter."""
    hubs = hubs.select(
        "bucket",
        F.col("node").alias("hub"),
        F.struct("component", "size", "reach").alias("its"),
    )
    return members.join(hubs, "bucket").filter(
        "component != its.component AND size <= its.reach AND its.size <= reach"
    )


def _assign_document_components(
    sketches: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    labelled = with_component(nodes.drop("buckets"), labels)
    component_stats = labelled.groupBy("component").agg(
        F.min("doc_id").alias("smallest"), F.sum("copies").alias("n")
    )
    canonical_ids = labelled.join(
        prepare_skew_join_lookup(component_stats.filter("n > 1")), "component"
    ).select("fingerprint", "smallest")
    component_id = F.coalesce("smallest", "doc_id")
    result_columns = component_id.alias("component_id"), component_id.eqNullSafe(
        F.col("doc_id")
    ).alias("kept")
    return sketches.join(canonical_ids, "fingerprint", "left").select(
        "doc_id", "n_shingles", *result_columns
    )
