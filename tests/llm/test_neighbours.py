"""Tests for approximate nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from tardiline.llm import queries
from tardiline.llm.neighbours import (
    Forest,
    ForestSettings,
    build_index,
    route_queries,
    search_index,
)
from tests.llm.samples import with_conflicting_columns
from tests.support import connect_duckdb, make_df, sample_data_dir, values


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<float>", rows)
    )


def recall(result_df, vectors):
    """Return recall@10 against exact search, asserting that the scores and ranks are correct."""
    hits = []
    for query_id, rows in (
        result_df.toArrow().to_pandas().sort_values("rank").groupby("query_id")
    ):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert rows["rank"].tolist() == list(range(1, 11))
        assert rows.score.is_monotonic_increasing
        np.testing.assert_allclose(rows.score, distances[rows.vec_id], rtol=1e-12)
        hits += np.isin(rows.vec_id, np.argsort(distances)[1:11]).tolist()
    assert len(hits) == 10 * math.ceil(len(vectors) / 100)
    return np.mean(hits)


def test_recall_on_sample_embeddings(spark):
    vectors = (
        connect_duckdb(sample_data_dir("sf0.1"))
        .sql("SELECT embedding FROM embeddings ORDER BY vec_id")
        .fetchall()
    )
    assert (
        recall(
            queries.nearest_neighbours(spark, sample_data_dir("sf0.1")),
            np.array(vectors)[:, 0],
        )
        >= 0.9
    )


def test_saved_index_recall_across_shards_and_query_blocks(spark, tmp_path):
    vectors = (
        np.random.default_rng(1).standard_normal((6000, 24), np.float32).astype(float)
    )
    input_df = embeddings(spark, enumerate(vectors.tolist()))
    build_index(
        input_df, ForestSettings(shard_size=2000, trees=8), str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert values(index_df, "cell") == [0, 1, 2, 3, None]
    assert (
        recall(
            search_index(index_df, input_df.where("vec_id % 100 = 0"), block_size=16),
            vectors,
        )
        >= 0.9
    )


def test_shards_probed_per_query_stay_bounded_as_clustered_data_grows(spark):
    def measure_probes_per_query(n_clusters):
        rng = np.random.default_rng(3)
        centres = rng.standard_normal((n_clusters, 16)).repeat(50, axis=0)
        vectors = (
            (centres + 0.03 * rng.standard_normal(centres.shape))
            .astype(np.float32)
            .astype(float)
        )
        input_df = embeddings(spark, enumerate(vectors.tolist()))
        index_df = build_index(input_df, ForestSettings(shard_size=400, trees=4))
        query_df = input_df.where("vec_id % 100 = 0")
        assert recall(search_index(index_df, query_df), vectors) >= 0.9
        return (
            route_queries(index_df, query_df)
            .join(index_df.select("cell"), "cell")
            .count()
            / query_df.count()
        )

    small_index_probes = measure_probes_per_query(100)
    large_index_probes = measure_probes_per_query(400)
    assert large_index_probes <= small_index_probes + 1 <= 4


def test_target_recall_of_one_matches_brute_force(spark):
    vectors = (
        np.random.default_rng(4).standard_normal((3000, 32), np.float32).astype(float)
    )
    input_df = embeddings(spark, enumerate(vectors.tolist()))
    index_df = build_index(
        input_df,
        ForestSettings(recall=1.0, trees=1, shard_size=500, sample_components=9000),
    )
    assert (
        recall(search_index(index_df, input_df.where("vec_id % 100 = 0")), vectors) == 1
    )


def test_clustered_vectors_need_far_fewer_leaf_visits_than_scattered_vectors():
    rng = np.random.default_rng(2)
    settings = ForestSettings(trees=6, leaf_size=32)
    scattered = rng.standard_normal((4000, 48))
    clustered = 0.1 * scattered + rng.standard_normal((200, 48)).repeat(20, axis=0)
    scattered_forest, clustered_forest = (
        Forest.grow(np.arange(4000), vectors, settings)
        for vectors in (scattered, clustered)
    )
    assert (np.sort(clustered_forest.leaf_order) == np.arange(4000)).all()
    assert 10 * clustered_forest.leaves_to_visit < scattered_forest.leaves_to_visit


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=-9),
        (None, [1.0, 1.0]),
        *((vec_id, [1.0, 1.0]) for vec_id in range(900)),
    ]
    input_df = embeddings(
        spark,
        [*rows, *[(-1, [3e38, 0.0, 0.0])] * 2, (-2, [-3e38, 0.0, 0.0]), (-3, [5.0])],
    )
    index_df = build_index(input_df, ForestSettings(shard_size=400))
    result_df = search_index(index_df, input_df.where("vec_id < 0 OR vec_id = 1"), k=2)
    distance = pytest.approx(6e38)
    assert values(result_df) == [
        (-2, 1, -1, distance),
        (-2, 2, -1, distance),
        (-1, 1, -2, distance),
        (1, 1, 0, 0),
        (1, 2, 2, 0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert search_index(
        build_index(embeddings(spark, [])), embeddings(spark, [(1, [1.0])])
    ).isEmpty()
