"""Approximate nearest neighbour search with random-projection forests.

The upper tree levels are shared: a single `Router`, fitted on a sample, partitions the vectors into cells of roughly
one shard each. A cell skewed by many identical vectors is hash-partitioned into several shards. Each shard has its own
forest. Queries use best-first search, with a priority queue that always expands the closest branch: first to select
the cells to visit, then across all trees in each cell. Vectors in the visited leaves are ranked by exact distance,
and only the top k from each shard are shuffled.

The number of cells and leaves a query needs depends on the data: few for clustered vectors, many for uniformly
distributed ones. Routers and forests therefore tune these numbers at build time by measuring recall against brute force.
"""

import heapq
import io
import math
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardiline.functions.draws import random_sort_key
from tardiline.llm import arrays
from tardiline.operators.joins import get_shuffle_partitions
from tardiline.operators.scratch import materialize, create_scratch_dir

# Rows with a non-null `cell` store a shard's forest; rows with a null `cell` store a router.
_INDEX_SCHEMA = "dimensions int, cell bigint, part bigint, trees binary"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SAMPLE_KEY_RANGE = 2**52
_MIN_SAMPLES_PER_CELL = 8


@dataclass(frozen=True)
class ForestSettings:
    """Index parameters. Routers and forests are tuned on sample queries (`probes`) to the target `recall` at `k`.

    A recall of 1 selects exact search: tuning is skipped and each query is compared with every vector. Routers are
    fitted on a sample of about `sample_components` vector components in total, which also bounds their size.
    """

    k: int = 10
    recall: float = 0.98
    trees: int = 24
    leaf_size: int = 48
    shard_size: int = 16_384
    probes: int = 64
    sample_components: int = 1 << 22
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Balanced trees over one shard, with vectors sorted by id. The children of node n are 2n and 2n + 1."""

    ids: np.ndarray
    vectors: np.ndarray
    normals: np.ndarray
    thresholds: np.ndarray
    leaf_order: np.ndarray
    leaves_to_visit: int

    @classmethod
    def grow(
        cls, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings
    ) -> "Forest":
        """Build a forest, splitting each node at the median projection onto the line through two random members."""
        rng, (num_vectors, dimensions) = (
            np.random.default_rng(settings.seed),
            vectors.shape,
        )
        num_leaves = 1 << max(
            0, math.ceil(math.log2(num_vectors / max(2, settings.leaf_size)))
        )
        normals = np.zeros((settings.trees, num_leaves, dimensions), np.float32)
        thresholds = np.zeros((settings.trees, num_leaves))
        leaf_order = np.tile(
            np.arange(num_vectors, dtype=np.int32), (settings.trees, 1)
        )
        for tree, order in enumerate(leaf_order):
            for node in range(1, num_leaves):
                child_level_width = 1 << node.bit_length()
                start, middle, end = (
                    (2 * node - child_level_width + step)
                    * num_vectors
                    // child_level_width
                    for step in range(3)
                )
                members = np.sort(order[start:end])
                points = vectors[members]
                point_a, point_b = points[rng.integers(len(points), size=2)]
                normal = (
                    point_a - point_b
                    if (point_a != point_b).any()
                    else rng.standard_normal(dimensions)
                )
                normals[tree, node] = normal / math.hypot(*normal)
                projections = points @ normals[tree, node]
                sorted_indices = np.argsort(projections, kind="stable")
                order[start:end] = members[sorted_indices]
                thresholds[tree, node] = projections[
                    sorted_indices[middle - start - 1 : middle - start + 1]
                ].mean()
        forest = cls(ids, vectors, normals, thresholds, leaf_order, 0)
        return replace(
            forest,
            leaves_to_visit=forest._leaves_needed(
                rng.permutation(num_vectors), settings
            ),
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the approximate k nearest neighbours, excluding `query_id`."""
        is_candidate = np.full(
            len(self.ids), self.leaves_to_visit >= self.thresholds.size
        )
        if not is_candidate[0]:
            is_candidate[
                np.concatenate(
                    list(islice(self._leaves(query), int(self.leaves_to_visit)))
                )
            ] = True
        rows, distances = self._rank(
            np.flatnonzero(is_candidate & (self.ids != query_id)), query, k
        )
        return self.ids[rows], distances

    def _leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of each leaf across all trees, nearest leaf first."""
        num_leaves = self.thresholds.shape[1]
        num_vectors = len(self.ids)
        for tree, leaf in _nearest_leaves(self.normals, self.thresholds, query):
            yield self.leaf_order[
                tree,
                leaf
                * num_vectors
                // num_leaves : (leaf + 1)
                * num_vectors
                // num_leaves,
            ]

    def _rank(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        differences = self.vectors.take(rows, axis=0)
        differences -= query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        candidates = np.flatnonzero(
            distances <= (np.partition(distances, k)[k] if len(rows) > k else np.inf)
        )
        top_k = candidates[np.argsort(distances[candidates], kind="stable")[:k]]
        return rows[top_k], distances[top_k]

    def _leaves_needed(
        self, shuffled_rows: np.ndarray, settings: ForestSettings
    ) -> int:
        """Return the number of leaves the probe queries must visit to reach the target recall."""
        if settings.recall >= 1:
            return self.thresholds.size
        visit_counts = []
        for probe in shuffled_rows[: settings.probes]:
            query = self.vectors[probe]
            missing = set(
                self._rank(
                    np.flatnonzero(self.ids != self.ids[probe]), query, settings.k
                )[0].tolist()
            )
            for num_visited, rows in enumerate(self._leaves(query), 1):
                found = missing.intersection(rows.tolist())
                visit_counts += [num_visited] * len(found)
                missing -= found
                if not missing:
                    break
        return max(
            settings.trees, math.ceil(np.quantile(visit_counts or [0], settings.recall))
        )


@dataclass(frozen=True)
class Router:
    """A single tree that maps vectors to cells (its leaves), with cell sizes and the number of cells to search."""

    normals: np.ndarray
    thresholds: np.ndarray
    sizes: np.ndarray
    cells_to_visit: int

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell that each vector belongs to."""
        return np.array(
            [
                next(_nearest_leaves(self.normals, self.thresholds, vector))[1]
                for vector in vectors
            ],
            np.int64,
        )

    def filled_cells(self, query: np.ndarray) -> Iterator[int]:
        """Yield all non-empty cells, nearest first."""
        return (
            cell
            for _, cell in _nearest_leaves(self.normals, self.thresholds, query)
            if self.sizes[cell]
        )

    def visits(self, query: np.ndarray, k: int) -> list[int]:
        """Return the nearest `cells_to_visit` cells, adding more until they hold k vectors besides the query."""
        cells = []
        for cell in self.filled_cells(query):
            cells.append(cell)
            if len(cells) >= self.cells_to_visit and self.sizes[cells].sum() > k:
                break
        return cells


def build_index(
    embeddings: DataFrame,
    settings: ForestSettings = ForestSettings(),
    output_dir: str | None = None,
) -> DataFrame:
    """Index all valid rows and write the index as Parquet to a new `output_dir` (a scratch directory by default).

    A row is invalid if its `vec_id` is null, or its `embedding` is null, empty, all zeros or has a null or non-finite
    component. Vectors of different dimensions are indexed separately and never compared. Other columns are ignored,
    and empty input produces an empty index.
    """

    def build_shard_forest(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("vec_id", "ascending"), ("lot", "ascending")])
        forest = Forest.grow(
            shard["vec_id"].to_numpy(),
            _to_matrix(shard["vector"].combine_chunks()),
            settings,
        )
        return pa.table(
            {
                "dimensions": [key[0]],
                "cell": [key[1]],
                "part": [key[2]],
                "trees": [_serialize_trees(forest)],
            }
        )

    spark = embeddings.sparkSession
    vectors = _select_valid_vectors(embeddings, settings.seed)
    output_dir = output_dir or f"{create_scratch_dir(spark, 'forests')}/index"
    routers, probes = _fit_routers(vectors, settings)
    cell_vectors = materialize(_assign_cells(vectors, routers), "placed-vectors")
    router_rows = [
        (
            dim,
            None,
            None,
            _serialize_trees(
                _tune_router(routers[dim], probes[dim], cell_vectors, settings)
            ),
        )
        for dim in routers
    ]
    forests = (
        _assign_shards(cell_vectors, settings.shard_size)
        .groupBy("dimensions", "cell", "part")
        .applyInArrow(build_shard_forest, _INDEX_SCHEMA)
    )
    forests.union(spark.createDataFrame(router_rows, _INDEX_SCHEMA)).write.option(
        "maxRecordsPerFile", 1
    ).parquet(output_dir)
    return spark.read.schema(_INDEX_SCHEMA).parquet(output_dir)


def route_queries(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return one row for each distinct valid query and each `cell` it must search."""
    router_rows = index.filter(F.isnull("cell")).select("dimensions", "trees").collect()
    routers = {
        dim: Router(**np.load(io.BytesIO(serialized)))
        for dim, serialized in router_rows
    }

    @F.arrow_udf("array<bigint>")
    def select_cells(vectors: pa.Array) -> pa.Array:
        query_vectors = (vector.values.to_numpy() for vector in vectors)
        cells = [
            routers[len(query)].visits(query, k) if len(query) in routers else [0]
            for query in query_vectors
        ]
        return pa.array(cells, pa.list_(pa.int64()))

    return (
        _select_valid_vectors(queries, 0)
        .distinct()
        .withColumn("cell", F.explode(select_cells("vector")))
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, block_size: int = 1024
) -> DataFrame:
    """Return the approximate k nearest neighbours of each valid query as `query_id`, `rank`, `vec_id` and `score`.

    The score is the Euclidean distance, with ties broken by the smaller id. Rows with the query's own id are excluded.
    Duplicate index rows are separate candidates, while query rows with the same id share one ranking. The result is
    empty if there are no queries or no candidates.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for serialized, block in (
            pair for batch in batches for pair in zip(batch["trees"], batch["queries"])
        ):
            forest = Forest(**np.load(io.BytesIO(serialized.as_py())))
            query_ids, vectors = block.values.field("vec_id").to_numpy(), _to_matrix(
                block.values.field("vector")
            )
            ids, scores = zip(
                *(forest.search(*query, k) for query in zip(query_ids, vectors))
            )
            columns = [
                np.repeat(query_ids, list(map(len, ids))),
                np.concatenate(ids),
                np.concatenate(scores),
            ]
            yield pa.record_batch(columns, schema=_RESULT_SCHEMA)

    cell_keys = ["dimensions", "cell"]
    shards = index.dropna(subset="cell")
    sharded_queries = _assign_shards(
        materialize(route_queries(index, queries, k), "routed-queries"), block_size
    )
    query_blocks = sharded_queries.groupBy(*cell_keys, "part").agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    )
    shard_searches = query_blocks.drop("part").join(
        shards.select(*cell_keys, "part"), cell_keys
    )
    # These rows are small but compute-heavy, so set the partition count explicitly instead of basing it on data size.
    shard_searches = shard_searches.repartition(
        get_shuffle_partitions(index), *cell_keys, "part"
    ).join(shards.hint("merge"), [*cell_keys, "part"])
    candidates = shard_searches.mapInArrow(
        search_batches, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _nearest_leaves(
    normals: np.ndarray, thresholds: np.ndarray, query: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield all (tree, leaf) pairs, ordered by the sum of squared distances to the hyperplanes the query must cross."""
    num_trees, num_leaves = thresholds.shape
    queue = [(0.0, tree, 1) for tree in range(num_trees)]
    while queue:
        cost, tree, node = heapq.heappop(queue)
        while node < num_leaves:
            margin = float(normals[tree, node] @ query - thresholds[tree, node])
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        yield tree, node - num_leaves


def _fit_routers(
    vectors: DataFrame, settings: ForestSettings
) -> tuple[dict[int, Router], dict[int, np.ndarray]]:
    """Fit an untuned router and sample its probe queries for each dimensionality with more than one shard of vectors."""
    counts = (
        vectors.groupBy("dimensions")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > settings.shard_size)
    )
    counts = materialize(counts, "vector-counts")
    total_components = counts.agg(F.sum(F.col("n") * F.col("dimensions"))).first()[0]
    routers, probes = {}, {}
    if not total_components:
        return routers, probes
    is_sampled = (
        F.pmod("lot", F.lit(_SAMPLE_KEY_RANGE)) / _SAMPLE_KEY_RANGE
        < settings.sample_components / total_components
    )
    sample = vectors.filter(is_sampled).join(counts, "dimensions").toArrow()
    sample = sample.sort_by(
        [("dimensions", "ascending"), ("lot", "ascending")]
    ).combine_chunks()
    for batch in arrays.split_batches_by_key(sample.to_batches(), "dimensions"):
        points = _to_matrix(batch["vector"])
        samples_per_cell = len(batch) * settings.shard_size // batch["n"][0].as_py()
        router_settings = replace(
            settings,
            trees=1,
            leaf_size=max(_MIN_SAMPLES_PER_CELL, samples_per_cell),
            probes=0,
        )
        tree = Forest.grow(np.arange(len(points)), points, router_settings)
        routers[points.shape[1]] = Router(
            tree.normals, tree.thresholds, np.ones(tree.thresholds.size), 1
        )
        probes[points.shape[1]] = points[: 4 * settings.probes].copy()
    return routers, probes


def _assign_cells(vectors: DataFrame, routers: Mapping[int, Router]) -> DataFrame:
    """Add a `cell` column. Vectors with no router for their dimensionality are assigned to cell 0."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_key(batches, "dimensions"):
            router = routers.get(batch["dimensions"][0].as_py())
            cells = (
                router.homes(_to_matrix(batch["vector"]))
                if router
                else np.zeros(len(batch), np.int64)
            )
            yield batch.append_column("cell", pa.array(cells))

    return vectors.mapInArrow(
        assign_batches, vectors.withColumn("cell", F.lit(None).cast("bigint")).schema
    )


def _tune_router(
    router: Router,
    probes: np.ndarray,
    cell_vectors: DataFrame,
    settings: ForestSettings,
) -> Router:
    """Tune `cells_to_visit` to the target recall, finding the probes' exact neighbours in one pass over all vectors."""
    same_dim_vectors = cell_vectors.filter(F.col("dimensions") == probes.shape[1])
    k = settings.k

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_size(batches, "vector", 1 << 18):
            points = _to_matrix(batch["vector"])
            cells = batch["cell"].to_numpy()
            # Squared distances minus each probe's squared norm, which does not affect the ranking.
            distances = np.vecdot(points, points) - 2 * probes @ points.T
            nearest = np.argpartition(distances, min(k, len(points) - 1))[:, : k + 1]
            probe_indices = np.repeat(np.arange(len(probes)), nearest.shape[1])
            nearest = nearest.ravel()
            yield pa.record_batch(
                {
                    "probe": probe_indices,
                    "cell": cells[nearest],
                    "distance": distances[probe_indices, nearest],
                }
            )

    cell_sizes = np.zeros(len(router.sizes), np.int64)
    for cell, count in same_dim_vectors.groupBy("cell").count().collect():
        cell_sizes[cell] = count
    router = replace(router, sizes=cell_sizes, cells_to_visit=len(cell_sizes))
    if settings.recall >= 1:
        return router
    # Rank 1 is the probe itself, so it is excluded below.
    rank = F.row_number().over(Window.partitionBy("probe").orderBy("distance", "cell"))
    ranked = same_dim_vectors.mapInArrow(
        find_exact_neighbours, "probe bigint, cell bigint, distance double"
    ).withColumn("rank", rank)
    visit_counts = [
        1 + operator.indexOf(router.filled_cells(probes[row.probe]), row.cell)
        for row in ranked.filter(F.col("rank") <= k + 1).filter("rank > 1").collect()
    ]
    return replace(
        router,
        cells_to_visit=math.ceil(np.quantile(visit_counts or [1], settings.recall)),
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _serialize_trees(trees: Forest | Router) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **vars(trees))
    return buffer.getvalue()


def _select_valid_vectors(embeddings: DataFrame, seed: int) -> DataFrame:
    """Return `vec_id`, `vector`, `dimensions` and a seeded hash (`lot`) for each valid row."""
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return vectors.withColumns(
        {
            "dimensions": F.size("vector"),
            "lot": random_sort_key(seed, "vec_id", "vector"),
        }
    )


def _assign_shards(vectors: DataFrame, shard_size: int) -> DataFrame:
    """Add a `part` column that hash-partitions each (`dimensions`, `cell`) group into shards of about `shard_size`."""
    shard_counts = vectors.groupBy("dimensions", "cell").agg(
        F.ceil(F.count("*") / shard_size).alias("parts")
    )
    joined = vectors.join(
        materialize(shard_counts, "cell-sizes"), ["dimensions", "cell"]
    )
    return joined.withColumn("part", F.pmod("lot", "parts"))
