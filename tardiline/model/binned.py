"""Gradient boosting on cached blocks of binned rows, for tables where row processing outweighs job overhead.

A row takes at most one byte per column. Each tree level is one Spark job, shared by all leaf sizes, in which tasks
build histograms of the residual signs in their blocks. Only these histograms, whose size depends on the tree depth,
are sent to the driver.

Passing data to a task costs as much as aggregating it, so the rows are cached once and the per-iteration state is
cached separately. Both RDDs share a partitioner, so their union combines matching partitions without a shuffle.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import lru_cache, partial, reduce
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject, JavaPackage
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tardiline.model.boosting import FeatureSchema
from tardiline.model.encoding import NUM_LEVELS
from tardiline.model.examples import TrainingSet
from tardiline.model.packed_bins import PackedBins
from tardiline.model.sign_trees import SignTree, Thresholds
from tardiline.operators.scratch import rolling_cache

_BLOCK_ROWS = 250_000
_ROWS_PER_TASK = (250_000, 4_000_000)
# Above this many partitions, histograms are pre-aggregated on the executors with treeReduce.
_TALLIES_TO_DRIVER = 32
# Well below the object count of a worker's loaded modules, and well above what a single task allocates.
_OBJECTS_WORTH_FREEZING = 20_000
# Just below the largest allocation that the C allocator uses to adjust how much freed memory it retains.
_BYTES_WORTH_KEEPING = 31 * 2**20


@dataclass(frozen=True)
class BoostingHistory:
    """The trees added after the initial one for a leaf size, and the rate MAE after every tree, including the first."""

    leaf_rows: int
    trees: list[SignTree] = field(default_factory=list)
    training_errors: list[float] = field(default_factory=list)
    validation_errors: list[float] = field(default_factory=list)


class _BinnedChunk(NamedTuple):
    """Binned rows from either the training or the validation split, with label predictions for each leaf size."""

    is_validation: bool
    bins: np.ndarray
    labels: np.ndarray
    rates: np.ndarray
    estimates: dict[int, np.ndarray]


# This package's classes are pickled by value, code included, so cached and per-job data uses plain containers.
_Fields = dict[str, object]

# Merged chunks: (validation flag, `PackedBins` fields, labels, non-missing rates). Rows that have a rate are sorted
# first.
_Block = tuple[bool, _Fields, np.ndarray, np.ndarray]

# Per-iteration state of a block. Keyed by leaf size: predictions in `estimates`, bit-packed residual `signs`, and the
# root histogram in `sums`. `sums` also holds the error total and count, keyed by (leaf size, validation flag).
_State = dict[str, dict]


def get_bin_thresholds(
    first: GBTRegressionModel, training_df: DataFrame, schema: FeatureSchema
) -> Thresholds:
    """Return the bin thresholds used to fit the model on these rows. MLlib only exposes them in the JVM."""
    jvm = training_df.sparkSession._jvm
    ml = jvm.org.apache.spark.ml
    is_nominal = [place_value is not None for _, place_value in schema.columns()]
    strategy = jvm.org.apache.spark.mllib.tree.configuration.Strategy.defaultStrategy(
        "Regression"
    )
    strategy.setMaxBins(NUM_LEVELS)
    strategy.setCategoricalFeaturesInfo(
        {index: NUM_LEVELS for index, nominal in enumerate(is_nominal) if nominal}
    )
    dataset_utils = _scala_object(ml.util, "DatasetUtils")
    random_forest = _scala_object(ml.tree.impl, "RandomForest")
    instances = dataset_utils.extractInstances(
        first._java_obj, training_df._jdf, jvm.scala.Option.empty()
    )
    metadata = ml.tree.impl.DecisionTreeMetadata.buildMetadata(instances, strategy)
    splits = random_forest.findSplits(instances, metadata, first.getSeed())
    return [
        None if nominal else np.array([split.threshold() for split in col_splits])
        for nominal, col_splits in zip(is_nominal, splits)
    ]


def boost(
    training_set: TrainingSet,
    initial_trees: Mapping[int, DecisionTreeRegressionModel],
    thresholds: Thresholds,
    should_continue: Callable[[BoostingHistory], bool],
) -> dict[int, BoostingHistory]:
    """For each leaf size, add trees to the initial tree while `should_continue` returns true.

    Validation rows are used only for evaluation. No errors are recorded for a split that has no rates.
    """
    config = training_set.settings
    histories = {size: BoostingHistory(size) for size in initial_trees}
    link = (
        training_set.schema.label_centre,
        training_set.schema.label_spread,
        training_set.schema.label_scale,
    )
    spark = training_set.rows.sparkSession
    trees = dict.fromkeys(initial_trees, SignTree.root(thresholds))
    with rolling_cache(spark) as cache_rows, rolling_cache(spark) as cache_states:
        # Checkpoint before deriving other RDDs, because recomputing the shuffle may change the row order.
        (
            block_states := cache_rows(
                _build_blocks(training_set, initial_trees, thresholds)
            )
        ).count()
        blocks, states = cache_rows(
            _map_preserving_partitioning(block_states, lambda pair: pair[0])
        ), _map_preserving_partitioning(block_states, lambda pair: pair[1])
        training_bins = cache_rows(
            _map_preserving_partitioning(
                blocks, lambda block: () if block[0] else (block[1],)
            )
        )
        while True:
            states = cache_states(
                _map_blocks(
                    states.union(blocks),
                    _update_states,
                    _serialize_trees(trees),
                    config.step,
                    link,
                )
            )
            signs = _map_preserving_partitioning(
                states, lambda state: state | {"estimates": {}}
            ).persist(StorageLevel.MEMORY_AND_DISK_DESER)
            try:
                trees = _grow_next_trees(
                    training_set,
                    signs,
                    training_bins,
                    thresholds,
                    histories,
                    should_continue,
                )
            finally:
                signs.unpersist()
            if not trees:
                return histories
            for size, tree in trees.items():
                histories[size].trees.append(tree)


def _map_preserving_partitioning(items: RDD, function: Callable) -> RDD:
    return items.map(function, preservesPartitioning=True)


def _map_blocks(union_rdd: RDD, function: Callable, *arguments: object) -> RDD:
    """Call `function` on each partition of `states.union(blocks)`, passing `arguments` and the (state, block) pairs.

    The function and its dependencies are pickled once rather than for each of thousands of jobs.
    """
    pickled = _pickle_task(function)
    return union_rdd.mapPartitions(
        lambda items: pickle.loads(pickled)(*arguments, items),
        preservesPartitioning=True,
    )


@lru_cache
def _pickle_task(function: Callable) -> bytes:
    def task(*arguments: object) -> Iterator:
        _warm_up_allocator()
        return function(*arguments[:-1], _pair_states_with_blocks(iter(arguments[-1])))

    return cloudpickle.dumps(task)


def _pair_states_with_blocks(
    items: Iterator[_State | tuple],
) -> Iterable[tuple[_State, tuple]]:
    """Buffer the leading states, then lazily zip them with the blocks, which follow in the same order."""
    states = []
    for item in items:
        if isinstance(item, tuple):
            return zip(states, chain([item], items), strict=True)
        states.append(item)
    return zip(states, (), strict=True)


def _warm_up_allocator() -> None:
    # Workers run the garbage collector after every task, and scanning all loaded modules takes longer than a small task.
    if len(gc.get_objects()) > _OBJECTS_WORTH_FREEZING:
        gc.freeze()
    # After freeing an array this large, the allocator reuses memory across blocks instead of requesting new pages.
    np.empty(_BYTES_WORTH_KEEPING, np.uint8)


def _serialize_trees(trees: Mapping[int, SignTree]) -> dict[int, _Fields]:
    return {size: vars(tree) for size, tree in trees.items()}


def _scala_object(package: JavaPackage, name: str) -> JavaObject:
    return getattr(getattr(package, f"{name}$"), "MODULE$")


def _grow_next_trees(
    training_set: TrainingSet,
    signs: RDD,
    training_bins: RDD,
    thresholds: Thresholds,
    histories: Mapping[int, BoostingHistory],
    should_continue: Callable[[BoostingHistory], bool],
) -> dict[int, SignTree]:
    """Record the current errors, then grow one more tree for each leaf size that should continue training."""
    sums = _reduce_sums(signs.map(lambda state: state["sums"]))
    trees, parents = {}, {}
    for size in (size for size in histories if size in sums):
        for is_validation, errors in (
            (False, histories[size].training_errors),
            (True, histories[size].validation_errors),
        ):
            if (size, is_validation) in sums:
                errors.append(float(np.divide(*sums[size, is_validation])))
        if should_continue(histories[size]):
            trees[size] = SignTree.root(thresholds)

    active_trees, signs_and_bins = dict(trees), signs.union(training_bins)
    for depth in range(training_set.settings.max_depth or 1):
        if depth and active_trees:
            sums = _aggregate_histograms(signs_and_bins, active_trees)
        for size, tree in active_trees.items():
            min_leaf_rows = (
                size * training_set.copies
                if training_set.settings.max_depth
                else math.inf
            )
            level_histograms = tree.whole_level(
                sums[size].astype(np.int64), parents.get(size)
            )
            trees[size], parents[size] = tree.split(
                level_histograms, thresholds, min_leaf_rows
            )
        active_trees = {
            size: trees[size] for size in active_trees if len(parents[size])
        }
    return trees


def _aggregate_histograms(signs_and_bins: RDD, trees: Mapping[int, SignTree]) -> dict:
    """Return the histogram of each leaf size's tree, summed over all blocks."""
    return _reduce_sums(
        _map_blocks(signs_and_bins, _compute_block_histograms, _serialize_trees(trees))
    )


def _reduce_sums(sums: RDD) -> dict:
    return (
        sums.treeReduce(_add)
        if sums.getNumPartitions() > _TALLIES_TO_DRIVER
        else sums.reduce(_add)
    )


def _compute_block_histograms(
    trees: Mapping[int, _Fields], blocks: Iterable[tuple[_State, tuple]]
) -> Iterator[dict]:
    """Yield one partition's histograms. Each state is paired with its block's bins, or `()` for a validation block."""
    sums = {}
    for state, training_bins in blocks:
        for bins in (PackedBins(**fields) for fields in training_bins):
            for size, fields in trees.items():
                histogram = SignTree(**fields).tally(
                    bins, _unpack_signs(state["signs"][size], bins)
                )
                sums[size] = (
                    np.add(sums[size], histogram, out=sums[size])
                    if size in sums
                    else histogram
                )
    yield {
        size: histogram.astype(np.min_scalar_type(histogram.max()), order="C")
        for size, histogram in sums.items()
    }


def _add(sums: dict, more: dict) -> dict:
    common_keys = sums.keys() & more.keys()
    return (
        sums
        | more
        | {
            key: np.add(sums[key], more[key], dtype=np.result_type(sums[key], "i8"))
            for key in common_keys
        }
    )


def _unpack_signs(signs: np.ndarray, bins: PackedBins) -> np.ndarray:
    return np.unpackbits(signs, count=len(bins.codes)).view(bool)


def _update_states(
    trees: Mapping[int, _Fields],
    step: float,
    link: tuple[float, float, float],
    blocks: Iterable[tuple[_State, _Block]],
) -> Iterator[_State]:
    """Apply the trees and yield each block's new state. A tree of depth 0 leaves the predictions unchanged."""
    for prev_state, (is_validation, bin_fields, labels, rates) in blocks:
        bins = PackedBins(**bin_fields)
        estimates = {}
        signs = {}
        sums = {}
        for size, fields in trees.items():
            tree = SignTree(**fields)
            predictions = prev_state["estimates"][size]
            estimates[size] = predictions = (
                predictions + tree.reached(bins, step * tree.values())
                if tree.depth
                else predictions
            )
            if len(rates):
                sums[size, is_validation] = np.array(
                    [_total_error(link, predictions[: len(rates)], rates), len(rates)]
                )
            if not is_validation:
                prev_signs = (
                    _unpack_signs(prev_state["signs"][size], bins)
                    if prev_state["signs"]
                    else None
                )
                sums[size] = prev_state["sums"].get(size, 0) + tree.root_change(
                    bins, new_signs := labels >= predictions, prev_signs
                )
                signs[size] = np.packbits(new_signs)
        yield {"estimates": estimates, "signs": signs, "sums": sums}


def _total_error(
    link: tuple[float, float, float], estimates: np.ndarray, rates: np.ndarray
) -> float:
    """Return the total absolute rate error. Computing the link's sinh from a single exp is three times as fast."""
    centre, spread, scale = link
    exp_scaled = np.exp(scale * estimates)
    return np.abs(centre + spread / 2 * (exp_scaled - 1 / exp_scaled) - rates).sum()


def _build_blocks(
    training_set: TrainingSet,
    initial_trees: Mapping[int, DecisionTreeRegressionModel],
    thresholds: Thresholds,
) -> RDD:
    """Build (block, state) pairs from the initial trees' predictions, partitioned evenly into full waves of tasks."""
    df = training_set.rows
    prediction_cols = {size: f"_estimate_{size}" for size in initial_trees}
    for size, tree in initial_trees.items():
        df = (
            tree.setFeaturesCol("_features")
            .setPredictionCol(prediction_cols[size])
            .transform(df)
        )
    df = df.withColumn("_features", F.unwrap_udt("_features")["values"]).drop("_row")
    num_cores = math.ceil(
        training_set.core_share * df.sparkSession.sparkContext.defaultParallelism
    )
    min_rows, max_rows = _ROWS_PER_TASK
    num_partitions = min(
        math.ceil(training_set.n_rows / min_rows),
        num_cores * math.ceil(training_set.n_rows / max_rows / num_cores),
    )
    chunks_df = df.mapInArrow(
        partial(_bin_features, thresholds, prediction_cols),
        "is_validation boolean, piece binary",
    )
    partitioned_rdd = chunks_df.rdd.mapPartitionsWithIndex(
        _enumerate_chunks
    ).partitionBy(num_partitions, int)
    return _map_preserving_partitioning(
        partitioned_rdd, lambda item: _BinnedChunk(*pickle.loads(item[1]))
    ).mapPartitions(_merge_chunks_into_blocks, True)


def _enumerate_chunks(first: int, pieces: Iterable[Row]) -> Iterator[tuple[int, bytes]]:
    """Assign round-robin partition keys per split, since training rows cost far more than validation rows."""
    counters = {False: count(first), True: count(first)}
    return ((next(counters[is_validation]), chunk) for is_validation, chunk in pieces)


def _bin_features(
    thresholds: Thresholds, names: Mapping[int, str], batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        columns = batch["_features"].flatten().to_numpy().reshape(-1, len(thresholds)).T
        bins = np.uint8(
            [
                column if edges is None else edges.searchsorted(column)
                for edges, column in zip(thresholds, columns)
            ]
        )
        values = {
            name: batch[name].to_numpy(False)
            for name in batch.schema.names
            if name != "_features"
        }
        for is_validation in (False, True):
            if (
                indices := np.flatnonzero(values["_is_validation"] == is_validation)
            ).size:
                estimates = {
                    size: values[name][indices] for size, name in names.items()
                }
                chunk = _BinnedChunk(
                    is_validation,
                    bins.take(indices, axis=1),
                    values["_label"][indices],
                    values["_rate"][indices],
                    estimates,
                )
                yield pa.record_batch(
                    {
                        "is_validation": [is_validation],
                        "piece": [pickle.dumps(tuple(chunk))],
                    }
                )


def _merge_chunks_into_blocks(
    pieces: Iterable[_BinnedChunk],
) -> Iterator[tuple[_Block, _State]]:
    def merge_chunks(chunks: list[_BinnedChunk]) -> tuple[_Block, _State]:
        validation_flags, bins, labels, rates, estimates = zip(*chunks)
        is_rate_missing = np.isnan(rates := np.hstack(rates))
        order = is_rate_missing.argsort(kind="stable")
        estimates_by_size = {
            size: np.hstack([chunk_estimates[size] for chunk_estimates in estimates])[
                order
            ]
            for size in estimates[0]
        }
        packed_bins = PackedBins.of(np.hstack(bins).take(order, axis=1))
        block = (
            validation_flags[0],
            vars(packed_bins),
            np.hstack(labels)[order],
            rates[~is_rate_missing],
        )
        return block, {"estimates": estimates_by_size, "signs": {}, "sums": {}}

    buffers = {}
    for chunk in pieces:
        buffers.setdefault(chunk.is_validation, []).append(chunk)
        if (
            sum(len(buffered.labels) for buffered in buffers[chunk.is_validation])
            >= _BLOCK_ROWS
        ):
            yield merge_chunks(buffers.pop(chunk.is_validation))
    yield from map(merge_chunks, buffers.values())
