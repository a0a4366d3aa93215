"""Regression trees on the signs of errors, which are all that boosting under absolute loss learns from.

Two counts per node, column and bin decide every split: the rows that lie below their estimate, and the others. Counts
add up exactly in any order. Gains, ties and leaf values are those of MLlib's trees, as which these are served.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tardiline.model.encoding import NUM_LEVELS
from tardiline.model.packed_bins import PackedBins
from tardiline.operators.scratch import create_scratch_dir, scratch_scope

# For each column the upper ends of all its bins but the last, or None if its values are nominal levels.
Thresholds = Sequence[np.ndarray | None]

LEAST_SPLIT_GAIN = 1e-30

_NODE = [("signs", "i8", 2), ("gain", "f8"), ("column", "i8"), ("left", "i8")]


@dataclass(frozen=True)
class SignTree:
    """Nodes level by level, the lowest level from `lowest` on. A right child follows its `left` one; leaves have -1.

    A tally is an array of row counts by node, column, sign and bin.
    """

    nodes: np.ndarray
    depth: int = 0
    lowest: int = 0

    @classmethod
    def root(cls, thresholds: Thresholds) -> Self:
        n_bins = max(
            NUM_LEVELS if ends is None else len(ends) + 1 for ends in thresholds
        )
        return cls(_leaves(np.zeros((1, 2)), n_bins))

    @property
    def n_bins(self) -> int:
        return self.nodes["goes_left"].shape[1]

    def values(self) -> np.ndarray:
        """Each node's mean sign."""
        return _mean_sign(*self.nodes["signs"].T)

    def reached(self, bins: PackedBins, values: np.ndarray) -> np.ndarray:
        """Given a value for every node, that of the node at which each row ends."""
        if not self.depth:
            return np.full(len(bins.codes), values[0])
        left = self.nodes["left"][: self.lowest, None]
        goes_left = self.nodes["goes_left"][: self.lowest]
        onward = np.where(left < 0, np.arange(self.lowest)[:, None], left + ~goes_left)
        return bins.walk(self.nodes["column"].clip(0), onward, self.depth, values)

    def counted_nodes(self) -> np.ndarray:
        """The root, or the smaller of each two siblings on the lowest level. The other has the rest of their parent."""
        if not self.depth:
            return np.zeros(1, int)
        sizes = self.nodes["signs"][self.lowest :].sum(axis=1)
        return np.arange(self.lowest, len(self.nodes), 2) + (sizes[1::2] < sizes[::2])

    def tally(self, bins: PackedBins, signs: np.ndarray) -> np.ndarray:
        """The tally of these rows at the `counted_nodes`."""
        counted = self.counted_nodes()
        first_groups = np.full(
            len(self.nodes), -2, np.min_scalar_type(-2 * len(counted))
        )
        first_groups[counted] = 2 * np.arange(len(counted))
        return self._tally_groups(
            bins, self.reached(bins, first_groups) + signs, len(counted)
        )

    def root_change(
        self, bins: PackedBins, signs: np.ndarray, before: np.ndarray | None
    ) -> np.ndarray:
        """What these rows add to the root's tally of their signs `before`, if any. Only turned signs are counted."""
        if before is None:
            return self._tally_groups(bins, signs.view(np.int8), 1)
        turned = self._tally_groups(
            bins, signs - 2 * (signs == before).view(np.int8), 1
        )
        return turned - turned[:, :, ::-1]

    def whole_level(
        self, counted: np.ndarray, of_parents: np.ndarray | None
    ) -> np.ndarray:
        """The tally of the lowest level, from those of the `counted_nodes` and of their parents."""
        if not self.depth:
            return counted
        level = np.repeat(of_parents - counted, 2, axis=0)
        places = self.counted_nodes() - self.lowest
        level[places] = counted
        return level

    def split(
        self, level: np.ndarray, thresholds: Thresholds, leaf_rows: int
    ) -> tuple[Self, np.ndarray]:
        """Given the lowest level's tally: the tree with one more level, and the tally of that level's parents."""
        whole = level[:, 0].sum(axis=2)
        # Deep nodes have rows in few bins. Only those are listed, each as the cut that follows it.
        below, others = (level[:, :, sign].ravel() for sign in (0, 1))
        cuts = np.flatnonzero((below | others) != 0)
        cuts = cuts.take(self._cutting_order(cuts, below, others, thresholds))
        owners = cuts // (len(thresholds) * self.n_bins)
        # Each of a node's columns holds all of its rows, so what the columns before a cut add up to is known.
        by_column = whole.T.repeat(len(thresholds), axis=1)
        left = np.cumsum([below.take(cuts), others.take(cuts)], axis=1)
        left -= (by_column.cumsum(axis=1) - by_column).take(cuts // self.n_bins, axis=1)
        gains = _gains(left, whole.T, owners, leaf_rows)
        starts = owners.searchsorted(np.arange(len(level)))
        of_best_gain = np.flatnonzero(
            gains == np.maximum.reduceat(gains, starts).take(owners)
        )
        best = of_best_gain[of_best_gain.searchsorted(starts)]
        best = best[gains[best] >= LEAST_SPLIT_GAIN]
        parents, columns, last_bins = np.unravel_index(cuts[best], level[:, :, 0].shape)

        to_left, to_both = left[:, best].T, whole[parents]
        children = _leaves(
            np.stack([to_left, to_both - to_left], axis=1).reshape(-1, 2), self.n_bins
        )
        nodes = np.concatenate([self.nodes, children])
        at = self.lowest + parents
        nodes["signs"][self.lowest : len(self.nodes)] = whole
        nodes["gain"][at], nodes["column"][at] = gains[best], columns
        nodes["left"][at] = np.arange(len(self.nodes), len(nodes), 2)
        nodes["goes_left"][at] = _get_left_bins(
            last_bins, level[parents, columns], _get_nominal_mask(thresholds)[columns]
        )
        return type(self)(nodes, self.depth + 1, len(self.nodes)), level[parents]

    def _cutting_order(
        self,
        cuts: np.ndarray,
        below: np.ndarray,
        others: np.ndarray,
        thresholds: Thresholds,
    ) -> np.ndarray:
        """A numeric column's bins stay as they are. Nominal levels are cut in order of their mean sign."""
        order = np.arange(len(cuts))
        node_and_column = cuts // self.n_bins
        levels = np.flatnonzero(
            np.resize(_get_nominal_mask(thresholds), len(below) // self.n_bins).take(
                node_and_column
            )
        )
        means = _mean_sign(below.take(cuts[levels]), others.take(cuts[levels]))
        # Complex numbers sort by their real part first.
        order[levels] = levels.take(
            np.argsort(node_and_column.take(levels) + 1j * means, kind="stable")
        )
        return order

    def _tally_groups(
        self, bins: PackedBins, groups: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        return (
            bins.count(groups, 2 * n_nodes, self.n_bins)
            .reshape(n_nodes, 2, -1, self.n_bins)
            .swapaxes(1, 2)
        )


def to_mllib_trees(
    spark: SparkSession, trees: Sequence[SignTree], thresholds: Thresholds
) -> list[DecisionTreeRegressionModel]:
    """The same trees on unbinned values, handed to MLlib in the layout in which it saves a boosted model."""
    if not trees:
        return []

    def metadata(kind: type, **more: int) -> str:
        names = {
            "class": f"org.apache.spark.ml.regression.{kind.__name__}",
            "uid": kind.__name__,
        }
        settings = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(
            names | settings | {"timestamp": 0, "sparkVersion": spark.version} | more
        )

    tables = [
        _build_node_table(number, tree, thresholds) for number, tree in enumerate(trees)
    ]
    of_model = F.lit(
        metadata(GBTRegressionModel, numFeatures=len(thresholds), numTrees=len(trees))
    )
    of_trees = (
        F.col("id").cast("int"),
        F.lit(metadata(DecisionTreeRegressionModel)),
        F.lit(1.0),
    )
    with scratch_scope(spark):
        folder = create_scratch_dir(spark, "trees")
        spark.range(1, numPartitions=1).select(of_model).write.text(
            f"{folder}/metadata"
        )
        described = (
            spark.range(len(trees), numPartitions=1)
            .select(*of_trees)
            .toDF("treeID", "metadata", "weights")
        )
        described.write.parquet(f"{folder}/treesMetadata")
        spark.createDataFrame(pa.concat_tables(tables)).write.parquet(f"{folder}/data")
        return GBTRegressionModel.load(folder).trees


def _build_node_table(number: int, tree: SignTree, thresholds: Thresholds) -> pa.Table:
    def test_of(column: int, goes_left: np.ndarray) -> tuple[list[float], int]:
        if column < 0:
            return [], -1
        if thresholds[column] is None:
            return np.flatnonzero(goes_left).tolist(), NUM_LEVELS
        return [thresholds[column][goes_left.sum() - 1]], -1

    def struct(**fields: object) -> pa.StructArray:
        return pa.record_batch(fields).to_struct_array()

    nodes = tree.nodes
    doubles = pa.list_(pa.float64())
    (below, others), left = nodes["signs"].T, np.int32(nodes["left"])
    sizes, variances = _count_and_variance(below, others)
    tests, n_levels = zip(*map(test_of, nodes["column"], nodes["goes_left"]))
    described = struct(
        id=np.arange(len(nodes), dtype=np.int32),
        prediction=tree.values(),
        impurity=variances,
        impurityStats=pa.array(
            np.column_stack([sizes, others - below, sizes]).tolist(), doubles
        ),
        rawCount=sizes,
        gain=nodes["gain"].copy(),
        leftChild=left,
        rightChild=left + (left >= 0),
        split=struct(
            featureIndex=np.int32(nodes["column"]),
            leftCategoriesOrThreshold=pa.array(tests, doubles),
            numCategories=np.int32(n_levels),
        ),
    )
    return pa.table(
        {"treeID": np.full(len(nodes), number, np.int32), "nodeData": described}
    )


def _leaves(signs: np.ndarray, n_bins: int) -> np.ndarray:
    nodes = np.zeros(len(signs), [*_NODE, ("goes_left", "?", (n_bins,))])
    nodes["signs"], nodes["gain"], nodes["column"], nodes["left"] = signs, -1, -1, -1
    return nodes


def _get_nominal_mask(thresholds: Thresholds) -> np.ndarray:
    return np.array([ends is None for ends in thresholds])


def _mean_sign(below: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (others - below) / (others + below)


def _get_left_bins(
    last: np.ndarray, tallies: np.ndarray, is_nominal: np.ndarray
) -> np.ndarray:
    """For each node's column, the bins that are cut no later than the `last`. Levels without rows come after all."""
    bins = np.arange(tallies.shape[2])
    with np.errstate(invalid="ignore"):
        keys = np.where(
            is_nominal[:, None], _mean_sign(tallies[:, 0], tallies[:, 1]), bins
        )
    of_last = np.take_along_axis(keys, last[:, None], axis=1)
    return (keys < of_last) | (keys == of_last) & (bins <= last[:, None])


def _gains(
    left: np.ndarray, whole: np.ndarray, owners: np.ndarray, leaf_rows: int
) -> np.ndarray:
    """By cut, the fall in the variance of the node that owns it; -1 if a side has too few rows."""
    n, variance = (of_nodes.take(owners) for of_nodes in _count_and_variance(*whole))
    n_left, of_left = _count_and_variance(*left)
    with np.errstate(invalid="ignore"):
        n_right, of_right = _count_and_variance(*(whole.take(owners, axis=1) - left))
    gains = variance - n_left / n * of_left - n_right / n * of_right
    return np.where(np.minimum(n_left, n_right) >= leaf_rows, gains, -1.0)


def _count_and_variance(
    below: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    size = others + below
    return size, (size - np.square(others - below, dtype=float) / size) / size
