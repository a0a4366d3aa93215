"""Tests that packed bins use less memory and give the same tree traversals and histograms as unpacked bins."""

import numpy as np
import pytest

from tardiline.model.packed_bins import PackedBins
from tardiline.model.sign_trees import SignTree

BINS_IN_USE = [32, 2, 7, 1, 32, 3, 24, 2, 8, 5]
THRESHOLDS = [
    None if column % 3 else np.arange(31.0) for column in range(len(BINS_IN_USE))
]


def make_random_bins(n_rows):
    rng = np.random.default_rng(n_rows)
    return np.uint8(
        [rng.choice(rng.permutation(32)[:n_bins], n_rows) for n_bins in BINS_IN_USE]
    )


def reference_tree_traversal(tree, bins):
    node_ids = np.zeros(bins.shape[1], int)
    row_indices = np.arange(bins.shape[1])
    for _ in range(tree.depth):
        nodes = tree.nodes[node_ids]
        goes_left = nodes["goes_left"][row_indices, bins[nodes["column"], row_indices]]
        node_ids = np.where(nodes["left"] < 0, node_ids, nodes["left"] + ~goes_left)
    return node_ids


def test_columns_with_few_bins_share_a_byte():
    assert PackedBins.of(make_random_bins(5000)).codes.nbytes == 4 * 5000


@pytest.mark.parametrize("leaf_rows", [1, 3000])
def test_traversal_and_histograms_match_reference_for_blocks_with_different_bins(
    leaf_rows,
):
    blocks = [make_random_bins(n_rows) for n_rows in (1, 90, 70_000)]
    signs = [
        np.random.default_rng(1).random(bins.shape[1]) < bins.sum(axis=0) / 320
        for bins in blocks
    ]
    tree = SignTree.root(THRESHOLDS)
    parent_histograms = None
    while tree.depth < 10 and tree.lowest < len(tree.nodes):
        histograms = 0
        for bins, block_signs in zip(blocks, signs):
            packed = PackedBins.of(bins)
            node_ids = reference_tree_traversal(tree, bins)
            expected = np.zeros((len(tree.nodes), len(bins), 2, 32), int)
            np.add.at(
                expected,
                (
                    node_ids,
                    np.arange(len(bins))[:, None],
                    block_signs.astype(int),
                    bins,
                ),
                1,
            )
            np.testing.assert_array_equal(
                tree.reached(packed, np.arange(len(tree.nodes))), node_ids
            )
            np.testing.assert_array_equal(
                tree.tally(packed, block_signs), expected[tree.counted_nodes()]
            )
            histograms += expected[tree.counted_nodes()]
        tree, parent_histograms = tree.split(
            tree.whole_level(histograms, parent_histograms), THRESHOLDS, leaf_rows
        )
    assert tree.depth > 3


@pytest.mark.parametrize("turned_share", [0, 0.02, 1])
def test_root_histogram_updates_incrementally_from_flipped_signs(turned_share):
    packed = PackedBins.of(make_random_bins(5000))
    root = SignTree.root(THRESHOLDS)
    rng = np.random.default_rng(1)
    previous_signs = rng.random(5000) < 0.5
    signs = previous_signs ^ (rng.random(5000) < turned_share)
    actual = root.root_change(packed, previous_signs, None) + root.root_change(
        packed, signs, previous_signs
    )
    np.testing.assert_array_equal(actual, root.tally(packed, signs))
