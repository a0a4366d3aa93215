"""Tests that the split search considers only non-empty bins."""

import numpy as np

from tardiline.model import sign_trees
from tardiline.model.sign_trees import SignTree

THRESHOLDS = [np.arange(31.0), None]


def test_only_non_empty_bins_are_split_candidates(monkeypatch):
    original_gains = sign_trees._gains
    candidate_counts = []

    def gains_spy(left_counts, *args):
        candidate_counts.append(left_counts[0].size)
        return original_gains(left_counts, *args)

    monkeypatch.setattr(sign_trees, "_gains", gains_spy)
    histograms = np.zeros((1, 2, 2, 32), int)
    histograms[0, 0][:, [3, 20]] = [[5, 5], [5, 5]]
    histograms[0, 1][:, [2, 9, 30]] = [[5, 0, 5], [0, 10, 0]]
    tree, parent_histograms = SignTree.root(THRESHOLDS).split(
        histograms, THRESHOLDS, leaf_rows=1
    )
    assert candidate_counts == [5]
    assert (tree.nodes["column"][0], tree.nodes["gain"][0]) == (1, 1.0)
    assert np.flatnonzero(tree.nodes["goes_left"][0]).tolist() == [2, 30]
    assert tree.values().tolist() == [0, -1, 1]
    np.testing.assert_array_equal(parent_histograms, histograms)
