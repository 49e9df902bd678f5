"""Test leaf assignment and bin lookup counts when traversing deep decision trees."""

from unittest.mock import Mock

import numpy as np
import pytest

from quayside.ml import trees
from quayside.ml.binning import Binning


def make_unbalanced_tree(rng, bin_counts, max_depth):
    nodes, depths = [], [0]
    for level in depths:
        slot = rng.integers(len(bin_counts))
        is_split = level < max_depth and (level < 3 or rng.random() < 0.8)
        nodes.append(
            (
                level,
                slot,
                rng.integers(bin_counts[slot]),
                is_split * len(depths),
                0,
                0,
                0,
            )
        )
        depths += [level + 1] * 2 * is_split
    return np.array(nodes, trees.NODE_DTYPE)


@pytest.mark.parametrize("depth", [5, 6, 8, 9, 10, 12])
@pytest.mark.parametrize(
    ("widths", "cheap_levels"),
    [([19, 5, 1, 32, 2], 10), ([32] * 8, 10), ([256], 10), ([32] * 8 + [1], 7)],
)
def test_only_deepest_levels_use_per_row_bin_lookups(
    widths, cheap_levels, depth, monkeypatch
):
    rng = np.random.default_rng(depth)
    binning = Binning(
        np.ones(len(widths), int), [np.arange(width - 1.0) for width in widths]
    )
    tree = make_unbalanced_tree(rng, widths, depth)
    bins = np.array([rng.integers(width, size=3001) for width in widths], np.uint8)
    rows = np.arange(3001)
    expected = np.zeros(3001, int)
    for _ in range(depth):
        nodes = tree[expected]
        expected = np.where(
            nodes["left"],
            nodes["left"] + (bins[nodes["slot"], rows] > nodes["cut"]),
            expected,
        )

    monkeypatch.setattr(trees, "entries", Mock(wraps=trees.entries))
    assert np.array_equal(trees.find_leaves(tree, binning, bins), expected)
    assert trees.entries.call_count == max(depth - cheap_levels, 0)
    assert np.array_equal(
        trees.find_leaves(tree, binning, bins, rows[::3]), expected[::3]
    )
