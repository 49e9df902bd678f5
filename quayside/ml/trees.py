"""Decision trees grown level by level from histograms that Spark aggregates over all rows.

A tree is a ``NODE_DTYPE`` array in level order, with each right child directly after the left one.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np

from quayside.ml.binning import Binning

Tree = np.ndarray
SplitEvaluator = Callable[[int, int, int], np.ndarray]

# Bins up to ``cut`` of feature ``slot`` go to the ``left`` child, which is 0 for a leaf. ``total``
# is the target sum over the node's ``rows``, and ``gain`` is the split's variance reduction.
NODE_DTYPE = np.dtype(
    [
        ("depth", np.uint8),
        ("slot", np.int32),
        ("cut", np.uint8),
        ("left", np.int32),
        ("rows", np.float64),
        ("total", np.float64),
        ("gain", np.float64),
    ]
)

# Number of top levels with so few nodes that a row bitmask per node is cheaper than per-row lookups.
_NARROW_LEVELS = 7
# If every split ID fits in a byte, a per-row lookup of that byte is cheapest at these levels.
_BYTE_LEVELS = range(5, 10)
# Maximum number of split results cached per block. Each takes one bit per row.
_SPLIT_CACHE_SIZE = 256


def empty_tree() -> Tree:
    """Create a tree with only a root node and no rows."""
    return np.zeros(1, NODE_DTYPE)


def node_means(tree: Tree) -> np.ndarray:
    """Return the mean target of each node, or 0 for a root with no rows."""
    return tree["total"] / np.maximum(tree["rows"], 1)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be valid; bounds checking would triple the cost."""
    return values.take(indices, mode="wrap")


def take_bytes_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Like ``take_unchecked`` for bytes. Byte indices are not upcast, which halves the cost."""
    if indices.dtype != np.uint8:
        return take_unchecked(values, indices)
    lookup_table = values.tobytes().ljust(256)
    return np.frombuffer(bytearray(indices.data).translate(lookup_table), values.dtype)


def entries(
    bins: np.ndarray, columns: np.ndarray, nodes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each given row's value in ``bins`` for the column that its node splits on."""
    flat_indices = take_unchecked(columns * bins.shape[1], nodes)
    flat_indices += rows
    return take_unchecked(bins, flat_indices)


def make_split_evaluator(bins: np.ndarray) -> SplitEvaluator:
    """Build a function mapping a column, code and threshold to a bitmask of rows that go right.

    Results are cached because trees evaluate the same few splits repeatedly.
    """

    @lru_cache(_SPLIT_CACHE_SIZE)
    def evaluate_split(column: int, code: int, threshold: int) -> np.ndarray:
        return np.packbits((bins[column] - code if code else bins[column]) > threshold)

    return evaluate_split


class LeafRouter:
    """Precomputed tree layout for routing the rows of many blocks to their leaves.

    Each row gets an exit index, which ``leaves`` maps to a leaf. Indexing a per-node table with
    ``leaves`` in advance therefore reduces the cost to one lookup per row.
    """

    def __init__(self, tree: Tree, binning: Binning) -> None:
        self._columns, self._codes, _ = binning.locate(tree["slot"])
        is_leaf = tree["left"] == 0
        depth = int(tree["depth"][-1])
        nodes = np.arange(len(tree))
        self._onward = np.where(is_leaf, nodes, tree["left"])
        leaf_sentinel = np.iinfo(binning.dtype).max
        self._cuts = np.where(is_leaf, leaf_sentinel, tree["cut"].astype(binning.dtype))

        byte_levels = (
            _BYTE_LEVELS
            if binning.fits_a_byte
            else range(_NARROW_LEVELS, _NARROW_LEVELS)
        )
        self._narrow = min(depth, byte_levels.start)
        self._wide = max(depth - byte_levels.stop, 0)
        self._widths, self._middle = binning.widths, []
        split_ids = np.where(
            is_leaf, 255, np.cumsum([0, *self._widths])[self._columns] + self._cuts
        )
        children = np.column_stack([self._onward, self._onward + ~is_leaf])
        self._ends = nodes[:1]
        for level in range(depth - self._wide):
            if level in byte_levels:
                self._middle.append(split_ids[self._ends].astype(np.uint8))
            self._ends = children[self._ends].ravel()
        splits = np.column_stack([tree["left"], self._columns, self._codes, self._cuts])
        self._top = splits[tree["depth"] < self._narrow].tolist()
        self.leaves = nodes if self._wide else self._ends

    def paths(self, bins: np.ndarray, sides: SplitEvaluator) -> np.ndarray:
        """Return each row's upper-level path bits, which are its exit index in a shallow tree."""
        paths = _path_bits(self._top, self._narrow, bins.shape[1], sides)
        for splits in self._middle:
            directions = _split_directions(
                take_bytes_unchecked(splits, paths), bins, self._widths
            )
            paths = paths.astype(np.min_scalar_type(2 * len(splits) - 1), copy=False)
            paths += paths
            paths += directions
        return paths

    def exits(
        self,
        bins: np.ndarray,
        rows: np.ndarray | None = None,
        sides: SplitEvaluator | None = None,
    ) -> np.ndarray:
        """Return the exit index of each row in a block's ``bins``, or of the given ``rows``."""
        paths = self.paths(bins, sides or make_split_evaluator(bins))
        paths = (paths if rows is None else take_unchecked(paths, rows)).astype(np.intp)
        if not self._wide:
            return paths

        nodes = take_unchecked(self._ends, paths)
        rows = np.arange(len(nodes)) if rows is None else rows
        for _ in range(self._wide):
            values = entries(bins, self._columns, nodes, rows)
            if self._codes.any():
                values -= take_unchecked(self._codes, nodes)
            goes_right = values > take_unchecked(self._cuts, nodes)
            nodes = take_unchecked(self._onward, nodes)
            nodes += goes_right
        return nodes


def find_leaves(
    tree: Tree,
    binning: Binning,
    bins: np.ndarray,
    rows: np.ndarray | None = None,
    sides: SplitEvaluator | None = None,
) -> np.ndarray:
    """Return the leaf index of each row in a block's ``bins``, or of the given ``rows``.

    Trees applied to the same block can share one evaluator from ``make_split_evaluator``.
    """
    router = LeafRouter(tree, binning)
    return take_unchecked(router.leaves, router.exits(bins, rows, sides))


def predict(
    tree: Tree, binning: Binning, bins: np.ndarray, sides: SplitEvaluator | None = None
) -> np.ndarray:
    """Return the leaf's mean target for each row in a block."""
    router = LeafRouter(tree, binning)
    return take_unchecked(
        node_means(tree)[router.leaves], router.exits(bins, sides=sides)
    )


def split(
    tree: Tree,
    leaves: np.ndarray,
    slots: np.ndarray,
    rows: np.ndarray,
    target_sums: np.ndarray,
) -> Tree:
    """Return a new tree with the best split applied to each given leaf, if its gain is positive.

    ``slots`` holds each leaf's candidate features. ``rows`` and ``target_sums`` are histograms by
    leaf, candidate and bin. Ties go to the first candidate and the lowest threshold. For a 0/1
    target, variance is half the Gini impurity, so the same criterion works for classification.
    """
    cumulative_sums = (
        np.stack([rows, target_sums]).cumsum(axis=-1).reshape(2, len(leaves), -1)
    )
    leaf_totals = cumulative_sums[..., -1:]
    (n_left, sum_left), (n_right, sum_right) = (
        cumulative_sums,
        leaf_totals - cumulative_sums,
    )
    mean_diff = sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(n_right, 1)
    gains = n_left * n_right * (mean_diff / np.maximum(leaf_totals[0], 1)) ** 2

    splittable = np.flatnonzero(gains.max(axis=1) > 0)
    best = gains.argmax(axis=1)[splittable]
    candidate, threshold = np.divmod(best, rows.shape[-1])
    tree, parents = tree.copy(), leaves[splittable]
    tree["rows"][leaves], tree["total"][leaves] = leaf_totals[..., 0]
    tree["slot"][parents], tree["cut"][parents] = (
        slots[splittable, candidate],
        threshold,
    )
    tree["gain"][parents] = gains[splittable, best]
    tree["left"][parents] = len(tree) + 2 * np.arange(len(parents))

    children = np.zeros((len(parents), 2), NODE_DTYPE)
    children["depth"] = tree["depth"][parents, None] + 1
    children["rows"] = np.column_stack(
        [n_left[splittable, best], n_right[splittable, best]]
    )
    children["total"] = np.column_stack(
        [sum_left[splittable, best], sum_right[splittable, best]]
    )
    return np.concatenate([tree, children.ravel()])


def prune(tree: Tree, max_depth: int) -> Tree:
    """Truncate a classification tree to ``max_depth`` and collapse subtrees predicting one class."""
    tree = tree[tree["depth"] <= max_depth]
    left = tree["left"]
    is_late = node_means(tree) > 0.5
    left[tree["depth"] == max_depth] = 0
    for level in reversed(range(max_depth)):
        parents = np.flatnonzero((tree["depth"] == level) & (left > 0))
        left_ids = left[parents]
        right_ids = left[parents] + 1
        left[
            parents[
                (left[left_ids] == 0)
                & (left[right_ids] == 0)
                & (is_late[left_ids] == is_late[right_ids])
            ]
        ] = 0

    left_children = left[left > 0]
    left[left > 0] = 1 + 2 * np.arange(len(left_children))
    return tree[np.sort(np.concatenate([[0], left_children, left_children + 1]))]


def _path_bits(
    nodes: list[list[int]], num_levels: int, rows: int, sides: SplitEvaluator
) -> np.ndarray:
    """Encode each row's path as one bit per level; a node is [left, column, code, threshold]."""
    paths = np.zeros(rows, np.uint8)
    node_masks = {0: np.packbits(np.ones(rows, bool))}
    for _ in range(num_levels):
        directions = np.zeros((rows + 7) // 8, np.uint8)
        child_masks = {}
        for node, mask in node_masks.items():
            left, column, code, threshold = nodes[node]
            if left:
                right_mask = mask & sides(column, code, threshold)
                mask ^= right_mask
                directions |= right_mask
                child_masks[left], child_masks[left + 1] = mask, right_mask
        paths += paths
        paths += np.unpackbits(directions, count=rows)
        node_masks = child_masks
    return paths


def _split_directions(
    splits: np.ndarray, bins: np.ndarray, widths: list[int]
) -> np.ndarray:
    """Return 1 for each row that goes right at its split, and 0 otherwise.

    A split ID is a threshold indexed across all columns' bins. Relative to any other column's
    offset, that byte falls beyond the column's last bin. Modifies ``splits`` in place.
    """
    goes_right = np.zeros(len(splits), bool)
    for column, width in zip(bins, widths):
        goes_right |= column > splits
        splits -= width % 256
    return goes_right.view(np.uint8)
