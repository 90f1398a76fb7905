"""Histogram-based regression tree over category indexes and numeric bin indexes.

A histogram has one bin per index of every feature. Each bin is a complex number, so a single addition updates both of
its sums: the real part is the sample weight, and the imaginary part is the weighted target.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LEAF = -1

# Gain per node, then for nodes with positive gain: split feature, left-child sums and concatenated goes-right masks.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class FeatureLayout(NamedTuple):
    """Number of bins per feature. The first ``n_text`` features are unordered categoricals."""

    widths: np.ndarray
    n_text: int


class Tree(NamedTuple):
    """Tree nodes in breadth-first order: the children of the k-th split are nodes 2k + 1 and 2k + 2.

    ``goes_right`` is a packed bitmask in split order, with one bit per bin of each split's ``feature``.
    """

    depth: int
    feature: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    goes_right: bytes


def build_leaf_finder(tree: Tree, widths: np.ndarray) -> Callable[..., np.ndarray]:
    """Build a function that maps a features-by-rows bin matrix to each row's leaf, optionally only for ``rows``."""
    is_split = tree.feature != LEAF
    feature = np.where(is_split, tree.feature, widths.argmin())
    sizes = widths[feature]
    node_offsets = sizes.cumsum() - sizes
    # Transition table from (node, bin) to the next node; a leaf maps to itself.
    next_node = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(sizes)))
    next_node = next_node.astype(np.min_scalar_type(len(sizes))).repeat(sizes)
    next_node[is_split.repeat(sizes)] += np.unpackbits(
        np.frombuffer(tree.goes_right, np.uint8)
    )[: sizes[is_split].sum()]

    def find_leaves(bins: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        root_bins = bins[feature[0]] if rows is None else bins[feature[0]].take(rows)
        rows = np.arange(bins.shape[1]) if rows is None else rows
        flat_bins = bins.ravel()
        feature_offsets = feature * bins.shape[1]
        node = next_node.take(root_bins).astype(np.intp)
        # All indexes are in range; mode="wrap" is only used to skip the bounds check.
        for _ in range(tree.depth - 1):
            flat_idx = feature_offsets.take(node, mode="wrap")
            transition_idx = node_offsets.take(node, mode="wrap")
            flat_idx += rows
            transition_idx += flat_bins.take(flat_idx, mode="wrap")
            node[:] = next_node.take(transition_idx, mode="wrap")
        return node

    return find_leaves


def get_path_feature_mask(tree: Tree, n_features: int) -> np.ndarray:
    """Return a features-by-nodes mask of the features used by splits on the path to each node."""
    mask = np.zeros((n_features, len(tree.feature)), bool)
    splits = np.flatnonzero(tree.feature != LEAF)
    nodes = np.arange(1, len(tree.feature))
    ancestors = splits.repeat(2)
    while len(nodes):
        mask[tree.feature[ancestors], nodes] = True
        nodes = nodes[ancestors > 0]
        ancestors = splits[(ancestors[ancestors > 0] - 1) // 2]
    return mask


def get_path_conditions(
    tree: Tree, nodes: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return a mask of the feature bins that satisfy all ancestor splits, for each of the last-level ``nodes``."""
    splits = np.flatnonzero(tree.feature != LEAF)
    is_tested = tree.feature[splits, None] == np.arange(len(widths)).repeat(widths)
    directions = np.full(is_tested.shape, -1, np.int8)
    directions[is_tested] = np.unpackbits(np.frombuffer(tree.goes_right, np.uint8))[
        : np.count_nonzero(is_tested)
    ]
    allowed = np.ones((len(nodes), widths.sum()), bool)
    for _ in range(tree.depth):
        split_idx = (nodes - 1) // 2
        sibling_direction = (nodes % 2).astype(np.int8)
        allowed &= directions[split_idx] != sibling_direction[:, None]
        nodes = splits[split_idx]
    return allowed


def _find_best_feature_splits(
    hist: np.ndarray, is_categorical: bool, min_weight: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split on one feature: squared error reduction, left-child sums and goes-right mask."""
    nodes = np.arange(len(hist))
    rank = np.arange(hist.shape[1])
    with np.errstate(divide="ignore", invalid="ignore"):
        if is_categorical:
            # The best category subset is contiguous in mean-target order. Absent categories sort last and go right.
            order = (hist.imag / hist.real).argsort(axis=1, kind="stable")
            hist, rank = hist[nodes[:, None], order], np.empty_like(order)
            rank[nodes[:, None], order] = np.arange(hist.shape[1])
        left = hist.cumsum(axis=1)
        right = left[:, -1:] - left
        gains = (
            left.real
            * right.real
            * (left.imag / left.real - right.imag / right.real) ** 2
        )
    gains[np.minimum(left.real, right.real) < max(min_weight, 1)] = 0
    threshold = gains.argmax(axis=1)
    return (
        gains[nodes, threshold] / left[:, -1].real,
        left[nodes, threshold],
        rank > threshold[:, None],
    )


def best_splits(
    level: np.ndarray,
    offered: np.ndarray | None = None,
    *,
    layout: FeatureLayout,
    min_weight: float,
) -> Splits:
    """Find the best split for each node histogram in ``level``. Ties go to the first feature.

    ``offered`` is a mask of the candidate features for each node; by default, all features are candidates.
    """
    feature_hists = np.split(level, layout.widths.cumsum()[:-1], axis=1)
    candidates = (
        _find_best_feature_splits(hist, i < layout.n_text, min_weight)
        for i, hist in enumerate(feature_hists)
    )
    gains, left_sums, goes_right = zip(*candidates)
    gains = gains if offered is None else np.where(offered.T, gains, 0)
    gain = np.max(gains, axis=0)
    splits = np.flatnonzero(gain > 0)
    feature = np.argmax(gains, axis=0)[splits]
    split_masks = np.concatenate(
        [np.empty(0, bool), *(goes_right[i][node] for i, node in zip(feature, splits))]
    )
    return gain, feature, np.array(left_sums)[feature, splits], split_masks


def grow_tree(
    compute_histograms: Callable[[Tree, np.ndarray], np.ndarray],
    find_splits: Callable[[np.ndarray], Splits],
    layout: FeatureLayout,
    max_depth: int,
    min_weight: float,
) -> Tree:
    """Grow a tree level by level, calling ``compute_histograms`` on its leaves and ``find_splits`` on the histograms.

    Uses histogram subtraction: only the lower-weight child is computed, and its sibling is derived from the parent.
    """
    tree = Tree(0, np.array([LEAF]), np.zeros(1), np.zeros(1), b"")
    level = compute_histograms(tree, np.array([0]))
    sums = level[:, : layout.widths[0]].sum(axis=1)
    split_masks = []
    tree.value[:] = sums.imag / sums.real
    while tree.depth < max_depth:
        gain, feature, left_sums, goes_right = find_splits(level)
        if not len(splits := np.flatnonzero(gain > 0)):
            break
        n_nodes = len(tree.feature)
        tree.feature[splits - len(level)], tree.gain[splits - len(level)] = (
            feature,
            gain[splits],
        )
        split_masks.append(goes_right)
        sums = np.column_stack([left_sums, sums[splits] - left_sums]).ravel()
        tree = Tree(
            tree.depth + 1,
            np.append(tree.feature, np.full(len(sums), LEAF)),
            np.append(tree.value, sums.imag / sums.real),
            np.append(tree.gain, np.zeros(len(sums))),
            np.packbits(np.concatenate(split_masks)).tobytes(),
        )
        if tree.depth == max_depth or sums.real.max() < 2 * min_weight:
            break
        smaller_children = np.arange(0, len(sums), 2) + sums.real.reshape(-1, 2).argmin(
            axis=1
        )
        parent_hists = level[splits]
        child_hists = compute_histograms(tree, n_nodes + smaller_children)
        level = np.empty((len(sums), level.shape[1]), complex)
        level[smaller_children], level[smaller_children ^ 1] = (
            child_hists,
            parent_hists - child_hists,
        )
    return tree
