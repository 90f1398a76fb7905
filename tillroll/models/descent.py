"""Incrementally route a task's examples through a tree as it grows.

Each example's current leaf is cached, so a new level costs one step instead of a full traversal from the root.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from tillroll.models.bundles import FeatureBundles
from tillroll.models.trees import LEAF, Tree


class TreeTraversal:
    """Track each example's current leaf. After ``restart``, every level of the tree must be processed in order."""

    def __init__(self, bundles: FeatureBundles):
        self._bundles = bundles
        self._sums = [None] * len(bundles.blocks)
        # ``_places`` stores each example's current node as a position in ``_leaves``.
        self._leaves = np.array([0])
        self._places = [None] * len(bundles.blocks)

    def restart(self, stats: Iterable[np.ndarray]) -> None:
        """Reset all examples to the root and store their histogram contributions, given per block in ``stats``."""
        self._leaves = np.array([0])
        for block_idx, block_stats in enumerate(stats):
            self._sums[block_idx] = block_stats

    def _step(self, tree: Tree, leaves: np.ndarray) -> Iterator[np.ndarray]:
        """Route examples through the latest splits and yield their positions in ``leaves`` for each block."""
        bundles = self._bundles
        is_split = tree.feature != LEAF
        node_positions = np.zeros(len(is_split), np.min_scalar_type(len(leaves)))
        node_positions[leaves] = np.arange(len(leaves))
        sizes = np.where(is_split, bundles.widths[tree.feature], 0)
        splits = self._leaves[is_split[self._leaves]]
        split_bits = np.unpackbits(np.frombuffer(tree.goes_right, np.uint8))
        goes_right = split_bits.take(
            (sizes.cumsum() - sizes)[splits, None]
            + bundles.index_of[tree.feature[splits]]
        )
        # Map each (position, code) pair to the next position; an unsplit leaf maps to itself.
        n_codes = bundles.index_of.shape[1]
        transitions = node_positions[self._leaves, None].repeat(n_codes, axis=1)
        transitions[is_split[self._leaves]] = node_positions.take(
            (2 * is_split.cumsum() - 1)[splits, None] + goes_right
        )

        split_columns, self._leaves = bundles.column[tree.feature[self._leaves]], leaves
        for block_idx, codes in enumerate(bundles.blocks):
            if len(split_columns) == 1:
                transition_indexes = codes[:, split_columns[0]]
            else:
                # Positions are always in range; mode="wrap" only skips the bounds check.
                transition_indexes = self._places[block_idx].astype(np.intp)
                code_offsets = split_columns.take(transition_indexes, mode="wrap")
                code_offsets += bundles.row_starts[: len(codes)]
                transition_indexes *= n_codes
                transition_indexes += codes.take(code_offsets, mode="wrap")
            self._places[block_idx] = transitions.take(transition_indexes, mode="wrap")
            yield self._places[block_idx]

    def _at(
        self, tree: Tree, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each block, yield the node positions, codes and statistics of the examples that reach ``nodes``."""
        if not tree.depth:
            yield from (
                (np.zeros(1, np.intp), *block)
                for block in zip(self._bundles.blocks, self._sums)
            )
            return
        is_other_leaf = tree.feature == LEAF
        is_other_leaf[nodes] = False
        positions_by_block = self._step(
            tree, np.append(nodes, np.flatnonzero(is_other_leaf))
        )
        for positions, codes, stats in zip(
            positions_by_block, self._bundles.blocks, self._sums
        ):
            rows = np.flatnonzero(positions < len(nodes))
            yield tuple(
                values.take(rows, axis=0, mode="wrap")
                for values in (positions, codes, stats)
            )

    def histograms(self, tree: Tree, nodes: np.ndarray) -> np.ndarray:
        """Build one histogram row per leaf in ``nodes``."""
        sizes = self._bundles.sizes
        n_bins = sizes.sum()
        offsets = sizes.cumsum() - sizes
        hist = np.zeros(len(nodes) * n_bins, complex)
        for positions, codes, stats in self._at(tree, nodes):
            node_offsets = positions.astype(np.intp) * n_bins
            for offset, column in zip(offsets, codes.T):
                np.add.at(hist[offset:], node_offsets + column, stats)
        return self._bundles.sums_per_input(hist.reshape(len(nodes), n_bins))

    def values(self, tree: Tree) -> Iterator[np.ndarray]:
        """Return the finished tree's prediction for every example, one array per block."""
        leaves = np.flatnonzero(tree.feature == LEAF)
        return map(tree.value[leaves].take, self._step(tree, leaves))
