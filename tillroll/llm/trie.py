"""Task-local Hamming distance self-join, computed by traversing pairs of binary trie nodes down to their leaves."""

import numpy as np

_PAIRS_PER_BATCH = 2**17


def _mask_from_top_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return values


def _merge_components(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union leaves ``a`` and ``b`` pairwise and return each leaf's label, the smallest leaf index in its component."""
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels


class PatriciaForest:
    """Path-compressed binary tries over runs of distinct, sorted 64-bit keys; ``starts`` marks each run's first key.

    With n keys, nodes 0 to n - 1 are the leaves, and node n + i is the branch node between keys i and i + 1. A node's
    ``open_bits`` mask covers its branching bit and all lower bits; the remaining bits are its keys' common prefix.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray):
        n = self.n_leaves = len(keys)
        branch_masks = np.where(
            starts[1:], np.uint64(0), _mask_from_top_bit(keys[:-1] ^ keys[1:])
        )
        self.prefix = np.concatenate([keys, keys[:-1]])
        self.open_bits = np.concatenate([np.zeros_like(keys), branch_masks])
        self.left, self.right, self.first_leaf, self.last_leaf = (
            np.arange(2 * n - 1) % n for _ in range(4)
        )
        root_by_first_leaf = np.arange(n)
        root_by_last_leaf = np.arange(n)
        for level in np.unique(branch_masks[branch_masks > 0]):
            split_indices = np.flatnonzero(branch_masks == level)
            branch_nodes = n + split_indices
            left = root_by_last_leaf[split_indices]
            right = root_by_first_leaf[split_indices + 1]
            self.left[branch_nodes], self.right[branch_nodes] = left, right
            self.first_leaf[branch_nodes], self.last_leaf[branch_nodes] = (
                self.first_leaf[left],
                self.last_leaf[right],
            )
            root_by_first_leaf[self.first_leaf[branch_nodes]] = root_by_last_leaf[
                self.last_leaf[branch_nodes]
            ] = branch_nodes
        self.forks = n + np.flatnonzero(branch_masks)
        self.roots = root_by_first_leaf[starts]

    def _node_groups(self, labels: np.ndarray) -> np.ndarray:
        """Return the component label shared by each node's leaves, or a unique negative value if their labels differ."""
        run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
        is_uniform = run_ids[self.first_leaf] == run_ids[self.last_leaf]
        return np.where(
            is_uniform, labels[self.first_leaf], -1 - np.arange(len(is_uniform))
        )

    def link(self, a: np.ndarray, b: np.ndarray, budget: int) -> np.ndarray:
        """Connect leaves within Hamming distance ``budget`` under each node pair; return each leaf's component label.

        The distance between two nodes' prefixes never decreases with depth. A pair is pruned once that distance exceeds
        the budget, or once all its leaves are in one component, which skips most pairs in large near-duplicate clusters.
        """
        labels = np.arange(self.n_leaves)
        node_labels = self._node_groups(labels)
        stack = [(a, b)]
        pending_edges = [(a[:0], b[:0])]
        n_pending = 0
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2))
                continue
            distances = np.bitwise_count(
                (self.prefix[a] ^ self.prefix[b])
                & ~(self.open_bits[a] | self.open_bits[b])
            )
            is_candidate = (distances <= budget) & (node_labels[a] != node_labels[b])
            a, b = a[is_candidate], b[is_candidate]
            higher = np.where(self.open_bits[a] >= self.open_bits[b], a, b)
            lower = a + b - higher
            is_leaf_pair = higher < self.n_leaves

            pending_edges.append((a[is_leaf_pair], b[is_leaf_pair]))
            n_pending += np.count_nonzero(is_leaf_pair)
            if n_pending > self.n_leaves // 8:
                labels = _merge_components(
                    labels, *np.concatenate(pending_edges, axis=1)
                )
                node_labels = self._node_groups(labels)
                pending_edges = pending_edges[:1]
                n_pending = 0

            higher = higher[~is_leaf_pair]
            lower = lower[~is_leaf_pair]
            if len(higher):
                stack.append(
                    (
                        np.concatenate([self.left[higher], self.right[higher]]),
                        np.tile(lower, 2),
                    )
                )
        return _merge_components(labels, *np.concatenate(pending_edges, axis=1))
