import numpy as np
import pytest

from tillroll.models.codes import decode, encode, group_inputs, build_condition_matcher
from tillroll.models.trees import LEAF, Tree, build_leaf_finder, get_path_conditions


def make_random_tree(rng, widths, depth):
    split_features = rng.integers(len(widths), size=2**depth - 1)
    node_features = np.append(split_features, np.full(2**depth, LEAF))
    split_masks = rng.random(widths[split_features].sum()) < 0.5
    return Tree(
        depth,
        node_features,
        rng.random(len(node_features)),
        np.zeros(len(node_features)),
        np.packbits(split_masks).tobytes(),
    )


@pytest.mark.parametrize(
    "widths", [[4, 5, 52, 1, 55, 19, 63, 64, 2], [5000, 3, 300], [7]]
)
@pytest.mark.parametrize(
    ("depth", "n_nodes"), [(1, 1), (4, 9), (6, 33), (7, 64), (8, 65), (10, 512)]
)
def test_condition_matcher_finds_same_nodes_as_tree_traversal(widths, depth, n_nodes):
    rng = np.random.default_rng(depth)
    widths = np.array(widths)
    tree = make_random_tree(rng, widths, depth)
    groups = group_inputs(widths)
    indexes = rng.integers(widths[:, None], size=(len(widths), 5000))
    nodes = 2**depth - 1 + rng.permutation(2**depth)[:n_nodes]
    codes = encode(indexes, widths, groups)

    matched_rows, node_positions = build_condition_matcher(
        get_path_conditions(tree, nodes, widths), widths, groups
    )(codes)

    leaf_ids = build_leaf_finder(tree, widths)(indexes)
    assert matched_rows.tolist() == np.flatnonzero(np.isin(leaf_ids, nodes)).tolist()
    assert nodes[node_positions].tolist() == leaf_ids[matched_rows].tolist()
    assert np.array_equal(decode(codes, widths, groups), indexes)
