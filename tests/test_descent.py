from functools import partial

import numpy as np
import pytest

from tillroll.models.bundles import FeatureBundles
from tillroll.models.descent import TreeTraversal
from tillroll.models.trees import (
    FeatureLayout,
    best_splits,
    grow_tree,
    build_leaf_finder,
)


def test_functionally_dependent_features_are_bundled_into_one_byte():
    state, price = np.random.default_rng(0).integers(50, size=(2, 5000))
    indexes = np.array([state, price, state % 4, 49 - state], np.uint8)

    bundles = FeatureBundles([indexes], np.array([50, 50, 4, 50]))

    assert (
        bundles.column.tolist() == [0, 1, 0, 0] and bundles.blocks[0].nbytes == 2 * 5000
    )


@pytest.mark.parametrize(
    "widths", [[4, 5, 52, 1, 55, 19, 63, 64, 2], [700, 3, 256, 257], [16, 16], [7]]
)
@pytest.mark.parametrize(("depth", "min_weight"), [(0, 1), (1, 1), (11, 1), (9, 200)])
def test_level_wise_histograms_match_full_tree_traversal(widths, depth, min_weight):
    rng, widths = np.random.default_rng(depth), np.array(widths)
    indexes = rng.integers(widths[:, None], size=(len(widths), 5000))
    layout = FeatureLayout(widths, n_text=1)
    row_stats = rng.integers(1, 4, 5000) + 1j * rng.integers(-99, 99, 5000)
    traversal = TreeTraversal(
        FeatureBundles(np.array_split(indexes, 3, axis=1), widths)
    )
    empty_traversal = TreeTraversal(FeatureBundles([], widths))

    def compute_and_check_histograms(tree, nodes):
        leaf_ids = build_leaf_finder(tree, widths)(indexes)
        expected = np.zeros((len(tree.feature), widths.sum()), complex)
        for offset, column in zip(widths.cumsum() - widths, indexes):
            np.add.at(expected, (leaf_ids, offset + column), row_stats)
        assert np.array_equal(traversal.histograms(tree, nodes), expected[nodes])
        assert not empty_traversal.histograms(tree, nodes).any()
        return expected[nodes]

    traversal.restart(np.array_split(row_stats, 3))
    tree = grow_tree(
        compute_and_check_histograms,
        partial(best_splits, layout=layout, min_weight=min_weight),
        layout,
        depth,
        min_weight,
    )

    assert np.array_equal(
        np.hstack(list(traversal.values(tree))),
        tree.value[build_leaf_finder(tree, widths)(indexes)],
    )
