"""Binary random forest classifier trained on deduplicated examples weighted by their counts.

Spark ML's forests sample each example a Poisson(1) number of times. The total for ``n`` identical examples is then
Poisson(``n``), so one draw per distinct row is equivalent to bootstrapping the individual examples. With two classes,
the split that minimizes squared error also minimizes Gini impurity.
"""

import math
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.models.boosting import (
    Block,
    Ensemble,
    Examples,
    example_blocks,
    run_tree_training,
    choose_task_count,
)
from tillroll.models.trees import (
    LEAF,
    FeatureLayout,
    Splits,
    Tree,
    best_splits,
    grow_tree,
)

ROWS_PER_SORT = 100_000


def _sums(block: Block, tree_no: int) -> np.ndarray:
    return block["weight"][tree_no] * (1 + 1j * block["sign"])


def _get_pruned_values(tree: Tree) -> np.ndarray:
    """Return node values where a subtree whose leaves all predict the same class acts as one leaf, as in Spark ML."""
    values = tree.value.copy()
    is_prunable = tree.feature == LEAF
    splits = [
        (node, 2 * i + 1, 2 * i + 2)
        for i, node in enumerate(np.flatnonzero(~is_prunable))
    ]
    for node, left, right in reversed(splits):
        is_prunable[node] = (
            is_prunable[left]
            and is_prunable[right]
            and (values[left] > 0) == (values[right] > 0)
        )
    for node, left, right in splits:
        if is_prunable[node]:
            values[left] = values[right] = values[node]
    return values


def fit_random_forest(
    examples: DataFrame,
    layout: FeatureLayout,
    n_trees: int,
    depth: int,
    feature_fraction: float,
    min_leaf_fraction: float,
    seed: int,
) -> Ensemble:
    """Fit a random forest to distinct rows of ``indexes`` and a 0/1 ``label``, with ``weight`` as the duplicate count."""
    if n_trees < 1 or depth < 0 or not 0 < feature_fraction <= 1:
        raise ValueError(
            "A forest needs a tree, a depth from 0, and a share of the inputs above 0 and up to 1."
        )
    spark, widths, seed = examples.sparkSession, layout.widths, seed % 2**64
    n_rows, n_examples = examples.agg(count("*"), F.sum("weight")).first()
    min_weight = min_leaf_fraction * n_examples
    feature_mask = np.arange(len(widths)) < math.ceil(feature_fraction * len(widths))

    def resample(codes: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return np.random.default_rng([seed, zlib.crc32(codes)]).poisson(
            weight, (n_trees, len(weight))
        )

    def fit_trees(data: Examples) -> Iterator[tuple]:
        rng = np.random.default_rng(seed)

        def find_splits(hist: np.ndarray) -> Splits:
            sampled_features = rng.permuted(
                np.tile(feature_mask, (len(hist), 1)), axis=1
            )
            return data.search(
                partial(best_splits, layout=layout, min_weight=min_weight),
                hist,
                sampled_features,
            )

        for tree_no in range(n_trees):
            tree = grow_tree(
                partial(data.histograms, partial(_sums, tree_no=tree_no)),
                find_splits,
                layout,
                depth,
                min_weight,
            )
            yield tuple(tree._replace(value=_get_pruned_values(tree) / n_trees))

    # Bootstrap weights are drawn per batch, so batches must not depend on the file layout or the cluster.
    sorted_df = examples.repartition(
        math.ceil(n_rows / ROWS_PER_SORT), "indexes"
    ).sortWithinPartitions("indexes", "label")
    blocks = example_blocks(
        sorted_df, widths, True, choose_task_count(spark, n_rows), resample
    )
    trees = run_tree_training(
        spark, blocks, n_rows, widths, fit_trees, n_weights=n_trees
    )
    return Ensemble(
        trees, widths, classify=True, depth=depth, rate=1 / n_trees, averaged=True
    )
