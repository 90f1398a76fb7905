"""Histogram-based gradient boosting, run as passes of Spark tasks over blocks of training examples.

The losses, splits and step sizes match Spark ML's gradient-boosted trees, but each pass is cheaper: an example takes
about one byte per feature, tasks aggregate whole blocks at a time, and only the lower-weight child of each split is
aggregated. Tasks return only histograms, whose size is bounded by the depth and bin count regardless of the row count.

If the cluster can hold all partitions at once, training runs as a single barrier stage. Otherwise each pass is a job
over cached blocks. Both modes produce identical trees.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, exp, greatest, least, lit

from tillroll.models.bundles import FeatureBundles
from tillroll.models.codes import (
    decode,
    encode,
    group_inputs,
    build_condition_matcher,
    sums_per_input,
)
from tillroll.models.descent import TreeTraversal
from tillroll.models.peers import AllGather, run_barrier_stage
from tillroll.models.trees import (
    LEAF,
    FeatureLayout,
    Splits,
    Tree,
    best_splits,
    grow_tree,
    get_path_feature_mask,
    build_leaf_finder,
    get_path_conditions,
)
from tillroll.session import get_cores_per_action
from tillroll.sources import files
from tillroll.sources.scratch import get_shared_folder

ROUNDS_PER_CHECKPOINT = 5
# Small enough for a block's working arrays to fit in the CPU cache.
ROWS_PER_BLOCK = 30_000
# Small enough for the running totals to stay in the CPU cache while each tree's leaf values are added.
ROWS_PER_LOOKUP = 10_000
# Large enough for the work in a pass to outweigh the cost of transferring its histograms.
ROWS_PER_TASK = 500_000
# Minimum rows an otherwise idle core must process to speed up training.
ROWS_PER_SPARE_CORE = 150_000
# With this many nodes, searching all splits locally is slower than gathering results from other tasks.
MIN_SHARED_NODES = 64
# Maximum bytes of examples a task holds between passes; larger partitions use Spark's cache.
MAX_HELD_BYTES = 448 * 1024 * 1024
# Above this many tasks, histograms are pre-aggregated on the executors.
MAX_COLLECTED_PARTS = 32
# Up to this many nodes, histograms have one bin per code value, which takes one addition per code instead of per feature.
MAX_NODES_BY_CODE = 8
# Above this many nodes, matching a row against all path conditions is slower than traversing the tree.
MAX_MATCHED_NODES = 512

_TREE_COLUMNS = "round int, depth int, feature array<long>, value array<double>, gain array<double>, goes_right binary"

# The feature ``codes`` and model ``error`` for a batch of examples. Also holds the label as a ``sign`` for
# classification, and a ``weight`` unless all weights are 1.
Block = dict[str, np.ndarray]
# Sparse histograms: the flat indexes and values of the non-empty bins.
Cells = tuple[np.ndarray, np.ndarray]
# Computes the statistics that each example in a block contributes to its histogram bins.
RowStatsFn = Callable[[Block], np.ndarray]
# Maps a batch's codes and weights to per-tree sample weights of shape (n_trees, n_rows).
ResampleFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _to_index_matrix(indexes: pa.ListArray, widths: np.ndarray) -> np.ndarray:
    """Convert bin indexes to a matrix of shape (n_features, n_rows)."""
    return (
        indexes.flatten()
        .to_numpy()
        .reshape(-1, len(widths))
        .T.astype(np.min_scalar_type(widths.max()), order="C")
    )


def _sum_leaf_values(
    lookups: list[tuple[Callable, np.ndarray]], rows: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values across trees, given each tree's ``build_leaf_finder`` function and node values."""
    totals = np.zeros((rows.shape[1], *lookups[0][1].shape[1:]))
    for start in range(0, len(totals), ROWS_PER_LOOKUP):
        batch = rows[:, start : start + ROWS_PER_LOOKUP].copy()
        batch_totals = totals[start : start + ROWS_PER_LOOKUP]
        leaf_values = np.empty_like(batch_totals)
        for find_leaves, node_values in lookups:
            batch_totals += node_values.take(
                find_leaves(batch), axis=0, out=leaf_values, mode="wrap"
            )
    return totals


@dataclass(frozen=True, eq=False)
class Ensemble:
    """An additive ensemble of fitted trees. Members shared with Spark ML's tree models use the same names.

    Represents gradient-boosted trees, or a random forest if ``averaged`` is set.
    """

    trees: list[Tree]
    widths: np.ndarray
    classify: bool
    depth: int
    rate: float
    averaged: bool = False

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def getMaxDepth(self) -> int:
        return self.depth

    @property
    def featureImportances(self) -> DenseVector:
        gains = sum(
            np.bincount(tree.feature - LEAF, tree.gain, len(self.widths) + 1)[1:]
            for tree in self.trees
        )
        return DenseVector(gains / (gains.sum() or 1.0))

    @cached_property
    def _shared_trees(self) -> Broadcast:
        return SparkSession.active().sparkContext.broadcast(
            list(map(tuple, self.trees))
        )

    def leaf_sums(
        self, get_node_values: Callable[[Tree], np.ndarray]
    ) -> Callable[[pa.ListArray], np.ndarray]:
        """Return an executor-side function that sums ``get_node_values(tree)`` at each row's leaf across all trees."""
        broadcast = self._shared_trees
        widths = self.widths
        lookups = []

        def sum_leaves(indexes: pa.ListArray) -> np.ndarray:
            if not lookups:
                lookups.extend(
                    (build_leaf_finder(tree, widths), get_node_values(tree))
                    for tree in map(Tree._make, broadcast.value)
                )
            return _sum_leaf_values(lookups, _to_index_matrix(indexes, widths))

        return sum_leaves

    def output(self, indexes: Column) -> Column:
        """Return the regression prediction or raw classification score (positive for class 1). Supports streaming."""
        sum_leaves = self.leaf_sums(lambda tree: tree.value)

        @arrow_udf("double")
        def boosted_output(rows: pa.Array) -> pa.Array:
            return pa.array(sum_leaves(rows))

        return boosted_output(indexes)

    def probability(self, score: Column) -> Column:
        """Convert a raw score to the probability of class 1.

        The score is half the log-odds for boosted trees, and the mean of the -1/+1 labels for a forest.
        """
        if self.averaged:
            return greatest(least((1 + score) / 2, lit(1.0)), lit(0.0))
        return 1 / (1 + exp(-2 * score))

    def outputs_with_swaps(self, indexes: Column, donor: Column) -> Column:
        """Return an array of the row's ``output``, then its outputs with each feature in turn taken from ``donor``.

        A tree is traversed again only if the row's decision path splits on a feature that the swap changes.
        """
        broadcast = self._shared_trees
        widths = self.widths
        lookups = []

        @arrow_udf("array<double>")
        def swapped_outputs(batch: pa.Array, donor_batch: pa.Array) -> pa.Array:
            if not lookups:
                trees = map(Tree._make, broadcast.value)
                lookups.extend(
                    (
                        build_leaf_finder(tree, widths),
                        get_path_feature_mask(tree, len(widths)),
                        tree.value,
                    )
                    for tree in trees
                )
            rows = _to_index_matrix(batch, widths)
            donors = _to_index_matrix(donor_batch, widths)
            features = np.arange(len(widths))
            variants = np.tile(rows, len(widths))
            is_changed = rows != donors
            variants.reshape(len(widths), *rows.shape)[features, features] = donors
            outputs = np.zeros((len(widths) + 1, len(batch)))
            for find_leaves, path_mask, node_values in lookups:
                leaves = find_leaves(rows)
                affected = np.flatnonzero(path_mask.take(leaves, axis=1) & is_changed)
                rescored = outputs[1:].take(affected) + node_values.take(
                    find_leaves(variants, affected)
                )
                outputs += node_values.take(leaves)
                outputs[1:].put(affected, rescored)
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1, dtype=np.int32) * len(outputs),
                outputs.T.ravel(),
            )

        return swapped_outputs(indexes, donor)

    def save(self, spark: SparkSession, folder: str) -> None:
        columns = [range(len(self.trees)), *zip(*self.trees)]
        table = pa.table(list(map(list, columns)), names=["round", *Tree._fields])
        spark.createDataFrame(table, _TREE_COLUMNS).coalesce(1).write.parquet(
            f"{folder}/trees"
        )
        settings = {
            "widths": self.widths.tolist(),
            "classify": self.classify,
            "depth": self.depth,
            "rate": self.rate,
        }
        files.write_json(
            spark, f"{folder}/settings.json", settings | {"averaged": self.averaged}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ensemble":
        table = (
            spark.read.schema(_TREE_COLUMNS)
            .parquet(f"{folder}/trees")
            .toArrow()
            .sort_by("round")
        )
        trees = list(
            map(
                Tree._make,
                table.select(Tree._fields).to_pandas().itertuples(index=False),
            )
        )
        settings = files.read_json(spark, f"{folder}/settings.json")
        return cls(trees, np.array(settings.pop("widths")), **settings)


def example_blocks(
    examples: DataFrame,
    widths: np.ndarray,
    classify: bool,
    n_tasks: int,
    resample: ResampleFn | None = None,
) -> RDD:
    """Build the initial RDD of training blocks, packing examples before shuffling them into ``n_tasks`` partitions."""
    groups = group_inputs(widths)

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if (
                batch["label"].null_count
                or not np.isfinite(batch["label"].to_numpy()).all()
            ):
                raise ValueError("Every example needs a finite label.")
            codes = encode(_to_index_matrix(batch["indexes"], widths), widths, groups)
            weight = batch["weight"].to_numpy()
            columns = (
                codes,
                batch["label"].to_numpy(),
                resample(codes, weight) if resample else weight,
            )
            yield pa.record_batch({"packed": [pickle.dumps(columns)]})

    def build_block(batches: list[tuple]) -> Block:
        codes, label, weight = map(np.hstack, zip(*batches))
        block = (
            {"error": 1 - 2 * label, "sign": (2 * label - 1).astype(np.int8)}
            if classify
            else {"error": -label}
        )
        if resample or weight.max() > 1:
            block["weight"] = weight.astype(np.min_scalar_type(int(weight.max())))
        return block | {"codes": codes}

    def deserialize_blocks(rows: Iterable[tuple]) -> Iterator[Block]:
        batches, n_rows = [], 0
        for (packed,) in rows:
            batches.append(pickle.loads(packed))
            n_rows += batches[-1][0].shape[1]
            if n_rows >= ROWS_PER_BLOCK:
                yield build_block(batches)
                batches, n_rows = [], 0
        if n_rows:
            yield build_block(batches)

    return (
        examples.mapInArrow(serialize_batches, "packed binary")
        .repartition(n_tasks)
        .rdd.mapPartitions(deserialize_blocks)
    )


def _compute_targets(block: Block, is_first: bool) -> np.ndarray:
    """Return the labels for the first tree, or the negative gradient of the squared or logistic loss for later ones."""
    if is_first:
        return -block["error"]
    if "sign" not in block:
        return -2 * block["error"]
    with np.errstate(over="ignore"):
        return (
            4 * block["sign"] / (1 + np.exp(2 * (block["sign"] * block["error"] + 1)))
        )


def _sums(block: Block, is_first: bool, unit: float) -> np.ndarray:
    """Return each example's weight (real) and weighted target (imaginary), with targets quantized to ``unit``."""
    stats = np.empty(len(block["error"]), complex)
    stats.real = block.get("weight", 1)
    np.multiply(
        np.rint(_compute_targets(block, is_first) / unit),
        block.get("weight", 1) * unit,
        out=stats.imag,
    )
    return stats


def _select_rows_at_nodes(
    blocks: Iterable[Block],
    tree: Tree,
    nodes: np.ndarray,
    widths: np.ndarray,
    groups: list[list[int]],
) -> Iterator[tuple[Block, np.ndarray]]:
    """Yield each block filtered to the rows whose leaf is in ``nodes``, with each row's position in ``nodes``."""
    if not tree.depth:
        yield from ((block, np.zeros(len(block["error"]), np.intp)) for block in blocks)
        return
    if len(nodes) <= MAX_MATCHED_NODES:
        match_rows = build_condition_matcher(
            get_path_conditions(tree, nodes, widths), widths, groups
        )
    else:
        find_leaves = build_leaf_finder(tree, widths)
        node_positions = np.full(len(tree.feature), -1)
        node_positions[nodes] = np.arange(len(nodes))

        def match_rows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            leaf_positions = node_positions.take(
                find_leaves(decode(codes, widths, groups))
            )
            return (
                np.flatnonzero(leaf_positions >= 0),
                leaf_positions[leaf_positions >= 0],
            )

    for block in blocks:
        rows, positions = match_rows(block["codes"])
        yield {
            name: values.take(rows, axis=-1, mode="wrap")
            for name, values in block.items()
        }, positions


def _build_histograms(
    blocks: Iterable[Block],
    get_stats: RowStatsFn,
    tree: Tree,
    nodes: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """Build one histogram row per leaf in ``nodes``, recomputing each example's leaf assignment."""
    groups = group_inputs(widths)
    by_code = len(nodes) <= MAX_NODES_BY_CODE
    sizes = np.array([widths[group].prod() for group in groups]) if by_code else widths
    n_bins = sizes.sum()
    offsets = sizes.cumsum() - sizes
    hist = np.zeros(len(nodes) * n_bins, complex)
    for block, positions in _select_rows_at_nodes(blocks, tree, nodes, widths, groups):
        node_offsets = positions * n_bins
        stats = get_stats(block)
        for offset, column in zip(
            offsets,
            block["codes"] if by_code else decode(block["codes"], widths, groups),
        ):
            np.add.at(hist[offset:], node_offsets + column, stats)
    hist = hist.reshape(len(nodes), n_bins)
    if not by_code:
        return hist
    feature_hists = {}
    for group, code_hist in zip(groups, np.split(hist, offsets[1:], axis=1)):
        feature_hists.update(sums_per_input(code_hist, widths, group))
    return np.hstack([feature_hists[feature] for feature in range(len(widths))])


def _update_errors(
    blocks: Iterable[Block], tree: Tree, widths: np.ndarray
) -> Iterator[Block]:
    find_leaves = build_leaf_finder(tree, widths)
    groups = group_inputs(widths)
    for block in blocks:
        yield block | {
            "error": block["error"]
            + tree.value.take(find_leaves(decode(block["codes"], widths, groups)))
        }


def _filled(hist: np.ndarray) -> Cells:
    indexes = np.flatnonzero(hist.real > 0)
    return indexes.astype(np.min_scalar_type(hist.size)), hist.take(indexes)


def _sum_histograms(partials: Iterable[Cells], n_bins: int) -> np.ndarray:
    hist = np.zeros(n_bins, complex)
    for indexes, values in partials:
        # An unpickled array has its own copy of the dtype; without the view, NumPy would use a much slower loop.
        np.add.at(hist, indexes, values.view(complex))
    return hist


class _LocalExamples:
    """One partition's examples, held by a single task for all passes. ``all_gather`` exchanges data with any peers."""

    def __init__(
        self,
        blocks: Iterable[Block],
        widths: np.ndarray,
        all_gather: AllGather | None = None,
        n_tasks: int = 1,
    ):
        self._blocks = list(blocks)
        self._gather = all_gather
        self._n_tasks = n_tasks
        groups = group_inputs(widths)
        dtype = np.min_scalar_type(widths.max())
        indexes = [
            decode(block.pop("codes"), widths, groups).astype(dtype)
            for block in self._blocks
        ]
        self._descent = TreeTraversal(FeatureBundles(indexes, widths))

    def histograms(
        self, get_stats: RowStatsFn, tree: Tree, nodes: np.ndarray
    ) -> np.ndarray:
        if not tree.depth:
            self._descent.restart(map(get_stats, self._blocks))
        hist = self._descent.histograms(tree, nodes)
        return (
            _sum_histograms(self._gather(_filled(hist)), hist.size).reshape(hist.shape)
            if self._gather
            else hist
        )

    def search(
        self, find_splits: Callable[..., Splits], *node_arrays: np.ndarray
    ) -> Splits:
        """Find the best splits for a tree level, sharding its nodes across tasks if there are enough of them."""
        if not self._gather or len(node_arrays[0]) < MIN_SHARED_NODES:
            return find_splits(*node_arrays)
        shards = (
            np.array_split(values, self._n_tasks)[TaskContext.get().partitionId()]
            for values in node_arrays
        )
        return tuple(map(np.concatenate, zip(*self._gather(find_splits(*shards)))))

    def correct(self, tree: Tree) -> None:
        for block, values in zip(self._blocks, self._descent.values(tree)):
            block["error"] += values


class _DistributedExamples:
    """Examples cached on the executors. Lost partitions are recomputed from the latest checkpoint, the only one kept."""

    def __init__(self, spark: SparkSession, blocks: RDD, widths: np.ndarray):
        get_shared_folder(spark)
        self._spark = spark
        self._widths = widths
        self._n_updates = 0
        self._checkpoint = None
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]

    def histograms(
        self, get_stats: RowStatsFn, tree: Tree, nodes: np.ndarray
    ) -> np.ndarray:
        blocks = self._cached[-1]
        widths = self._widths
        n_bins = len(nodes) * self._widths.sum()
        partials = blocks.mapPartitions(
            lambda partition: [
                _filled(_build_histograms(partition, get_stats, tree, nodes, widths))
            ]
        )
        if blocks.getNumPartitions() > MAX_COLLECTED_PARTS:
            partials = partials.repartition(MAX_COLLECTED_PARTS).mapPartitions(
                lambda partition: [_filled(_sum_histograms(partition, n_bins))]
            )
        hist = _sum_histograms(partials.collect(), n_bins)
        if len(self._cached) > 1:
            self._cached.pop(0).unpersist()
            if checkpoint := blocks.getCheckpointFile():
                self._replace_checkpoint(checkpoint)
        return hist.reshape(len(nodes), -1)

    def search(
        self, find_splits: Callable[..., Splits], *node_arrays: np.ndarray
    ) -> Splits:
        return find_splits(*node_arrays)

    def correct(self, tree: Tree) -> None:
        self.update(partial(_update_errors, tree=tree, widths=self._widths))

    def update(self, transform: Callable[[Iterable[Block]], Iterator[Block]]) -> None:
        self._cached.append(
            self._cached[-1]
            .mapPartitions(transform)
            .persist(StorageLevel.MEMORY_AND_DISK_DESER)
        )
        self._n_updates += 1
        if self._n_updates % ROUNDS_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()

    def close(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()
        self._replace_checkpoint(None)

    def _replace_checkpoint(self, checkpoint: str | None) -> None:
        if self._checkpoint:
            file_system, path = files.resolve_hadoop_path(self._spark, self._checkpoint)
            file_system.delete(path, True)
        self._checkpoint = checkpoint


Examples = _LocalExamples | _DistributedExamples


def choose_task_count(spark: SparkSession, n_rows: int) -> int:
    n_tasks = min(
        math.ceil(n_rows / ROWS_PER_TASK), max(spark.sparkContext.defaultParallelism, 2)
    )
    return max(
        n_tasks,
        min(
            n_rows // ROWS_PER_SPARE_CORE,
            get_cores_per_action(spark),
            MAX_COLLECTED_PARTS,
        ),
    )


def run_tree_training(
    spark: SparkSession,
    blocks: RDD,
    n_rows: int,
    widths: np.ndarray,
    fit_trees: Callable[[Examples], Iterator[tuple]],
    n_weights: int = 1,
) -> list[Tree]:
    """Return the trees from ``fit_trees``, run in the tasks if they can hold ``blocks`` and otherwise on the driver."""
    n_tasks, trees = blocks.getNumPartitions(), None
    # Approximate bytes per row: 1 per feature, 2 per weight, 8 for the error, 16 for the stats, 2 for node and sign.
    n_bytes = n_rows * (len(widths) + 2 * n_weights + 26)
    if n_tasks == 1:
        trees = blocks.mapPartitions(
            lambda partition: fit_trees(_LocalExamples(partition, widths))
        ).collect()
    elif n_tasks <= MAX_COLLECTED_PARTS and n_bytes <= n_tasks * MAX_HELD_BYTES:
        trees = run_barrier_stage(
            spark,
            blocks,
            lambda partition, all_gather: list(
                fit_trees(_LocalExamples(partition, widths, all_gather, n_tasks))
            ),
        )
    if trees is None:
        with closing(_DistributedExamples(spark, blocks, widths)) as data:
            trees = list(fit_trees(data))
    return list(map(Tree._make, trees))


def fit_boosted_trees(
    examples: DataFrame,
    layout: FeatureLayout,
    classify: bool,
    rounds: int,
    depth: int,
    rate: float,
    min_leaf_fraction: float,
) -> Ensemble:
    """Fit ``rounds`` boosted trees to all rows of ``indexes``, ``label`` and ``weight`` (the duplicate count)."""
    spark = examples.sparkSession
    widths = layout.widths
    squares = col("weight") if classify else col("weight") * col("label") ** 2
    n_rows, total_weight, squares = examples.agg(
        count("*"), F.sum("weight"), F.sum(squares)
    ).first()
    # No sum of targets exceeds 2^53 units, so all sums are exact and independent of row order.
    unit = math.ulp(8 * math.sqrt(total_weight * (squares or 1.0)))

    def fit_trees(data: Examples) -> Iterator[tuple]:
        find_splits = partial(
            data.search,
            partial(
                best_splits, layout=layout, min_weight=min_leaf_fraction * total_weight
            ),
        )
        for round_no in range(rounds):
            build_histograms = partial(
                data.histograms, partial(_sums, is_first=round_no == 0, unit=unit)
            )
            tree = grow_tree(
                build_histograms,
                find_splits,
                layout,
                depth,
                min_leaf_fraction * total_weight,
            )
            scaled_tree = tree._replace(value=tree.value * (rate if round_no else 1.0))
            data.correct(scaled_tree)
            yield tuple(scaled_tree)

    blocks = example_blocks(
        examples, widths, classify, choose_task_count(spark, n_rows)
    )
    return Ensemble(
        run_tree_training(spark, blocks, n_rows, widths, fit_trees),
        widths,
        classify,
        depth,
        rate,
    )
