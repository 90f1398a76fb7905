"""Approximate Euclidean silhouette scores without computing all pairwise distances.

Spark ML's Euclidean silhouette uses squared distances, which gives a different score. This module summarises each
cluster as grid cells with a count, mean and variance, and computes distances from points to cells. For a point at
distance d from a cell's mean, the mean distance to the cell's points lies between d and sqrt(d^2 + variance). This
bounds every silhouette score, and the grid is refined until the bounds guarantee the tolerance.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillroll.models.grid import aggregate_grid_cells
from tillroll.session import repartition_small_scan
from tillroll.sources.scratch import materialize

TOLERANCE = 0.02
CELLS_PER_BROADCAST = 200_000

_GROUP_KEYS = ["labelling", "label"]
# Bounds on a point's mean distance to the rest of its own cluster (within) and to the nearest other cluster (between).
_BOUND_COLUMNS = ["within_low", "between_low", "within_high", "between_high"]
_DISTANCES_PER_BLOCK = 2**17
# Mean distances between standardised points below this threshold are treated as rounding error.
_DISTANCE_EPSILON = 1e-5


def _compute_distance_bounds(
    points: pd.DataFrame, cells: pd.DataFrame, columns: list[str]
) -> np.ndarray:
    """Compute each point's ``_BOUND_COLUMNS`` from cells sorted by label; infinite if there is nothing to compare."""
    labels, offsets = np.unique(cells.label, return_index=True)
    centroids = cells[columns].to_numpy()
    counts = cells.n.to_numpy(float)
    variances = cells.variance.to_numpy()
    sizes = np.add.reduceat(counts, offsets)
    # Expand |p - c|^2 = |p|^2 - 2 dot(p, c) + |c|^2 to compute a block's distances in one matrix multiplication.
    cell_terms = np.vstack(
        [np.ones(len(centroids)), -2 * centroids.T, (centroids**2).sum(axis=1)]
    )
    point_terms = np.column_stack(
        [(points[columns] ** 2).sum(axis=1), points[columns], np.ones(len(points))]
    )

    def compute_block_bounds(block: np.ndarray, block_labels: np.ndarray) -> np.ndarray:
        squared_distances = np.abs(block @ cell_terms)
        is_member = block_labels[:, None] == labels
        bounds = []
        for distances in (
            np.sqrt(squared_distances),
            np.sqrt(squared_distances + variances),
        ):
            totals = np.add.reduceat(distances * counts, offsets, axis=1)
            means = np.divide(
                totals,
                sizes - is_member,
                out=np.full(is_member.shape, np.inf),
                where=sizes > is_member,
            )
            bounds += [
                means.min(axis=1, where=mask, initial=np.inf)
                for mask in (is_member, ~is_member)
            ]
        return np.column_stack(bounds)

    n_blocks = min(len(points) * len(cells) // _DISTANCES_PER_BLOCK + 1, len(points))
    blocks = zip(
        np.array_split(point_terms, n_blocks),
        np.array_split(points.label.to_numpy(), n_blocks),
    )
    return np.vstack([compute_block_bounds(*block) for block in blocks])


def _update_distance_bounds(
    points_df: DataFrame, cells_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Update the running minima in ``_BOUND_COLUMNS`` from a batch of cells, which must cover whole clusters."""
    cells_by_labelling = (
        cells_df.toArrow().to_pandas().sort_values("label").groupby("labelling")
    )
    broadcast_cells = points_df.sparkSession.sparkContext.broadcast(
        dict(iter(cells_by_labelling))
    )

    @pandas_udf(", ".join(f"{name} double" for name in _BOUND_COLUMNS))
    def compute_bounds(batch: pd.DataFrame) -> pd.DataFrame:
        bounds = np.full((len(batch), len(_BOUND_COLUMNS)), np.inf)
        for labelling, rows in batch.groupby("labelling").indices.items():
            if labelling in broadcast_cells.value:
                bounds[rows] = _compute_distance_bounds(
                    batch.iloc[rows], broadcast_cells.value[labelling], columns
                )
        return pd.DataFrame(bounds, columns=_BOUND_COLUMNS)

    bounds_df = points_df.withColumn(
        "found", compute_bounds(struct(*_GROUP_KEYS, *columns))
    )
    return bounds_df.withColumns(
        {name: least(name, f"found.{name}") for name in _BOUND_COLUMNS}
    ).drop("found")


def _silhouette(within: Column, between: Column) -> Column:
    max_dist = greatest(within, between)
    score = when(
        (within < math.inf) & (max_dist > _DISTANCE_EPSILON),
        (between - within) / max_dist,
    ).otherwise(0.0)
    return when(between < math.inf, score)


def _estimate_group_silhouettes(
    labelled_df: DataFrame, columns: list[str], step: float
) -> DataFrame:
    """Return each cluster's ``n_points``, estimated ``silhouette`` and ``max_error`` on a grid with spacing ``step``.

    Clusters are broadcast in batches sized by cell count, so there is no limit on the number of clusters.
    """
    cells_df = materialize(
        aggregate_grid_cells(labelled_df, columns, _GROUP_KEYS, step)
    )
    n_batches = math.ceil(cells_df.count() / CELLS_PER_BROADCAST)
    points_df = repartition_small_scan(labelled_df).withColumns(
        dict.fromkeys(_BOUND_COLUMNS, lit(math.inf))
    )
    for batch_id in range(n_batches):
        batch_cells_df = cells_df.where(
            pmod(xxhash64(*_GROUP_KEYS), lit(n_batches)) == batch_id
        )
        points_df = _update_distance_bounds(
            materialize(points_df) if batch_id else points_df, batch_cells_df, columns
        )

    within_low, between_low, within_high, between_high = map(col, _BOUND_COLUMNS)
    # For a point outside a cell, only variance orthogonal to the point-to-cell direction increases the mean distance.
    orthogonal_fraction = (len(columns) - 1) / len(columns)
    within = within_low + orthogonal_fraction * (within_high - within_low)
    between = between_low + orthogonal_fraction * (between_high - between_low)
    estimate = avg(_silhouette(within, between))
    lower = avg(_silhouette(within_high, between_low))
    upper = avg(_silhouette(within_low, between_high))
    max_error = greatest(estimate - lower, upper - estimate).alias("max_error")
    return points_df.groupBy(*_GROUP_KEYS).agg(
        count("*").alias("n_points"), estimate.alias("silhouette"), max_error
    )


def compute_silhouettes(
    df: DataFrame,
    columns: Sequence[str],
    labellings: Sequence[Column],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return ``n_points``, ``silhouette`` and ``overall_silhouette`` per ``labelling`` (zero-based) and ``label``.

    Both scores are within ``tolerance`` of the exact values, and are null for a labelling with a single label. All
    labellings are evaluated in the same passes over the data.
    """
    labelled_df = materialize(
        df.select(posexplode(array(*labellings)).alias(*_GROUP_KEYS), *columns)
    )
    # The bounds are about step^2 / 5 apart, so the initial grid is almost always fine enough.
    step = 2 * math.sqrt(tolerance)
    scores_df = materialize(
        _estimate_group_silhouettes(labelled_df, list(columns), step)
    )
    while not scores_df.where(col("max_error") > tolerance).isEmpty():
        step /= 2
        scores_df = materialize(
            _estimate_group_silhouettes(labelled_df, list(columns), step)
        )
    window = Window.partitionBy("labelling")
    overall_score = F.sum(col("silhouette") * col("n_points")).over(window) / F.sum(
        "n_points"
    ).over(window)
    return scores_df.drop("max_error").withColumn("overall_silhouette", overall_score)


def compute_mean_silhouettes(
    df: DataFrame, columns: Sequence[str], labellings: Sequence[Column]
) -> list[float | None]:
    """Return the mean silhouette score of each labelling."""
    scores = dict(
        compute_silhouettes(df, columns, labellings)
        .select("labelling", "overall_silhouette")
        .collect()
    )
    return [scores.get(labelling) for labelling in range(len(labellings))]
