"""Compress a dataset into a few weighted sigma points that give exactly the same least-squares fit."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    var_pop,
    when,
)

from tillroll.functions.columns import alias_columns, explode_records

# A residual variance below this fraction of the original variance is treated as rounding error.
_NUMERICAL_TOLERANCE = 1e-13


def _matrix_entry_name(row: int, column: int) -> str:
    return f"entry_{row}_{column}"


def build_sigma_points(
    df: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return two rows per value column for each group, preserving its total ``weight``, means and covariances.

    The points lie symmetrically around the mean, along the columns of the covariance matrix's Cholesky factor.
    ``columns`` must not contain nulls.
    """
    axes = range(len(columns))
    moments = {"n_rows": count("*"), "variances": array(*map(var_pop, columns))}
    moments |= {name: avg(name) for name in columns}
    moments |= {
        _matrix_entry_name(i, j): covar_pop(columns[i], columns[j])
        for j in axes
        for i in axes[j:]
    }
    stats_df = df.groupBy(*group_keys).agg(*alias_columns(moments))

    def entry(row: int, column: int) -> Column:
        return col(_matrix_entry_name(row, column)) if column <= row else lit(0.0)

    for j in axes:
        is_zero_pivot = entry(j, j) <= _NUMERICAL_TOLERANCE * col("variances")[j]
        factor = {
            _matrix_entry_name(i, j): when(is_zero_pivot, 0.0).otherwise(
                entry(i, j) / sqrt(entry(j, j))
            )
            for i in axes[j:]
        }
        residual = {
            _matrix_entry_name(i, k): entry(i, k) - entry(i, j) * entry(k, j)
            for k in axes[j + 1 :]
            for i in axes[k:]
        }
        stats_df = stats_df.withColumns(factor).withColumns(residual)

    scales = math.sqrt(len(columns)), -math.sqrt(len(columns))
    points = [
        {name: col(name) + scale * entry(i, j) for i, name in enumerate(columns)}
        for j in axes
        for scale in scales
    ]
    return stats_df.select(
        *group_keys,
        (col("n_rows") / len(points)).alias("weight"),
        explode_records(points),
    )
