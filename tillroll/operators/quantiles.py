"""Exact, linearly interpolated quantiles for arbitrarily large columns.

Spark's ``percentile`` collects every distinct value of a group in one task. ``exact_quantiles`` instead builds a
histogram and iteratively refines the bucket containing each target rank. Prices and quantities converge within two
scans and arbitrary doubles within five; only bucket counts are shuffled, never input rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    log,
    signum,
    when,
)

from tillroll.functions.columns import double, explode_records, unpivot_numeric_columns
from tillroll.operators.ranking import with_running_totals

QUARTILES = (0.25, 0.5, 0.75)
# Values more than this many interquartile ranges below Q1 or above Q3 are extreme outliers.
EXTREME_IQR_MULTIPLIER = 3.0
SUB_BUCKETS_PER_BUCKET = 20_000

# log(x) + _LOG_RANGE is positive for every positive double x.
_LOG_RANGE = 746


class _Bucket(NamedTuple):
    """A histogram bucket of ``n`` values from a column, with observed minimum ``low`` and maximum ``high``."""

    column: str
    low: float
    high: float
    n: int

    def part(self, n_sub_buckets: int) -> Column:
        """Return a value's equal-width sub-bucket index, or the value itself if ``n <= n_sub_buckets``."""
        value = col(self.column).cast("double")
        return (
            value
            if self.n <= n_sub_buckets
            else floor((value - self.low) / (self.high - self.low) * n_sub_buckets)
        )


def _collect_bucket_counts(
    df: DataFrame, key: str, bucket_expr: Column
) -> dict[object, pd.DataFrame]:
    """Collect a histogram per ``key``: its buckets in ascending order, each with its count ``n``, min and max."""
    bucket_counts = df.groupBy(key, bucket_expr).agg(
        count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    return dict(
        iter(
            bucket_counts.select(key, "n", "low", "high")
            .toArrow()
            .to_pandas()
            .sort_values("low")
            .groupby(key)
        )
    )


def build_log_histograms(
    df: DataFrame, columns: Sequence[str], relative_width: float = 0.02
) -> dict[str, pd.DataFrame]:
    """Build a log-scale histogram per column, with each bucket spanning about ``relative_width`` of its magnitude.

    The value range need not be known in advance, and the range of doubles bounds the number of buckets.
    """
    value = col("value")
    bucket_expr = signum(value) * ceil(
        (log(F.abs(value)) + _LOG_RANGE) / relative_width
    )
    return (
        _collect_bucket_counts(
            unpivot_numeric_columns(df, columns), "column_name", bucket_expr
        )
        if columns
        else {}
    )


def _split_buckets(
    df: DataFrame, buckets: Sequence[_Bucket], n_sub_buckets: int
) -> dict[_Bucket, pd.DataFrame]:
    """Build a finer histogram for each bucket in a single scan. The buckets must not overlap."""

    def assign_sub_bucket(column: str) -> dict[str, Column]:
        value = col(column).cast("double")
        bucket_cases = (
            when(
                value.between(bucket.low, bucket.high),
                array(double(bucket_no), bucket.part(n_sub_buckets)),
            )
            for bucket_no, bucket in enumerate(buckets)
            if bucket.column == column
        )
        return {"value": value, "place": coalesce(*bucket_cases)}

    bucketed = df.select(
        explode_records(
            map(assign_sub_bucket, sorted({bucket.column for bucket in buckets}))
        )
    ).dropna()
    histograms = _collect_bucket_counts(
        bucketed.withColumn("bucket_no", get("place", 0)), "bucket_no", get("place", 1)
    )
    return {bucket: histograms[bucket_no] for bucket_no, bucket in enumerate(buckets)}


def _find_bucket_at_rank(
    column: str, histogram: pd.DataFrame, rank: int
) -> tuple[_Bucket, int]:
    """Return the bucket containing the value at zero-based ``rank``, and that value's rank within the bucket."""
    cumulative_counts = histogram.n.cumsum().to_numpy()
    idx = cumulative_counts.searchsorted(rank, side="right")
    bucket = _Bucket(
        column,
        float(histogram.low.iloc[idx]),
        float(histogram.high.iloc[idx]),
        int(histogram.n.iloc[idx]),
    )
    return bucket, rank - int(cumulative_counts[idx]) + bucket.n


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float | Fraction],
    n_sub_buckets: int = SUB_BUCKETS_PER_BUCKET,
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles at position ``p * (n - 1)`` of its non-null values; ``None`` if it has none.

    ``df`` is scanned multiple times, so it must be deterministic: materialize computed sums first.
    """
    histograms = build_log_histograms(df, columns)
    positions = {
        (name, p): Fraction(p) * (int(histograms[name].n.sum()) - 1)
        for name in histograms
        for p in probabilities
    }
    ranks = {
        (name, rank)
        for (name, _), pos in positions.items()
        for rank in (math.floor(pos), math.ceil(pos))
    }

    pending, values = {
        (name, rank): _find_bucket_at_rank(name, histograms[name], rank)
        for name, rank in ranks
    }, {}
    while pending:
        for key, (bucket, rank) in list(pending.items()):
            if bucket.low == bucket.high or rank in (0, bucket.n - 1):
                values[key] = bucket.high if rank else bucket.low
                del pending[key]
        if pending:
            sub_buckets = _split_buckets(
                df, sorted({bucket for bucket, _ in pending.values()}), n_sub_buckets
            )
            pending = {
                key: _find_bucket_at_rank(bucket.column, sub_buckets[bucket], rank)
                for key, (bucket, rank) in pending.items()
            }

    def interpolate_quantile(name: str, position: Fraction) -> float:
        lower = values[name, math.floor(position)]
        upper = values[name, math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    quantiles = {
        key: interpolate_quantile(key[0], position)
        for key, position in positions.items()
    }
    return {name: [quantiles.get((name, p)) for p in probabilities] for name in columns}


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    return {
        name: median for name, (median,) in exact_quantiles(df, columns, [0.5]).items()
    }


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and impute nulls with the median, computed only for columns that contain nulls."""
    n_rows, *non_null_counts = df.agg(count("*"), *map(count, columns)).first()
    medians = exact_medians(
        df, [name for name, n in zip(columns, non_null_counts) if n < n_rows]
    )
    double_cols = {name: col(name).cast("double") for name in columns}
    return df.withColumns(
        double_cols
        | {name: coalesce(double_cols[name], double(medians[name])) for name in medians}
    )


def grouped_quantiles(
    value_counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``n`` and the named quantiles per group from a table of each distinct ``value`` and its count ``n``."""
    cumulative_counts = with_running_totals(value_counts, keys, ["value"], ["n"])

    def interpolate_quantile(p: float) -> Column:
        position = (col("n_total") - 1) * p
        lower, upper = (
            F.max(when(col("n_before") <= rank, col("value")))
            for rank in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * F.max(position % 1)

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items()),
    )


def with_quantile_tiers(df: DataFrame, column: str, n_tiers: int = 3) -> DataFrame:
    """Add the zero-based, equal-frequency ``tier`` of ``column`` and its edges ``tier_low`` and ``tier_high``.

    Upper edges are inclusive and duplicate edges are dropped, so equal values always fall in the same tier.
    """
    quantiles = exact_quantiles(
        df, [column], [Fraction(step, n_tiers) for step in range(n_tiers + 1)]
    )[column]
    edges = list(dict.fromkeys(quantiles))
    value = col(column)
    tier = sum(
        ((value > edge).cast("int") for edge in edges[1:-1]), when(value.isNotNull(), 0)
    )
    bounds = array(*map(double, [*edges, edges[-1]]))
    return df.withColumns(
        {
            "tier": tier,
            "tier_low": get(bounds, tier),
            "tier_high": get(bounds, tier + 1),
        }
    )


@dataclass(frozen=True)
class OutlierFences:
    """IQR-based outlier bounds. If the quartiles are missing, no value is within bounds."""

    q1: float | None
    q3: float | None
    reach: float = EXTREME_IQR_MULTIPLIER

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - self.reach * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + self.reach * (self.q3 - self.q1)

    def contain(self, column: str) -> Column:
        """Return whether the value is within the fences (inclusive); false for null."""
        return coalesce(
            col(column).between(double(self.lower), double(self.upper)), lit(False)
        )
