"""Statistical formulas as column expressions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    exp,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    try_divide,
    when,
)

MIN_P_VALUE = 1e-300

# erfc uses a power series below this limit and a continued fraction above it. With this many terms, both converge to
# double precision (Abramowitz and Stegun, 7.1.6 and 7.1.14).
_ERFC_SERIES_LIMIT = 2.0
_ERFC_TERMS = 80


def is_non_constant(value: Column) -> Column:
    """Return an aggregate that checks for at least two distinct values.

    Variance is unreliable here: merging partial aggregates can leave it above 0 for a constant column.
    """
    return coalesce(F.min(value) < F.max(value), lit(False))


def mask_unpaired(value: Column, other: Column) -> Column:
    """Return ``value`` where ``other`` is not null, and null otherwise."""
    return when(other.isNotNull(), value)


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation aggregate over non-null pairs; null, not an error, if either is constant."""
    correlation = try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))
    return when(
        is_non_constant(mask_unpaired(x, y)) & is_non_constant(mask_unpaired(y, x)),
        correlation,
    )


def yates_chi_square(
    both: Column, only_a: Column, only_b: Column, neither: Column
) -> Column:
    """Compute the continuity-corrected chi-square statistic of a 2x2 table, or null if a marginal total is zero."""
    a, b, c, d = (count.cast("double") for count in (both, only_a, only_b, neither))
    n = a + b + c + d
    corrected_diff = greatest(lit(0.0), F.abs(a * d - b * c) - n / 2)
    return try_divide(
        n * corrected_diff * corrected_diff, (a + b) * (c + d) * (a + c) * (b + d)
    )


def erfc(x: Column) -> Column:
    """Compute the complementary error function for ``x >= 0``, accurate far into the tail."""
    terms = sequence(lit(_ERFC_TERMS), lit(1))
    scale = exp(-x * x) / math.sqrt(math.pi)
    series = aggregate(
        terms, lit(1.0), lambda acc, k: 1 + acc * 2 * x * x / (2 * k + 1)
    )
    fraction = aggregate(terms, x, lambda acc, k: x + k / 2 / acc)
    return when(x < _ERFC_SERIES_LIMIT, 1 - 2 * x * scale * series).otherwise(
        scale / fraction
    )


def chi_square_p_value(statistic: Column) -> Column:
    """Compute the upper-tail probability for one degree of freedom; values below ``MIN_P_VALUE`` become 0."""
    p_value = erfc(sqrt(statistic / 2))
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def squared_distance(
    point: Sequence[Column], other: Sequence[Column | float]
) -> Column:
    diffs = [a - b for a, b in zip(point, other, strict=True)]
    return sum(diff * diff for diff in diffs)
