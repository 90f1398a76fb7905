"""Hash-based pseudorandom values derived from row values and a seed, deterministic across retries and file layouts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def _null_safe_hash_inputs(columns: Iterable[Column]) -> list[Column]:
    """Add a null indicator after each column, because Spark's hash functions skip nulls."""
    return [expr for column in columns for expr in (column, isnull(column))]


def seeded_hash(seed: int | str, columns: Iterable[Column]) -> Column:
    """Return a seeded, null-safe 64-bit hash of the columns."""
    return xxhash64(lit(str(seed)), *_null_safe_hash_inputs(columns))


def fingerprint(df: DataFrame) -> dict[str, Column]:
    """Return two 64-bit row hashes to shuffle instead of the full row.

    Across a trillion distinct rows, the probability of any collision on both hashes is about one in 10^15.
    """
    hash_inputs = _null_safe_hash_inputs(map(col, df.columns))
    return {
        name: xxhash64(lit(name), *hash_inputs)
        for name in ("fingerprint_1", "fingerprint_2")
    }


def uniform(seed: int | str, key: Column) -> Column:
    """Return a uniform pseudorandom value in [0, 1), determined by the seed and key."""
    return shiftrightunsigned(seeded_hash(seed, [key]), 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
