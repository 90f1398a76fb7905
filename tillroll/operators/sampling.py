"""Deterministic sampling, random ordering and train/test splits.

Results depend only on row values and a seed, never on partitioning or input order. Duplicates are treated as
separate rows.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from tillroll import DEFAULT_SEED
from tillroll.functions.hashing import fingerprint, seeded_hash
from tillroll.operators.ranking import with_running_totals
from tillroll.session import get_cluster_parallelism
from tillroll.sources.scratch import materialize

COPIES_PER_TASK = 100_000


def replicate_rows(
    row_counts: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Replicate each row ``count`` times, replacing ``count`` with a zero-based ``copy_no``.

    Large counts are split into chunks and repartitioned, so no single task has to generate all copies of a row.
    """
    last_copy_no = col("count") - 1
    unchunked = row_counts.filter(
        last_copy_no.between(0, copies_per_task - 1)
    ).withColumn("start", lit(0).cast("long"))
    chunked = (
        row_counts.filter(last_copy_no >= copies_per_task)
        .withColumn(
            "start", explode(sequence(lit(0), last_copy_no, lit(copies_per_task)))
        )
        .repartition(
            get_cluster_parallelism(row_counts.sparkSession),
            *row_counts.columns,
            "start",
        )
    )
    copy_numbers = sequence(
        "start", least(col("start") + copies_per_task - 1, last_copy_no)
    )
    return (
        unchunked.unionByName(chunked)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("count", "start")
    )


def sample_rows(df: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer.

    Sampling operates on 128-bit fingerprints, so only the sampled rows are shuffled with all their columns.
    """
    hash_cols = fingerprint(df)
    hashed = df.withColumns(hash_cols)
    candidates = replicate_rows(hashed.groupBy(*hash_cols).count())
    sort_key = seeded_hash(seed, map(col, candidates.columns))
    sampled_counts = materialize(
        candidates.orderBy(sort_key, *candidates.columns)
        .limit(n)
        .groupBy(*hash_cols)
        .count()
    )
    return replicate_rows(
        hashed.join(sampled_counts, list(hash_cols)).distinct()
    ).select(*df.columns)


def number_distinct_rows(
    df: DataFrame,
    seed: int | str = DEFAULT_SEED,
    strata: Sequence[str] = (),
    key: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, a zero-based row number in random order within each stratum.

    Rows must be unique on the ``key`` columns, which default to all columns.
    """
    key_df = df.select(*(key or df.columns))
    # Hash doubles at single precision so floating-point error in a sum does not change the row order.
    values = [
        col(name).cast("float") if dtype == "double" else col(name)
        for name, dtype in key_df.dtypes
    ]
    hashed = df.withColumns({"lot": seeded_hash(seed, values), "one": lit(1)})
    # The hashes are uniform, so their leading bits split each stratum into balanced slices, several per task.
    slice_no = shiftright(
        "lot", 64 - (4 * get_cluster_parallelism(df.sparkSession)).bit_length()
    )
    numbered = with_running_totals(
        hashed, strata, ["lot", *key_df.columns], ["one"], slice_no
    )
    return numbered.select(*df.columns, col("one_before").alias("position"))


def number_rows(
    df: DataFrame, seed: int | str = DEFAULT_SEED, strata: Sequence[str] = ()
) -> DataFrame:
    """Number rows like ``number_distinct_rows``, but allow duplicates and give each its own position."""
    copies = replicate_rows(materialize(df.groupBy(*df.columns).count()))
    return number_distinct_rows(copies, seed, strata).drop("copy_no")


def split_rows(
    df: DataFrame,
    test_share: float = 0.0,
    folds: int = 1,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and, for training rows, a one-based ``fold``.

    Rows are assigned in random order, keeping each stratum's test and fold sizes within one row of their targets.
    """
    test_fraction = Fraction(str(test_share))

    def cumulative_test_count(n: Column) -> Column:
        return floor(n * test_fraction.numerator / test_fraction.denominator)

    position = col("position")
    is_test = cumulative_test_count(position + 1) > cumulative_test_count(position)
    fold = (position - cumulative_test_count(position)) % folds + 1
    return number_rows(df, seed, strata).select(
        *df.columns,
        when(is_test, "test").otherwise("train").alias("split"),
        when(~is_test, fold.cast("int")).alias("fold"),
    )
