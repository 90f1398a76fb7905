"""Top-k selection and running totals that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from tillroll.sources.scratch import materialize

_SLICE_BITS = 15


def get_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with ``rank_no`` as the first column. Each task keeps only its local top ``k``."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with ``rank_no``. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
    slice_no: Column | None = None,
) -> DataFrame:
    """Add the per-group exclusive running sum ``<name>_before`` and total ``<name>_total`` for each count column.

    Each group is split into ordered slices. Running sums are computed within each slice, and only the slice totals
    are combined in a single task. Pass ``slice_no`` if a balanced, order-preserving split is known; otherwise it is
    derived by range partitioning. The keys must not be null.
    """
    if slice_no is None:
        # Range boundaries are sampled, so materialize the slices before two branches of the plan depend on them.
        # Use many slices per range; a few large ones would collide and cause skew when they are hash partitioned.
        ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
            *keys, *order_by
        )
        sliced = materialize(
            ordered.withColumn(
                "slice_no", shiftright(monotonically_increasing_id(), _SLICE_BITS)
            )
        )
    else:
        sliced = df.withColumn("slice_no", slice_no)

    slice_key = [*keys, "slice_no"]
    group_window = Window.partitionBy(*keys)
    slice_sums = sliced.groupBy(*slice_key).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = slice_sums.select(
        *slice_key,
        *(
            _exclusive_running_sum(name, group_window.orderBy("slice_no")).alias(
                f"{name}_before"
            )
            for name in count_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols),
    )
    slice_window = Window.partitionBy(*slice_key).orderBy(*order_by)
    running_sums = {
        f"{name}_before": col(f"{name}_before")
        + _exclusive_running_sum(name, slice_window)
        for name in count_cols
    }
    return sliced.join(offsets, slice_key).withColumns(running_sums).drop("slice_no")
