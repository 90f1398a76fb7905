"""Aggregate groups of points into grid cells. The cell count levels off as the number of points grows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    floor,
    sqrt,
    try_divide,
    var_pop,
)

from tillroll.sources.scratch import materialize


def aggregate_grid_cells(
    points_df: DataFrame, columns: Sequence[str], keys: Sequence[str], step: float
) -> DataFrame:
    """Return the point count ``n``, ``variance`` and column means for each grid cell, grouped by ``keys``.

    Near a group's centroid, the cell width is ``step`` times the group's mean radius. Cells widen with distance from
    the centroid, so outliers neither reduce the resolution for the bulk of the data nor add many cells.
    """
    keys = list(keys)
    centroids_df = materialize(
        points_df.groupBy(*keys).agg(array(*map(avg, columns)).alias("middle"))
    )
    joined_df = points_df.join(centroids_df, keys)
    offsets = [col(name) - col("middle")[axis] for axis, name in enumerate(columns)]
    radii_df = joined_df.groupBy(*keys).agg(
        avg(sqrt(sum(offset * offset for offset in offsets))).alias("radius")
    )
    cell_coords = array(
        *(floor(asinh(try_divide(offset, "radius")) / step) for offset in offsets)
    )
    cells = joined_df.join(materialize(radii_df), keys).groupBy(
        *keys, cell_coords.alias("place")
    )
    means = (avg(name).alias(name) for name in columns)
    return cells.agg(
        count("*").alias("n"), sum(map(var_pop, columns)).alias("variance"), *means
    ).drop("place")
