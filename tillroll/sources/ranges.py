"""Versioned tables range-partitioned by ID, so that a new version rewrites only the ranges that change.

Each version's manifest lists the directory of every range. Unchanged ranges point to directories in earlier versions.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from tillroll.sources import files, versions

MANIFEST_FILE = "_ranges.json"
ROWS_PER_RANGE = 10_000_000

_RANGE_NO_COLUMN = "range_no"


class IdRange(NamedTuple):
    """A partition covering IDs from ``low`` up to the next range's lower bound.

    ``folder`` is relative to the table path, or None if the range is empty.
    """

    low: float
    folder: str | None


def _with_range_no(df: DataFrame, key: str, lower_bounds: list[float]) -> DataFrame:
    if len(lower_bounds) < 2:
        return df.withColumn(_RANGE_NO_COLUMN, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *lower_bounds[1:], math.inf],
        inputCol=key,
        outputCol=_RANGE_NO_COLUMN,
    )
    return bucketizer.transform(df).withColumn(
        _RANGE_NO_COLUMN, zeroifnull(_RANGE_NO_COLUMN).cast("int")
    )


def _split_oversized_ranges(
    ids_df: DataFrame, lower_bounds: list[float], rows_per_range: int
) -> list[float]:
    """Return the lower bounds, adding split points for ranges with at least twice ``rows_per_range`` rows."""
    (key,), split_points = ids_df.columns, set(lower_bounds)
    bucketed_df = _with_range_no(ids_df, key, lower_bounds)
    for range_no, n_rows in bucketed_df.groupBy(_RANGE_NO_COLUMN).count().collect():
        if (n_subranges := n_rows // rows_per_range) > 1:
            probabilities = [i / n_subranges for i in range(1, n_subranges)]
            split_points.update(
                bucketed_df.filter(col(_RANGE_NO_COLUMN) == range_no).approxQuantile(
                    key, probabilities, 0.1 / n_subranges
                )
            )
    return sorted(split_points)


@dataclass(frozen=True)
class RangedTable:
    """A table at ``path``, partitioned into ascending ranges of ``key``.

    ``columns`` is the schema as a DDL string. A new table has a single empty range.
    """

    spark: SparkSession
    path: str
    key: str
    columns: str
    ranges: tuple[IdRange, ...] = (IdRange(float(-(2**63)), None),)

    @classmethod
    def of_version(cls, spark: SparkSession, version_dir: str) -> "RangedTable | None":
        """Load the table from a version directory's manifest, or return None if there is no manifest."""
        if files.is_file(spark, version_dir) or not files.exists(
            spark, f"{version_dir}/{MANIFEST_FILE}"
        ):
            return None
        manifest = files.read_json(spark, f"{version_dir}/{MANIFEST_FILE}")
        ranges = tuple(IdRange(*entry) for entry in manifest["ranges"])
        return cls(
            spark,
            version_dir.rstrip("/").rpartition("/")[0],
            manifest["key"],
            manifest["columns"],
            ranges,
        )

    def read(self, ranges: set[IdRange] | None = None) -> DataFrame:
        """Read the given ranges, or the whole table by default."""
        range_dirs = [
            id_range.folder
            for id_range in self.ranges
            if id_range.folder and (ranges is None or id_range in ranges)
        ]
        return self.spark.read.schema(self.columns).parquet(
            *(f"{self.path}/{range_dir}" for range_dir in range_dirs)
        )

    def touched_by(self, df: DataFrame) -> set[IdRange]:
        """Return the ranges that the IDs in ``df`` fall into."""
        bucketed_df = _with_range_no(
            df.select(self.key), self.key, [id_range.low for id_range in self.ranges]
        )
        return {
            self.ranges[range_no]
            for (range_no,) in bucketed_df.select(_RANGE_NO_COLUMN).distinct().collect()
        }

    def replace(
        self,
        ranges: set[IdRange],
        df: DataFrame,
        ids_df: DataFrame,
        rows_per_range: int = ROWS_PER_RANGE,
    ) -> DataFrame:
        """Publish a version that replaces ``ranges`` with ``df``, and return a scan of the written rows.

        ``ids_df`` is a single column with approximately the same IDs as ``df``. It is used to split oversized
        ranges because it is cheaper to read.
        """
        lower_bounds = _split_oversized_ranges(
            ids_df, sorted(id_range.low for id_range in ranges), rows_per_range
        )
        with versions.new_version(self.spark, self.path) as version_dir:
            bucketed_df = _with_range_no(df, self.key, lower_bounds)
            rebalanced_df = (
                bucketed_df.hint("rebalance", _RANGE_NO_COLUMN)
                if len(lower_bounds) > 1
                else bucketed_df
            )
            rebalanced_df.write.partitionBy(_RANGE_NO_COLUMN).parquet(version_dir)
            partition_paths = files.glob_paths(
                self.spark, f"{version_dir}/{_RANGE_NO_COLUMN}=*"
            )
            range_dirs = {
                int(path.rpartition("=")[2]): "/".join(path.split("/")[-2:])
                for path in partition_paths
            }
            new_ranges = {
                IdRange(low, range_dirs.get(range_no))
                for range_no, low in enumerate(lower_bounds)
            }
            manifest = {
                "key": self.key,
                "columns": self.columns,
                "ranges": sorted((set(self.ranges) - ranges) | new_ranges),
            }
            files.write_json(self.spark, f"{version_dir}/{MANIFEST_FILE}", manifest)
        return (
            self.spark.read.schema(df.schema).parquet(version_dir).select(*df.columns)
        )
