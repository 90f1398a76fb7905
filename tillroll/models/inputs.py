"""Feature encoding and partitioning of model inputs."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer, StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from tillroll.models.trees import FeatureLayout
from tillroll.operators.quantiles import build_log_histograms
from tillroll.sources import files

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 500_000

# Values whose relative difference is below this width may fall into the same bin.
_BUCKET_WIDTH = 0.004


@dataclass(frozen=True)
class PredictionTask:
    """A classification or regression task that predicts ``label`` from categorical and numeric columns.

    Set ``few_combinations`` when combinations of categories and bins repeat often enough to be worth pre-aggregating.
    """

    text: tuple[str, ...]
    numbers: tuple[str, ...]
    classify: bool
    few_combinations: bool = False

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.text, *self.numbers)


def index_name(name: str) -> str:
    return f"{name}_index"


def filled_name(name: str) -> str:
    return f"{name}_filled"


def _choose_task_count(df: DataFrame, n_rows: int) -> int:
    return min(
        math.ceil(n_rows / MIN_ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_evenly(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition data that is too large for one task into equal partitions, with the same number per core.

    Scans are partitioned by file size rather than row count, and every pass waits for its largest partition.
    """
    if n_rows <= MAX_ROWS_PER_TASK:
        return df
    parallelism = _choose_task_count(df, n_rows)
    return df.repartition(
        parallelism * math.ceil(n_rows / (parallelism * MAX_ROWS_PER_TASK))
    )


def repartition_for_training(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition into deterministically sorted partitions of bounded size, large enough to amortise task overhead."""
    is_small = n_rows <= MAX_ROWS_PER_TASK
    partitioned_df = (
        df.coalesce(_choose_task_count(df, n_rows))
        if is_small
        else repartition_evenly(df, n_rows)
    )
    return partitioned_df.sortWithinPartitions(*df.columns)


def _compute_bin_edges(buckets: pd.DataFrame, bins: int) -> list[float]:
    """Return the midpoints between buckets, reduced to equal-frequency edges if there are more buckets than bins."""
    midpoints = (buckets.high.to_numpy()[:-1] + buckets.low.to_numpy()[1:]) / 2
    if len(buckets) > bins:
        midpoints = midpoints[
            np.diff((buckets.n.cumsum() - buckets.n / 2) * bins // buckets.n.sum()) > 0
        ]
    return np.unique(midpoints).tolist()


@dataclass(frozen=True)
class InputEncoding:
    """Encodes input columns as numeric features without dropping any rows.

    Every category seen in training gets its own index, however rare; null and unseen values share one extra index.
    Numeric nulls are imputed with the mean. Numeric columns listed in ``edges`` also get a bin index.
    """

    indexer: StringIndexerModel
    n_levels: dict[str, int]
    means: dict[str, float]
    edges: dict[str, list[float]]

    @property
    def inputs(self) -> list[str]:
        """The input column names, in the feature order used by tree models."""
        return [*self.n_levels, *self.means]

    @property
    def layout(self) -> FeatureLayout:
        n_splits = [
            *self.n_levels.values(),
            *(len(self.edges[name]) or 1 for name in self.means),
        ]
        return FeatureLayout(np.array(n_splits) + 1, len(self.n_levels))

    @property
    def indexes(self) -> Column:
        """An array column holding all feature indexes of an encoded row."""
        return array(*(col(index_name(name)).cast("int") for name in self.inputs))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add feature index columns and, for linear models, imputed numeric columns. Supports streaming DataFrames."""
        imputed_cols = {
            filled_name(name): coalesce(name, lit(mean))
            for name, mean in self.means.items()
        }
        encoded_df = self.indexer.transform(df.withColumns(imputed_cols))
        if self.edges:
            encoded_df = Bucketizer(
                splitsArray=[
                    [-math.inf, *(edges or [0.0]), math.inf]
                    for edges in self.edges.values()
                ],
                inputCols=list(map(filled_name, self.edges)),
                outputCols=list(map(index_name, self.edges)),
            ).transform(encoded_df)
        # Trees must treat categories as unordered and bins as ordered, which Spark ML reads from this metadata.
        ml_attrs = {
            index_name(name): {"type": "numeric"}
            for name in [*self.n_levels, *self.edges]
        }
        ml_attrs |= {
            index_name(name): {"type": "nominal", "num_vals": n + 1}
            for name, n in self.n_levels.items()
            if n
        }
        index_cols = (
            col(name).alias(name, metadata={"ml_attr": ml_attr})
            for name, ml_attr in ml_attrs.items()
        )
        return encoded_df.select(*df.columns, *index_cols, *imputed_cols)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.indexer.save(f"{folder}/levels")
        summary = {"n_levels": self.n_levels, "means": self.means, "edges": self.edges}
        files.write_json(spark, f"{folder}/encoding.json", summary)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "InputEncoding":
        return cls(
            StringIndexerModel.load(f"{folder}/levels"),
            **files.read_json(spark, f"{folder}/encoding.json"),
        )


class InputProfile:
    """The categories and numeric histograms of a dataset, used to build encodings without rescanning it."""

    def __init__(self, examples: DataFrame, task: PredictionTask):
        text = list(task.text)
        self._numbers = task.numbers
        indexer = StringIndexer(
            inputCols=text,
            outputCols=list(map(index_name, text)),
            stringOrderType="alphabetAsc",
        )
        # Deduplicate first: the indexer deserialises every input row, and alphabetical ordering needs no counts.
        self._indexer = indexer.setHandleInvalid("keep").fit(
            examples.select(*text).distinct()
        )
        self._n_levels = dict(
            zip(text, map(len, self._indexer.labelsArray), strict=True)
        )
        self._buckets = build_log_histograms(examples, task.numbers, _BUCKET_WIDTH)

    def encoding(self, bins: int | None = None) -> InputEncoding:
        """Build an encoding with up to ``bins`` bins per numeric column, or without binning if ``bins`` is omitted."""
        means = dict.fromkeys(self._numbers, 0.0)
        edges = {name: [] for name in self._numbers if bins}
        for name, buckets in self._buckets.items():
            means[name] = float(
                np.average((buckets.low + buckets.high) / 2, weights=buckets.n)
            )
            if bins:
                edges[name] = _compute_bin_edges(buckets, bins)
        return InputEncoding(self._indexer, self._n_levels, means, edges)
