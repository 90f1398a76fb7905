"""Spark k-means with multiple random initialisations on the full dataset."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.ml.feature import VectorAssembler
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    inline,
    lit,
    struct,
    transform,
)

from tillroll import DEFAULT_SEED
from tillroll.functions.columns import collection_literal
from tillroll.functions.statistics import squared_distance
from tillroll.models.inputs import repartition_for_training
from tillroll.session import run_concurrently
from tillroll.sources.scratch import checkpoint_dataframe

N_STARTS = 10
MAX_ITERATIONS = 300
# A run has converged when no centre moves further than this many standard deviations.
TOLERANCE = 3e-3


def _find_nearest_centre(columns: Sequence[str], centres: list[list[float]]) -> Column:
    point = [col(name) for name in columns]

    def build_candidate(centre: Column, cluster: Column) -> Column:
        squared_dist = squared_distance(
            point, [centre[axis] for axis in range(len(point))]
        )
        return struct(squared_dist.alias("squared_distance"), cluster.alias("cluster"))

    return array_min(
        transform(collection_literal(centres, "array<array<double>>"), build_candidate)
    )


@dataclass(frozen=True)
class Clustering:
    """Cluster centres over ``columns`` in ascending order, with the cluster sizes and inertia on the training data."""

    columns: list[str]
    centres: list[list[float]]
    sizes: list[int]
    inertia: float

    def nearest(self) -> Column:
        """Return the nearest centre's ``squared_distance`` and ``cluster`` as a struct; ties go to the lowest index."""
        return _find_nearest_centre(self.columns, self.centres)


def _to_vector_rdd(df: DataFrame) -> JavaObject:
    """Convert the points to the JVM vector RDD that Spark's k-means expects, so that all runs can share it.

    The PySpark APIs repeat this conversion for every run, either from rows on every pass or from Python objects.
    """
    features_df = (
        VectorAssembler(inputCols=df.columns, outputCol="features")
        .transform(df)
        .select("features")
    )
    matrix = RowMatrix(
        MLUtils.convertVectorColumnsFromML(checkpoint_dataframe(features_df))
    )
    return matrix._java_matrix_wrapper._java_model.rows()


def _fit_single_run(
    spark: SparkSession, vectors: JavaObject, k: int, seed: int
) -> tuple[float, list[list[float]]]:
    kmeans = spark.sparkContext._gateway.jvm.org.apache.spark.mllib.clustering.KMeans()
    model = (
        kmeans.setK(k)
        .setSeed(seed)
        .setMaxIterations(MAX_ITERATIONS)
        .setEpsilon(TOLERANCE)
        .run(vectors)
    )
    return model.trainingCost(), sorted(
        list(centre.toArray()) for centre in model.clusterCenters()
    )


def _evaluate_clusterings(
    df: DataFrame, centres_by_k: dict[int, list[list[float]]]
) -> dict[int, Clustering]:
    """Compute cluster sizes and inertia for every k in one scan; Spark's own cost predates the final centre update."""
    nearest = array(
        *(
            _find_nearest_centre(df.columns, centres).withField("k", lit(k))
            for k, centres in centres_by_k.items()
        )
    )
    stats_df = (
        df.select(inline(nearest))
        .groupBy("k", "cluster")
        .agg(count("*"), F.sum("squared_distance"))
    )
    cluster_stats = sorted(stats_df.collect())

    def build_clustering(k: int) -> Clustering:
        _, clusters, sizes, costs = zip(*(row for row in cluster_stats if row.k == k))
        return Clustering(
            df.columns,
            [centres_by_k[k][cluster] for cluster in clusters],
            list(sizes),
            sum(costs),
        )

    return {k: build_clustering(k) for k in centres_by_k}


def fit_kmeans(
    df: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    starts: int = N_STARTS,
    seed: int = DEFAULT_SEED,
) -> dict[int, Clustering]:
    """For each k, cluster the standardised ``columns`` and return the lowest-cost result of ``starts`` full runs.

    Input with fewer than k distinct points yields fewer centres, and empty input yields none.
    """
    df = df.select(*columns)
    n_points = df.count()
    if not n_points:
        return {k: Clustering(df.columns, [], [], 0.0) for k in k_values}
    spark = df.sparkSession
    vectors = _to_vector_rdd(repartition_for_training(df, n_points)).cache()
    try:
        fit_jobs = (
            partial(_fit_single_run, spark, vectors, k, seed + run)
            for k in k_values
            for run in range(starts)
        )
        runs = run_concurrently(spark, fit_jobs)
    finally:
        vectors.unpersist(False)
    return _evaluate_clusterings(
        df,
        {
            k: min(runs[i * starts : (i + 1) * starts])[1]
            for i, k in enumerate(k_values)
        },
    )
