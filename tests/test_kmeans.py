import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from tillroll.models.kmeans import MAX_ITERATIONS, TOLERANCE, fit_kmeans
from tillroll.sources.scratch import checkpoint_dataframe


def run_with_job_count(spark, action):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    return action(), scheduler.numTotalJobs() - jobs_before


def test_kmeans_matches_spark_ml_and_restart_uses_fewer_jobs_than_separate_fit(spark):
    points = spark.createDataFrame(
        pd.DataFrame(np.random.default_rng(1).normal(size=(40, 2)), columns=["x", "y"])
    )
    sorted_df = points.coalesce(1).sortWithinPartitions("x", "y")
    vectors = checkpoint_dataframe(
        VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(sorted_df)
    )
    estimator = KMeans(k=3, seed=2, maxIter=MAX_ITERATIONS, tol=TOLERANCE)

    baseline, baseline_jobs = run_with_job_count(spark, lambda: estimator.fit(vectors))
    actual = fit_kmeans(points, ["x", "y"], [3], starts=1, seed=2)
    _, one_start_jobs = run_with_job_count(
        spark, lambda: fit_kmeans(points, ["x", "y"], [3], starts=1, seed=1)
    )
    _, two_start_jobs = run_with_job_count(
        spark, lambda: fit_kmeans(points, ["x", "y"], [3], starts=2, seed=1)
    )

    assert np.array(actual[3].centres) == pytest.approx(
        np.array(sorted(map(list, baseline.clusterCenters())))
    )
    assert two_start_jobs - one_start_jobs < baseline_jobs
