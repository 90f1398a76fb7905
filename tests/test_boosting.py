import tracemalloc
from dataclasses import replace
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit
from tillroll.models import boosting, peers
from tillroll.models.inputs import PredictionTask
from tillroll.models.learners import BoostedTrees, TrainingSet, fit
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize

PROBLEM = PredictionTask(text=("colour",), numbers=("size", "age"), classify=False)
BOOSTING = BoostedTrees(rounds=7, depth=3, rate=0.3, min_leaf_rows=40)


@pytest.fixture(scope="module")
def examples(spark):
    rng, n_rows = np.random.default_rng(2), 4000
    pdf = pd.DataFrame(
        {
            "colour": rng.choice([*"abcdefg", None], n_rows),
            "size": rng.uniform(-3, 3, n_rows),
        }
    )
    pdf["age"] = rng.normal(0, 1, n_rows)
    pdf["label"] = (
        pdf["size"] * pdf.colour.isin(["b", "d", "e"])
        + pdf.age
        + rng.normal(0, 2, n_rows)
    )
    return materialize(spark.createDataFrame(pdf).repartition(16))


def count_spark_jobs(spark, action):
    tracker = spark.sparkContext.statusTracker()
    previous_job_id = max(tracker.getJobIdsForGroup())
    action()
    return max(tracker.getJobIdsForGroup()) - previous_job_id


def test_small_table_fit_avoids_spark_job_per_round(spark, examples):
    training_set = TrainingSet.of(examples, PROBLEM)

    assert (
        count_spark_jobs(spark, lambda: training_set.fit(replace(BOOSTING, rounds=30)))
        < 10
    )


@pytest.mark.parametrize("collected_parts", [32, 1])
def test_distributed_fit_matches_single_task_without_leaking_storage(
    spark, examples, monkeypatch, collected_parts
):
    def get_stored_rdds():
        checkpoints = Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob(
            "rdd-*"
        )
        return {*checkpoints, *spark.sparkContext._jsc.getPersistentRDDs()}

    single_task_model = fit(examples, PROBLEM, BOOSTING)
    rdds_before = get_stored_rdds()
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 1500)
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 400)
    monkeypatch.setattr(boosting, "MAX_COLLECTED_PARTS", collected_parts)

    distributed_model = fit(examples, PROBLEM, BOOSTING)

    assert (
        distributed_model.predict(examples).collect()
        == single_task_model.predict(examples).collect()
    )
    assert get_stored_rdds() <= rdds_before


def test_multi_partition_fit_avoids_spark_job_per_round(spark, examples, monkeypatch):
    training_set = TrainingSet.of(examples, PROBLEM)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 2000)

    assert count_spark_jobs(spark, lambda: training_set.fit(BOOSTING)) < 10


@pytest.mark.parametrize(
    ("module", "limit"),
    [
        (peers, "TRIAL_SECONDS"),
        (boosting, "MAX_HELD_BYTES"),
        (boosting, "MAX_NODES_BY_CODE"),
        (boosting, "MAX_MATCHED_NODES"),
    ],
)
def test_model_is_unchanged_when_limit_is_exceeded(
    examples, monkeypatch, module, limit
):
    training_set = TrainingSet.of(examples, PROBLEM)
    baseline = training_set.fit(BOOSTING).predictor
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 2000)
    monkeypatch.setattr(module, limit, 0)

    np.testing.assert_equal(training_set.fit(BOOSTING).predictor.trees, baseline.trees)


@pytest.mark.parametrize("limit", ["MAX_NODES_BY_CODE", "MAX_MATCHED_NODES"])
def test_job_per_level_fallback_fits_same_model_when_limit_is_exceeded(
    examples, monkeypatch, limit
):
    training_set = TrainingSet.of(examples, PROBLEM)
    learner = replace(BOOSTING, rounds=2)
    baseline = training_set.fit(learner).predictor
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 2000)
    monkeypatch.setattr(boosting, "MAX_HELD_BYTES", 0)
    monkeypatch.setattr(boosting, limit, 0)

    np.testing.assert_equal(training_set.fit(learner).predictor.trees, baseline.trees)


def test_standalone_fit_uses_idle_cores_for_split_search_without_changing_trees(
    spark, examples, monkeypatch
):
    training_set = TrainingSet.of(examples, PROBLEM)
    learner = replace(BOOSTING, depth=6)
    baseline = training_set.fit(learner).predictor
    task_counts = []
    original_example_blocks = boosting.example_blocks
    monkeypatch.setattr(boosting, "ROWS_PER_SPARE_CORE", 2000)
    monkeypatch.setattr(boosting, "MIN_SHARED_NODES", 1)
    monkeypatch.setattr(
        boosting,
        "example_blocks",
        lambda *args: task_counts.append(args[3]) or original_example_blocks(*args),
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)

    models = [
        training_set.fit(learner),
        *run_concurrently(spark, [partial(training_set.fit, learner)] * 2),
    ]

    assert task_counts == [2, 1, 1]
    for model in models:
        np.testing.assert_equal(model.predictor.trees, baseline.trees)


def test_leaf_sums_accumulate_in_place(examples):
    predictor = fit(examples, PROBLEM, BOOSTING).predictor
    n_rows = 65_000
    indexes = pa.array(
        np.random.default_rng(3).integers(predictor.widths, size=(n_rows, 3)).tolist()
    )
    sum_leaf_values = predictor.leaf_sums(
        lambda tree: tree.value[:, None].repeat(16, axis=1)
    )

    tracemalloc.start()
    totals, (_, peak_bytes) = sum_leaf_values(indexes), tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < 1.5 * totals.nbytes
    assert np.array_equal(
        totals[-7000:, 15],
        predictor.leaf_sums(lambda tree: tree.value)(indexes[-7000:]),
    )


def test_partition_is_split_into_blocks_by_row_count(spark, monkeypatch):
    df = spark.range(4000, numPartitions=16).select(
        array(col("id") % 5), lit(0.5), lit(1.0)
    )
    monkeypatch.setattr(boosting, "ROWS_PER_BLOCK", 500)

    blocks = boosting.example_blocks(
        df.toDF("indexes", "label", "weight"), np.array([5]), False, 1
    )

    assert [len(block["error"]) for block in blocks.collect()] == [500] * 8
