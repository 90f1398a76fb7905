from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, to_pandas
from tillroll.models import boosting, learners
from tillroll.models.inputs import PredictionTask
from tillroll.models.learners import Model, RandomForest, fit
from tillroll.sources.scratch import materialize

PROBLEM = PredictionTask(
    text=("colour",), numbers=("size",), classify=True, few_combinations=True
)
FOREST = RandomForest(trees=30, depth=6)
N_EXAMPLES = 20_000


@pytest.fixture(scope="module")
def examples(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {
            "colour": rng.choice([*"abc"], N_EXAMPLES),
            "size": rng.integers(4, size=N_EXAMPLES),
        }
    )
    pdf["label"] = (
        rng.random(N_EXAMPLES) < 0.2 * pdf["size"] + 0.4 * (pdf.colour == "b")
    ).astype(int)
    return materialize(spark.createDataFrame(pdf))


def test_large_forest_trains_on_grouped_rows_and_matches_spark_ml(
    spark, examples, monkeypatch, tmp_path
):
    features_df = materialize(examples.select(*PROBLEM.inputs).distinct())
    expected = to_pandas(
        fit(examples, PROBLEM, FOREST).predict(features_df).orderBy(*PROBLEM.inputs)
    )
    monkeypatch.setattr(learners, "MAX_ROWS_PER_TASK", 1000)
    monkeypatch.delattr(learners.TrainingSet, "vector_table")

    model = fit(examples, PROBLEM, FOREST)

    actual = to_pandas(model.predict(features_df).orderBy(*PROBLEM.inputs))
    assert actual.probability.to_numpy() == pytest.approx(
        expected.probability.to_numpy(), abs=0.01
    )
    assert (
        actual.prediction.tolist() == expected.prediction.tolist()
        and actual.probability.between(0, 1).all()
    )
    model.save(spark, str(tmp_path))
    assert_same_rows(
        Model.load(spark, str(tmp_path)).predict(features_df),
        model.predict(features_df),
    )


def test_trees_match_row_level_bootstrap_variance_and_subsample_features(
    examples, monkeypatch
):
    monkeypatch.setattr(learners, "MAX_ROWS_PER_TASK", 1000)

    trees = fit(
        examples, PROBLEM, RandomForest(trees=400, depth=1, input_share=0.5)
    ).predictor.trees

    assert np.std([400 * tree.value[0] for tree in trees]) == pytest.approx(
        N_EXAMPLES**-0.5, rel=0.15
    )
    assert np.mean([tree.feature[0] for tree in trees]) == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize("limit", ["MIN_SHARED_NODES", "MAX_HELD_BYTES"])
def test_forest_is_independent_of_partitioning(examples, monkeypatch, limit):
    monkeypatch.setattr(learners, "MAX_ROWS_PER_TASK", 1000)
    learner = replace(FOREST, trees=2, depth=3, input_share=0.5)
    single_task_forest = fit(examples, PROBLEM, learner).predictor
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 12)
    monkeypatch.setattr(boosting, limit, 0)

    np.testing.assert_equal(
        fit(examples.repartition(5), PROBLEM, learner).predictor.trees,
        single_task_forest.trees,
    )
