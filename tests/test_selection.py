from dataclasses import replace

from pyspark.sql.functions import col, lit, nullif, when

from tillroll.models.inputs import PredictionTask
from tillroll.models.learners import BoostedTrees, Model, RandomForest
from tillroll.models.selection import CrossValidation, assign_splits_and_folds
from tillroll.operators.metrics import weighted_f1

PROBLEM = PredictionTask(
    text=("colour",), numbers=("size",), classify=True, few_combinations=True
)
LEARNERS = {
    "boosted": BoostedTrees(rounds=2, depth=2, bins=3),
    "forest": RandomForest(trees=2, depth=2),
}


def test_trees_predict_once_per_feature_combination_and_match_per_row_metrics(
    spark, monkeypatch
):
    idx = col("id")
    colour = when(idx % 3 == 0, "red").when(idx % 7 > 0, "blue")
    size = nullif(idx % 5, lit(0)).cast("double")
    label = ((idx % 5 > 2) | (idx % 11 == 0)).cast("int")
    labelled_df = (
        spark.range(2000).select(label, colour, size).toDF("label", *PROBLEM.inputs)
    )
    folds_df = assign_splits_and_folds(labelled_df, PROBLEM, folds=2)
    expected = CrossValidation(
        folds_df, replace(PROBLEM, few_combinations=False), 2
    ).compare(LEARNERS, weighted_f1())
    row_counts = []
    original_predict = Model.predict_encoded

    def predict_spy(model, encoded_df, passthrough_cols):
        row_counts.append(encoded_df.count())
        return original_predict(model, encoded_df, passthrough_cols)

    monkeypatch.setattr(Model, "predict_encoded", predict_spy)

    assert (
        CrossValidation(folds_df, PROBLEM, 2).compare(LEARNERS, weighted_f1())
        == expected
    )
    assert len(row_counts) == 4 and max(row_counts) <= 2 * 3 * 5
