"""Jobs that predict a customer's segment and lifetime profit from their first order line."""

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit

from tillroll import DEFAULT_SEED
from tillroll.functions.columns import collection_literal
from tillroll.models.inputs import PredictionTask
from tillroll.models.learners import (
    BoostedTrees,
    Learner,
    Linear,
    RandomForest,
    TrainingSet,
    predict_one_versus_rest,
)
from tillroll.models.selection import (
    assign_splits_and_folds,
    get_test_split,
    get_train_split,
)
from tillroll.operators.customers import (
    FIRST_LINE_NUMERIC_COLUMNS,
    FIRST_LINE_CATEGORICAL_COLUMNS,
    get_first_purchases,
)
from tillroll.operators.metrics import classification_report, regression_report
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import publish_csv_report, read_table

SEGMENT_PROBLEM = PredictionTask(
    FIRST_LINE_CATEGORICAL_COLUMNS, FIRST_LINE_NUMERIC_COLUMNS, classify=True
)
LIFETIME_PROFIT_PROBLEM = replace(SEGMENT_PROBLEM, classify=False)
TEST_FRACTION = 0.2

# A single order line is a weak predictor of lifetime outcomes, so keep the trees shallow to avoid overfitting.
_SHALLOW_BOOSTING = BoostedTrees(rounds=10, depth=3, rate=0.2)
SEGMENT_LEARNERS = {
    "logistic_regression": Linear(),
    "random_forest": RandomForest(depth=7),
    "boosted_trees": _SHALLOW_BOOSTING,
}
PROFIT_LEARNERS = {
    "linear_regression": Linear(),
    "lasso": Linear(lasso=0.01),
    "boosted_trees": _SHALLOW_BOOSTING,
}


def _predict_per_model(
    spark: SparkSession,
    learners: Mapping[str, Learner],
    predict: Callable[[Learner], DataFrame],
) -> DataFrame:
    """Run ``predict`` concurrently for each learner and union the results, tagged with ``model_name``."""

    def run_model(name: str) -> DataFrame:
        return materialize(
            predict(learners[name]).select(lit(name).alias("model_name"), "*")
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, (partial(run_model, name) for name in learners)),
    )


def predict_segments(
    spark: SparkSession,
    history_path: str,
    labels_path: str,
    report_path: str,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict each labelled customer's segment with three model types and publish test-set metrics."""
    labels = read_table(spark, labels_path).select(
        "customer_id", col("segment_label").alias("label")
    )
    examples = get_first_purchases(read_table(spark, history_path)).join(
        labels, "customer_id"
    )
    examples = examples.select("customer_id", "label", *SEGMENT_PROBLEM.inputs)
    split_examples = assign_splits_and_folds(
        examples, SEGMENT_PROBLEM, TEST_FRACTION, seed=seed
    )

    classes = sorted(
        row.label
        for row in get_train_split(split_examples).select("label").distinct().collect()
    )
    # Spark ML requires contiguous class indices starting at 0.
    class_labels = collection_literal(classes, "array<int>")
    class_index = array_position(class_labels, col("label")) - 1
    indexed = split_examples.withColumns(
        {"segment_label": col("label"), "label": class_index}
    )
    training_set = TrainingSet.of(get_train_split(indexed), SEGMENT_PROBLEM, seed)

    def predict(learner: Learner) -> DataFrame:
        if isinstance(learner, BoostedTrees):
            predicted = predict_one_versus_rest(training_set, learner, indexed)
        else:
            predicted = training_set.fit(learner).predict(indexed)
        predicted_label = get(class_labels, "prediction").alias("prediction")
        return predicted.select(
            "customer_id", col("segment_label").alias("label"), "split", predicted_label
        )

    predictions = _predict_per_model(spark, SEGMENT_LEARNERS, predict)
    publish_csv_report(
        classification_report(get_test_split(predictions), ["model_name"], classes),
        report_path,
    )
    return predictions.withColumnsRenamed(
        {"label": "segment_label", "prediction": "predicted_label"}
    )


def predict_lifetime_profit(
    spark: SparkSession,
    history_path: str,
    report_path: str,
    *,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict each customer's lifetime profit with three model types and publish test-set metrics."""
    examples = get_first_purchases(read_table(spark, history_path)).select(
        "customer_id",
        col("lifetime_profit").alias("label"),
        *LIFETIME_PROFIT_PROBLEM.inputs
    )
    split_examples = assign_splits_and_folds(
        examples, LIFETIME_PROFIT_PROBLEM, TEST_FRACTION, seed=seed
    )
    training_set = TrainingSet.of(
        get_train_split(split_examples), LIFETIME_PROFIT_PROBLEM, seed
    )

    def predict(learner: Learner) -> DataFrame:
        return (
            training_set.fit(learner)
            .predict(split_examples)
            .select("customer_id", "label", "split", "prediction")
        )

    predictions = _predict_per_model(spark, PROFIT_LEARNERS, predict)
    publish_csv_report(
        regression_report(get_test_split(predictions), ["model_name"]), report_path
    )
    return predictions.withColumnsRenamed(
        {"label": "lifetime_profit", "prediction": "predicted_profit"}
    )
