"""Evaluation metrics for classification and regression models.

Metrics are computed per group from the ground-truth ``label`` and a ``prediction`` (or ``probability``) column.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from tillroll.functions.columns import explode_records, sum_or_zero
from tillroll.functions.statistics import mask_unpaired, is_non_constant
from tillroll.operators.ranking import with_running_totals


@dataclass(frozen=True)
class QualityGate:
    """Release thresholds for the mean and standard deviation of a model's cross-validation scores."""

    min_mean: float
    max_std: float

    def passed(self) -> Column:
        return coalesce(
            (col("mean_score") > self.min_mean) & (col("std_score") < self.max_std),
            lit(False),
        )


ACCURACY_GATE = QualityGate(min_mean=0.80, max_std=0.05)
R2_GATE = QualityGate(min_mean=0.6, max_std=0.1)


def _prediction_error() -> Column:
    return col("prediction") - col("label")


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def accuracy() -> Column:
    """Return an aggregate expression for accuracy, ignoring null predictions."""
    return avg((col("prediction") == col("label")).cast("int"))


def r_squared() -> Column:
    """Return an aggregate expression for R-squared, ignoring null predictions; null if the labels have no variance."""
    label = mask_unpaired(col("label"), col("prediction"))
    return when(
        is_non_constant(label),
        1 - try_divide(avg(_prediction_error() * _prediction_error()), var_pop(label)),
    )


def weighted_f1(classes: Sequence[int] = (0, 1)) -> Column:
    """Return an aggregate expression for the mean per-class F1 score, weighted by support."""

    def weighted_class_f1(label: int) -> Column:
        actual = col("label") == label
        predicted = col("prediction") == label
        f1 = _ratio_or_zero(
            2 * count_if(actual & predicted), count_if(actual) + count_if(predicted)
        )
        return f1 * count_if(actual)

    return try_divide(sum(map(weighted_class_f1, classes)), count("label"))


def classification_report(
    predictions: DataFrame, keys: Sequence[str], classes: Sequence[int] = (0, 1)
) -> DataFrame:
    """Compute precision, recall and F1 per group and class, plus each group's accuracy and weighted F1."""
    confusion_matrix = (
        predictions.filter(col("prediction").isNotNull())
        .groupBy(*keys, "label", "prediction")
        .count()
    )
    actual, predicted = (
        col(name) == col("class_label") for name in ("label", "prediction")
    )
    conditions = {
        "n_actual": actual,
        "n_predicted": predicted,
        "n_correct": actual & predicted,
    }
    class_counts = (
        confusion_matrix.withColumn("class_label", explode(lit(list(classes))))
        .groupBy(*keys, "class_label")
        .agg(
            *(
                sum_or_zero(when(condition, col("count"))).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    n_actual, n_predicted, n_correct = map(col, conditions)
    f1 = _ratio_or_zero(2 * n_correct, n_actual + n_predicted)
    group_window = Window.partitionBy(*keys)
    return class_counts.withColumns(
        {
            "precision_score": _ratio_or_zero(n_correct, n_predicted),
            "recall_score": _ratio_or_zero(n_correct, n_actual),
            "f1_score": f1,
            "accuracy": _ratio_or_zero(
                F.sum(n_correct).over(group_window), F.sum(n_actual).over(group_window)
            ),
            "weighted_f1": _ratio_or_zero(
                F.sum(f1 * n_actual).over(group_window),
                F.sum(n_actual).over(group_window),
            ),
        }
    )


def regression_report(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute R-squared, mean absolute error and root mean squared error per group."""
    return predictions.groupBy(*keys).agg(
        count("prediction").alias("n_scored"),
        count_if(col("prediction").isNull()).alias("n_missing"),
        r_squared().alias("r2"),
        avg(F.abs(_prediction_error())).alias("mae"),
        sqrt(avg(_prediction_error() * _prediction_error())).alias("rmse"),
    )


def roc_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC per group: the share of correctly ranked positive-negative pairs, counting ties as half."""
    has_probability = col("probability").isNotNull()
    counts_by_probability = predictions.groupBy(*keys, "probability").agg(
        count_if(has_probability & (col("label") == 1)).alias("positives"),
        count_if(has_probability & (col("label") == 0)).alias("negatives"),
    )
    concordant_pairs = col("positives") * (
        col("negatives_before") + col("negatives") / 2
    )
    return (
        with_running_totals(counts_by_probability, keys, ["probability"], ["negatives"])
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            try_divide(
                F.sum(concordant_pairs),
                F.sum("positives").cast("double") * F.sum("negatives"),
            ).alias("auc"),
        )
    )


def evaluate_quality_gates(predictions: DataFrame, true_class: Column) -> DataFrame:
    """Check cross-validation accuracy and R-squared against their quality gates for each ``model_name``.

    ``predictions`` must also contain ``fold``, ``predicted_class``, ``predicted_profit`` and ``actual_profit``.
    """
    metric_inputs = explode_records(
        [
            {
                "metric": lit("accuracy"),
                "label": true_class,
                "prediction": col("predicted_class"),
            },
            {
                "metric": lit("r2"),
                "label": col("actual_profit"),
                "prediction": col("predicted_profit"),
            },
        ]
    )
    is_accuracy = col("metric") == "accuracy"
    return (
        predictions.select("model_name", "fold", metric_inputs)
        .groupBy("model_name", "metric", "fold")
        .agg(when(is_accuracy, accuracy()).otherwise(r_squared()).alias("score"))
        .groupBy("model_name", "metric")
        .agg(
            count("score").cast("int").alias("n_folds"),
            avg("score").alias("mean_score"),
            stddev_pop("score").alias("std_score"),
        )
        .withColumn(
            "passed",
            when(is_accuracy, ACCURACY_GATE.passed()).otherwise(R2_GATE.passed()),
        )
    )
