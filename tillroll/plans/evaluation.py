"""Model evaluation queries over logged holdout predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.orders import is_profitable
from tillroll.operators import metrics
from tillroll.sources.tables import load


def _load_deduplicated_predictions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load and deduplicate the logged predictions; rows sharing a ``score_id`` are assumed to be identical."""
    predictions = load(spark, data_dir, "holdout_scores")
    return predictions.select(
        "score_id", "model_name", "actual_profit", *columns
    ).distinct()


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy for each logged model's profitability predictions."""
    metric_inputs = {
        "label": is_profitable("actual_profit"),
        "prediction": col("predicted_class"),
    }
    predictions = _load_deduplicated_predictions(
        spark, data_dir, "predicted_class"
    ).withColumns(metric_inputs)
    return metrics.classification_report(predictions, ["model_name"])


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared, MAE and RMSE for each logged model's profit predictions."""
    metric_inputs = {
        "label": col("actual_profit"),
        "prediction": col("predicted_profit"),
    }
    return metrics.regression_report(
        _load_deduplicated_predictions(spark, data_dir, "predicted_profit").withColumns(
            metric_inputs
        ),
        ["model_name"],
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each logged model."""
    metric_inputs = {
        "label": is_profitable("actual_profit"),
        "probability": col("p_profitable"),
    }
    return metrics.roc_auc(
        _load_deduplicated_predictions(spark, data_dir, "p_profitable").withColumns(
            metric_inputs
        ),
        ["model_name"],
    )


def model_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged model's cross-validation scores against the release quality gates."""
    predictions = _load_deduplicated_predictions(
        spark, data_dir, "fold", "predicted_class", "predicted_profit"
    )
    return metrics.evaluate_quality_gates(predictions, is_profitable("actual_profit"))
