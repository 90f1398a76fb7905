"""Synthetic order line generation and quality evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import synthesis
from tillroll.operators.fidelity import Comparison
from tillroll.plans.prepared import history_path, training_paths
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import materialise_summary, load, publish_csv_report


def _load_comparison(spark: SparkSession, data_dir: str) -> Comparison:
    return Comparison(
        load(spark, data_dir, "order_lines"), load(spark, data_dir, "synthetic_lines")
    )


def synthesize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 30,000 synthetic order lines that follow the distribution of the order history."""
    output_path, model_path, training_path = (
        new_scratch_path(spark, prefix)
        for prefix in ("drawn", "synthesizer", "training")
    )
    return synthesis.synthesize(
        spark,
        history_path(data_dir),
        output_path,
        model_path,
        training_path=training_path,
    )


def validate_synthetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality score of the stored synthetic data and whether it meets the threshold."""
    return synthesis.validate_synthetic(
        spark, *training_paths(data_dir), new_scratch_path(spark, "report")
    )


def column_shape_scores(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Score the similarity of each column's real and synthetic distributions, and publish the scores as CSV."""
    scores_df = materialise_summary(_load_comparison(spark, data_dir).column_scores())
    publish_csv_report(scores_df, report_path or new_scratch_path(spark, "report"))
    return scores_df


def column_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well the synthetic data preserves pairwise relationships between columns."""
    return _load_comparison(spark, data_dir).pair_scores()


def distribution_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the real and synthetic distributions of five key columns."""
    return _load_comparison(spark, data_dir).distributions()
