"""Queries for training datasets and deal request features."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.orders import is_profitable
from tillroll.jobs import profit
from tillroll.operators import features
from tillroll.operators.sampling import split_rows
from tillroll.plans.prepared import history_path, training_paths
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import load, table_path


def augmented_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union real and synthetic order lines, keeping their customers separate."""
    return features.union_real_and_synthetic(
        load(spark, data_dir, "order_lines"), load(spark, data_dir, "synthetic_lines")
    )


def master_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table of real and synthetic order lines used to train the profit models."""
    return profit.read_master_features(spark, *training_paths(data_dir))


def feature_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aggregate feature lookups and fallback values used for deal scoring."""
    return profit.build_lookups(
        spark, history_path(data_dir), new_scratch_path(spark, "lookups")
    )


def live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 15 model features for each deal request, with fallbacks for unseen customers and locations."""
    lookups = features.FeatureLookups.fit(load(spark, data_dir, "order_lines"))
    return lookups.live_features(
        load(spark, data_dir, "deal_requests").distinct()
    ).drop("requested_at")


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between aggregate features used in training and those looked up at serving time."""
    real = load(spark, data_dir, "order_lines")
    synthetic = load(spark, data_dir, "synthetic_lines")
    return features.compute_training_serving_skew(real, synthetic)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling and one-hot encoding on the order history and apply them to the deal requests."""
    encoding_path = new_scratch_path(spark, "encoding")
    profit.fit_deal_encoding(spark, history_path(data_dir), encoding_path)
    requests_path = table_path(data_dir, "deal_requests")
    return profit.encode_deals(
        spark, requests_path, encoding_path, new_scratch_path(spark, "encoded")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split order lines 80/20 into train and test sets with three training folds, stratified by profitability."""
    lines = load(spark, data_dir, "order_lines").select(
        "row_id", "order_date", is_profitable().alias("is_profitable")
    )
    return split_rows(lines, test_share=0.2, folds=3, strata=["is_profitable"])
