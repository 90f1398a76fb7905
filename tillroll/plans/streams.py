"""Streaming jobs that process all available input, then stop and return their output table."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.prepared import (
    history_path,
    ensure_lookups_stored,
    ensure_copurchase_model_trained,
    ensure_engine_trained,
)
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import table_path
from tillroll.streaming import orders, requests


def stream_upsert_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of export lines, keeping the latest version of each order line."""
    output_paths = new_scratch_path(spark, "stream"), new_scratch_path(
        spark, "quarantine"
    )
    return orders.upsert_exports(
        spark, table_path(data_dir, "export_lines"), *output_paths
    )


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw order lines, flagging outliers using bounds from the order history."""
    raw_path = table_path(data_dir, "raw_order_lines")
    return orders.clean_lines(
        spark, raw_path, history_path(data_dir), new_scratch_path(spark, "stream")
    )


def stream_customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each customer's first and last order dates, order count, sales and profit."""
    return orders.track_customers(
        spark, history_path(data_dir), new_scratch_path(spark, "stream")
    )


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate monthly sales and profit, including late-arriving order lines."""
    return orders.track_months(
        spark, history_path(data_dir), new_scratch_path(spark, "stream")
    )


def stream_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a stream of deal requests with historical features."""
    requests_path = table_path(data_dir, "deal_requests")
    return requests.enrich_deals(
        spark,
        requests_path,
        ensure_lookups_stored(spark, data_dir),
        new_scratch_path(spark, "stream"),
    )


def stream_score_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of deal requests for profitability and expected profit."""
    artifact_paths = ensure_lookups_stored(spark, data_dir), ensure_engine_trained(
        spark, data_dir
    )
    return requests.score_deals(
        spark,
        table_path(data_dir, "deal_requests"),
        *artifact_paths,
        new_scratch_path(spark, "stream")
    )


def stream_score_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of product pair requests with the co-purchase model."""
    input_paths = table_path(data_dir, "pair_requests"), table_path(
        data_dir, "new_products"
    )
    model_path = ensure_copurchase_model_trained(spark, data_dir)
    return requests.score_product_pairs(
        spark, *input_paths, model_path, new_scratch_path(spark, "stream")
    )
