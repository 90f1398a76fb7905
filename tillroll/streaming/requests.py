"""Streaming enrichment and scoring of deal and product-pair requests, using the same code as the batch jobs.

Models and lookups are loaded once from immutable versions, so they stay fixed while a stream runs. Deduplication
state retains every request id, so duplicates are dropped no matter how late they arrive. Each micro-batch reads only
the parts of a large lookup table that contain its keys and does not shuffle the rest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.jobs.copurchase import load_copurchase_model
from tillroll.jobs.profit import load_engine, load_lookups
from tillroll.models.copurchase import score_pairs
from tillroll.models.profit import SCORE_COLUMNS
from tillroll.operators.features import ENGINEERED_FEATURES
from tillroll.operators.products import catalogue
from tillroll.sources.schemas import DEAL_REQUESTS, PAIR_REQUESTS
from tillroll.sources.tables import read_table
from tillroll.streaming.arrivals import (
    StreamConfig,
    transform_and_append_batches,
    deduplicate_stream,
)


def _read_deduplicated_requests(
    spark: SparkSession, path: str, schema: StructType, pace: StreamConfig
) -> DataFrame:
    return deduplicate_stream(pace.read(spark, path, schema), "request_id")


def enrich_deals(
    spark: SparkSession,
    requests_path: str,
    lookups_path: str,
    table_path: str,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Enrich a stream of deal requests with historical features."""
    lookups = load_lookups(spark, lookups_path).for_many_batches()

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return lookups.live_features(batch_df).select(
            "request_id", *ENGINEERED_FEATURES
        )

    return transform_and_append_batches(
        _read_deduplicated_requests(spark, requests_path, DEAL_REQUESTS, pace),
        enrich_batch,
        table_path,
        pace,
    )


def score_deals(
    spark: SparkSession,
    requests_path: str,
    lookups_path: str,
    model_path: str,
    table_path: str,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Score a stream of deal requests for profitability and expected profit."""
    lookups = load_lookups(spark, lookups_path).for_many_batches()
    engine = load_engine(spark, model_path)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return engine.score(lookups.live_features(batch_df)).select(
            "request_id", "requested_at", *SCORE_COLUMNS
        )

    return transform_and_append_batches(
        _read_deduplicated_requests(spark, requests_path, DEAL_REQUESTS, pace),
        score_batch,
        table_path,
        pace,
    )


def score_product_pairs(
    spark: SparkSession,
    requests_path: str,
    new_products_path: str,
    model_path: str,
    table_path: str,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Score a stream of product-pair requests with the co-purchase model."""
    model, products_df = load_copurchase_model(spark, model_path)
    catalogue_df = catalogue(products_df, read_table(spark, new_products_path))
    requests_df = _read_deduplicated_requests(spark, requests_path, PAIR_REQUESTS, pace)
    return transform_and_append_batches(
        requests_df,
        lambda batch_df: score_pairs(model, batch_df, catalogue_df),
        table_path,
        pace,
    )
