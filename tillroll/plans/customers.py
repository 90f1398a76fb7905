"""Queries for customer value, segmentation and personas."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.jobs import first_purchase, ingest, segments
from tillroll.models import segmentation
from tillroll.models.silhouette import compute_silhouettes
from tillroll.operators import customers
from tillroll.plans.prepared import history_path
from tillroll.session import run_concurrently
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import load, create_literal_dataframe, table_path
from tillroll.sources.versions import get_current_version


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's raw and standardised recency, frequency and monetary value (RFM)."""
    return customers.standardise_rfm(
        customers.compute_rfm(load(spark, data_dir, "order_lines"))
    )


def active_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per year and flag each year as active or a likely data entry error."""
    return customers.compute_yearly_activity(load(spark, data_dir, "order_lines"))


def rfm_active_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM values over the active years only."""
    return customers.compute_active_rfm(load(spark, data_dir, "order_lines"))


def value_tertiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to three equal-frequency tiers by total spend."""
    return customers.assign_value_tiers(load(spark, data_dir, "order_lines"))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean RFM values and persona of each labelled segment."""
    rfm = customers.compute_rfm(load(spark, data_dir, "order_lines"))
    labelled = rfm.join(load(spark, data_dir, "segment_labels"), "customer_id")
    return customers.profile_customer_groups(labelled, "segment_label")


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the stored segment labels on standardised RFM values."""
    labelled = customer_rfm(spark, data_dir).join(
        load(spark, data_dir, "segment_labels"), "customer_id"
    )
    silhouettes = compute_silhouettes(
        labelled, customers.Z_RFM, [col("segment_label")]
    ).drop("labelling")
    return silhouettes.withColumnsRenamed(
        {"label": "segment_label", "n_points": "n_customers"}
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette scores for k from 2 to 10 to help choose the number of segments."""
    return segmentation.kmeans_sweep(
        customers.standardise_rfm(rfm_active_window(spark, data_dir)), customers.Z_RFM
    )


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three segments using k-means on their RFM values."""
    return segments.fit_segments(
        spark, history_path(data_dir), new_scratch_path(spark, "segments")
    )


def _prepare_merged_history_and_segments(
    spark: SparkSession, data_dir: str
) -> tuple[str, str]:
    """Merge the raw export with the history, fit segments on the pre-merge history, and return both output paths."""
    order_lines_path = history_path(data_dir)
    raw_path = table_path(data_dir, "raw_order_lines")
    model_path = new_scratch_path(spark, "segments")
    merged_path = new_scratch_path(spark, "merged")
    fit_segments = partial(segments.fit_segments, spark, order_lines_path, model_path)
    run_concurrently(
        spark,
        [
            fit_segments,
            partial(
                ingest.merge_export, spark, raw_path, order_lines_path, merged_path
            ),
        ],
    )
    return merged_path, model_path


def assign_saved_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign existing and new customers to saved segments after merging the export, including any previous segment."""
    return segments.assign_segments(
        spark,
        *_prepare_merged_history_and_segments(spark, data_dir),
        new_scratch_path(spark, "assigned")
    )


def segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between saved segments after merging the export, including new customers."""
    merged_path, model_path = _prepare_merged_history_and_segments(spark, data_dir)
    if not get_current_version(spark, model_path):
        return create_literal_dataframe(spark, [], segments.MOVE_COLUMNS)
    return segments.segment_moves(spark, merged_path, model_path)


def learned_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean RFM values of each cluster in the three learned segmentations."""
    return segments.cluster_profiles(
        spark, history_path(data_dir), new_scratch_path(spark, "report")
    )


def train_customer_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the encoder and return each customer's two-dimensional embedding and RFM reconstruction error."""
    return segments.train_customer_encoder(
        spark, history_path(data_dir), new_scratch_path(spark, "encoder")
    )


def persona_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to three equal-sized personas by a learned value score."""
    return segments.persona_segments(
        spark, history_path(data_dir), new_scratch_path(spark, "report")
    )


def compare_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers on their RFM values and on their embeddings, and compare cluster separation."""
    model_path = new_scratch_path(spark, "encoder")
    report_path = new_scratch_path(spark, "report")
    return segments.compare_segmentations(
        spark, history_path(data_dir), model_path, report_path
    )


def first_purchase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first order line with their lifetime profit and segment label."""
    first_purchases = customers.get_first_purchases(
        load(spark, data_dir, "order_lines")
    )
    return first_purchases.join(
        load(spark, data_dir, "segment_labels"), "customer_id", "left"
    )


def first_purchase_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled customer's segment from their first order line using three model types."""
    labels_path = table_path(data_dir, "segment_labels")
    return first_purchase.predict_segments(
        spark, history_path(data_dir), labels_path, new_scratch_path(spark, "report")
    )


def lifetime_profit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's lifetime profit from their first order line using three model types."""
    return first_purchase.predict_lifetime_profit(
        spark, history_path(data_dir), new_scratch_path(spark, "report")
    )
