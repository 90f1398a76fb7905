"""Streaming jobs for export lines and order lines.

None of them uses a watermark, so late-arriving order lines are always processed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit, max_by, struct, try_divide
from pyspark.sql.types import StructType

from tillroll.functions.hashing import fingerprint
from tillroll.operators.cleaning import (
    PERSONAL_COLUMNS,
    CleaningLimits,
    CleaningRules,
    repair_fields,
)
from tillroll.sources import exports
from tillroll.sources.schemas import EXPORT_LINES, ORDER_LINES, RAW_LINES
from tillroll.sources.tables import read_table
from tillroll.streaming.arrivals import (
    StreamConfig,
    append_stream,
    append_batch,
    build_batch_writer,
    deduplicate_stream,
)
from tillroll.streaming.upserts import UpsertTable

_LINE_IDS_PER_BATCH = 10**12


def _count_literal(value: int, alias: str) -> Column:
    return lit(value).cast("long").alias(alias)


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def export_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table of ``upsert_exports``.

    For each ``row_id`` it holds the full record with the highest ``line_id`` and a version count.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_record = max_by(struct(*RAW_LINES.names, "line_id"), "line_id").alias(
            "line"
        )
        return (
            df.groupBy("row_id")
            .agg(latest_record, *_sums("n_versions"))
            .select("line.*", "n_versions")
        )

    return UpsertTable(spark, path, get_latest_records)


def customer_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table of ``track_customers``."""

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("customer_id").agg(
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            *_sums("n_lines", "frequency", "monetary", "lifetime_profit"),
            try_divide(F.sum("monetary"), F.sum("n_lines")).alias(
                "customer_avg_order_size"
            ),
        )

    return UpsertTable(spark, path, merge_aggregates)


def month_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the target table of ``track_months``. It is small, so every batch rewrites it in full."""

    def merge_aggregates(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("month_end").agg(
            *_sums("n_lines", "total_sales", "total_profit")
        )

    return UpsertTable(spark, path, merge_aggregates, batches_per_generation=1)


def _upsert_lines(
    lines_df: DataFrame,
    parse_batch: Callable[[DataFrame, int], DataFrame],
    table_path: str,
    quarantine_path: str,
    pace: StreamConfig,
) -> DataFrame:
    """Parse each micro-batch once, upserting valid lines and quarantining malformed ones."""
    table = export_table(lines_df.sparkSession, table_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_batch(batch_df, batch_id)
        append_batch(exports.malformed_lines(parsed_df), quarantine_path, batch_id)
        valid_df = parsed_df.filter(col("status") == exports.OK)
        table.upsert(
            valid_df.select(
                *RAW_LINES.names, "line_id", _count_literal(1, "n_versions")
            ),
            batch_id,
        )

    pace.run(build_batch_writer(lines_df, table_path, write_batch))
    return table.read(
        StructType(list(RAW_LINES)).add("line_id", "long").add("n_versions", "long")
    )


def upsert_exports(
    spark: SparkSession,
    lines_path: str,
    table_path: str,
    quarantine_path: str,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert the latest version of each order line from numbered export lines, and quarantine malformed ones."""

    def parse_batch(batch_df: DataFrame, _: int) -> DataFrame:
        return exports.stored_lines(exports.parse_numbered_lines(batch_df))

    return _upsert_lines(
        pace.read(spark, lines_path, EXPORT_LINES),
        parse_batch,
        table_path,
        quarantine_path,
        pace,
    )


def upsert_export_files(
    spark: SparkSession,
    csv_folder: str,
    table_path: str,
    quarantine_path: str,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Upsert the latest version of each order line from incoming CSV files, assigning line IDs in arrival order."""

    def parse_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return exports.parse_file_lines(
            batch_df, first_id=batch_id * _LINE_IDS_PER_BATCH
        )

    lines_df = exports.lines_with_origin(pace.read_text(spark, csv_folder))
    return _upsert_lines(lines_df, parse_batch, table_path, quarantine_path, pace)


def clean_lines(
    spark: SparkSession,
    raw_path: str,
    history_path: str,
    table_path: str,
    *,
    rules: CleaningRules = CleaningRules(),
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Deduplicate and clean a stream of raw lines using the order history's imputation value and outlier bounds.

    Outliers are flagged, not dropped.
    """
    limits = CleaningLimits.of_history(
        read_table(spark, history_path), rules.outlier_reach
    )
    raw_df = pace.read(spark, raw_path, RAW_LINES)
    # Deduplicate on row ID and fingerprint to keep long product names and customer names out of the state store.
    fingerprint_columns = fingerprint(raw_df)
    deduplicated_df = deduplicate_stream(
        raw_df.withColumns(fingerprint_columns).drop(*PERSONAL_COLUMNS),
        "row_id",
        *fingerprint_columns,
    )
    cleaned_df = limits.complete(repair_fields(deduplicated_df, rules)).withColumn(
        "is_outlier", ~limits.within_fences()
    )
    return append_stream(cleaned_df, table_path, pace)


def track_customers(
    spark: SparkSession,
    lines_path: str,
    table_path: str,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally aggregate each customer's first and last order dates, order count, sales and profit.

    State is keyed by customer and order rather than stored as one growing set per customer. This avoids skew: a
    marketplace customer with millions of orders is distributed across all tasks.
    """
    lines_df = pace.read(spark, lines_path, ORDER_LINES).filter(
        col("customer_id").isNotNull()
    )
    line_metrics_df = lines_df.select(
        "customer_id",
        col("order_date").alias("first_order_date"),
        col("order_date").alias("last_order_date"),
        _count_literal(1, "n_lines"),
        _count_literal(0, "frequency"),
        col("total_sales").alias("monetary"),
        col("total_profit").alias("lifetime_profit"),
        col("total_sales").alias("customer_avg_order_size"),
    )
    new_orders_df = deduplicate_stream(
        lines_df.select("customer_id", "order_id").dropna(), "customer_id", "order_id"
    )
    updates_df = line_metrics_df.unionByName(
        new_orders_df.select("customer_id", _count_literal(1, "frequency")),
        allowMissingColumns=True,
    )
    table = customer_table(spark, table_path)
    pace.run(table.writer(updates_df))
    return table.read(updates_df.schema)


def track_months(
    spark: SparkSession,
    lines_path: str,
    table_path: str,
    *,
    pace: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally aggregate monthly sales and profit from a stream of order lines."""
    updates_df = pace.read(spark, lines_path, ORDER_LINES).select(
        last_day("order_date").alias("month_end"),
        _count_literal(1, "n_lines"),
        "total_sales",
        "total_profit",
    )
    table = month_table(spark, table_path)
    pace.run(table.writer(updates_df))
    return table.read(updates_df.schema)
