"""Exploratory data analysis reports and chart data."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import numeric_columns, string_columns
from tillroll.functions.orders import profit_margin
from tillroll.jobs import reports
from tillroll.operators import distributions, profiling
from tillroll.operators.sampling import sample_rows
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import load, table_path


def _count_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = load(spark, data_dir, "raw_order_lines")
    return profiling.value_counts(raw_df, string_columns(raw_df))


def _load_lines_with_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_lines").withColumn(
        "profit_margin", profit_margin()
    )


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw export's data quality: nulls, distinct and typical values per column, and duplicate rows."""
    return reports.health_report(
        spark,
        table_path(data_dir, "raw_order_lines"),
        new_scratch_path(spark, "report"),
    )


def business_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw export's sales, profit and orders by region, state, segment and category, customer and month."""
    return reports.business_report(
        spark,
        table_path(data_dir, "raw_order_lines"),
        new_scratch_path(spark, "report"),
    )


def feature_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the raw export's engineered features correlate with each other and with profit margin."""
    return reports.feature_report(
        spark,
        table_path(data_dir, "raw_order_lines"),
        new_scratch_path(spark, "report"),
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion and exact quartiles of each numeric column in the raw export."""
    raw_df = load(spark, data_dir, "raw_order_lines")
    return profiling.numeric_summary(raw_df, numeric_columns(raw_df))


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and five most frequent values of each string column in the raw export."""
    return profiling.categorical_summary(_count_text_values(spark, data_dir))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and proportions for the raw export's low-cardinality string columns."""
    return profiling.category_shares(_count_text_values(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 50 equal-width bins for each numeric column in the raw export."""
    raw_df = load(spark, data_dir, "raw_order_lines")
    return distributions.histograms(raw_df, numeric_columns(raw_df))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for price, quantity, discount, profit and margin in the order history."""
    columns = ["sales_price", "quantity", "discount", "profit", "profit_margin"]
    return distributions.density_curves(
        _load_lines_with_margin(spark, data_dir), columns
    )


def margin_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for profit margin by product category."""
    return distributions.box_stats(
        _load_lines_with_margin(spark, data_dir), "category", "profit_margin"
    )


def profit_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear trend lines for unit profit against price and against discount."""
    return distributions.trend_lines(
        load(spark, data_dir, "order_lines"), ["sales_price", "discount"], "profit"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the order history's numeric columns, excluding nulls pairwise."""
    lines_df = load(spark, data_dir, "order_lines").drop("row_id")
    return distributions.correlation_matrix(lines_df, numeric_columns(lines_df))


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 2,000 order lines for plots and spot checks."""
    return sample_rows(load(spark, data_dir, "order_lines"), reports.SCATTER_ROWS)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and outlier bounds for the order history's numeric columns in a single scan."""
    lines_df = load(spark, data_dir, "order_lines").drop("row_id")
    return profiling.approx_numeric_summary(lines_df, numeric_columns(lines_df))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and product counts per region and overall."""
    columns_by_alias = {
        "n_orders": "order_id",
        "n_customers": "customer_id",
        "n_products": "product_name",
    }
    return profiling.approx_distinct_counts(
        load(spark, data_dir, "order_lines"), "region", columns_by_alias
    )


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order history column's semantic type, nulls and distinct values as metadata for data synthesis."""
    return profiling.profile_semantic_types(load(spark, data_dir, "order_lines"))
