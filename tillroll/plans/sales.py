"""Dashboard metrics computed from the order history."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import deal_form, sales
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import materialise_summary, load, publish_csv_report

# The shop's product categories.
CATEGORIES = ("Electronics", "Fittings", "Stationery")


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales, total profit and customer count."""
    return sales.kpi_totals(load(spark, data_dir, "order_lines"))


def regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by region, ranked from worst to best."""
    return sales.regional_performance(load(spark, data_dir, "order_lines"))


def state_profit_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten states by profit."""
    return sales.state_profit_extremes(load(spark, data_dir, "order_lines"))


def segment_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales with customer segments as rows and product categories as columns."""
    return sales.segment_category_sales(
        load(spark, data_dir, "order_lines"), CATEGORIES
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime sales, lifetime profit and order count per customer."""
    return sales.customer_summary(load(spark, data_dir, "order_lines"))


def top_customers(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Return the 20 most profitable customers and publish them as a single CSV file."""
    ranked_df = materialise_summary(
        sales.top_customers(load(spark, data_dir, "order_lines"))
    )
    publish_csv_report(
        ranked_df, report_path or new_scratch_path(spark, "report"), "rank_no"
    )
    return ranked_df


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and profit by month, including months with no orders."""
    return sales.monthly_trends(load(spark, data_dir, "order_lines"))


def product_portfolio(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Assign each product a quadrant by volume and mean profit, and publish the quadrant sizes as CSV."""
    products_df = sales.product_quadrants(load(spark, data_dir, "order_lines"))
    quadrant_sizes_df = materialise_summary(sales.quadrant_sizes(products_df))
    publish_csv_report(
        quadrant_sizes_df, report_path or new_scratch_path(spark, "report")
    )
    return products_df.join(quadrant_sizes_df, "quadrant").select(
        *products_df.columns, "quadrant_size"
    )


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each portfolio quadrant."""
    return sales.quadrant_sizes(
        sales.product_quadrants(load(spark, data_dir, "order_lines"))
    )


def deal_form_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal form's valid choices, such as states per region and sub-categories per category."""
    return deal_form.choices(load(spark, data_dir, "order_lines"))


def price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sub-category's price range and default price for the deal form."""
    return deal_form.compute_price_bounds(load(spark, data_dir, "order_lines"))


def deal_request_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's fields that fail deal form validation. Scores for invalid requests are less reliable."""
    requests_df = load(spark, data_dir, "deal_requests").distinct()
    validated_df = deal_form.validate_requests(
        requests_df, load(spark, data_dir, "order_lines")
    )
    return validated_df.select("request_id", "invalid_fields")
