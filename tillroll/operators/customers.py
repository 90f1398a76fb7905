"""Customer segmentation by recency, frequency and monetary value (RFM), and first-purchase attributes."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    lit,
    make_date,
    row_number,
    struct,
    try_element_at,
    unix_date,
    when,
    year,
)

from tillroll.operators.encoding import Scaling
from tillroll.operators.quantiles import with_quantile_tiers
from tillroll.sources.scratch import materialize

log = logging.getLogger(__name__)

RFM = ("recency", "frequency", "monetary")
Z_RFM = tuple(f"z_{name}" for name in RFM)
MIN_LINES_PER_ACTIVE_YEAR = 10
MAX_REPORTED_UNDATED_LINES = 5
# Customer group labels, ordered from highest to lowest mean spend.
PERSONAS = ["Super Loyalists", "High Spenders", "Dormant Customers"]

FIRST_LINE_CATEGORICAL_COLUMNS = ("segment", "region", "category", "sub_category")
FIRST_LINE_NUMERIC_COLUMNS = ("sales_price", "quantity", "discount", "profit")


def compute_rfm(lines: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency (distinct orders) and monetary value (total sales).

    Recency is the number of days from the customer's last order to the day after the latest order in ``lines``.
    """
    # Keep the null customer group here, because its lines count towards the latest order date.
    activity = materialize(
        lines.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order_date"),
            count_distinct("order_id").alias("frequency"),
            F.sum("total_sales").alias("monetary"),
        )
    )
    last_order_day = unix_date("last_order_date")
    max_order_day = lit(activity.agg(F.max(last_order_day)).first()[0]).cast("int")
    return activity.filter(col("customer_id").isNotNull()).select(
        "customer_id",
        (max_order_day + 1 - last_order_day).alias("recency"),
        "frequency",
        "monetary",
    )


def standardise_rfm(customers: DataFrame) -> DataFrame:
    """Add the z-scores ``z_recency``, ``z_frequency`` and ``z_monetary``, fitted on ``customers``."""
    return customers.withColumns(Scaling.fit(customers, RFM).z_scores())


def compute_yearly_activity(
    lines: DataFrame, min_lines: int = MIN_LINES_PER_ACTIVE_YEAR
) -> DataFrame:
    """Count lines per order year and flag years with at least ``min_lines`` as active."""
    years = lines.groupBy(year("order_date").alias("order_year")).agg(
        count("*").alias("n_lines")
    )
    return years.withColumn(
        "is_active", col("order_year").isNotNull() & (col("n_lines") >= min_lines)
    )


def find_undated_lines(lines: DataFrame) -> DataFrame:
    """Return the unmodified lines whose order date is null or cannot be cast to a date."""
    return lines.filter(col("order_date").try_cast("date").isNull())


def compute_active_rfm(
    lines: DataFrame, min_lines: int = MIN_LINES_PER_ACTIVE_YEAR
) -> DataFrame:
    """Run ``compute_rfm`` from the first to the last active year, so a mistyped year cannot inflate everyone's recency.

    If any order date is invalid or no year is active, log an error and return no rows. The invalid-date error includes
    sample rows from ``find_undated_lines``.
    """
    undated_lines = find_undated_lines(lines).select("order_id", "order_date")
    lines = lines.withColumn("order_date", col("order_date").try_cast("date"))
    active_year = when(col("is_active"), col("order_year"))
    undated_count = when(col("order_year").isNull(), col("n_lines"))
    summary = compute_yearly_activity(lines, min_lines).agg(
        F.min(active_year), F.max(active_year), F.sum(undated_count)
    )
    min_year, max_year, n_undated = summary.first()
    if n_undated:
        examples = ", ".join(
            f"{order_id} ({raw_date!r})"
            for order_id, raw_date in undated_lines.take(MAX_REPORTED_UNDATED_LINES)
        )
        log.error(
            "%d order lines have no valid order date, as in the orders %s; clean them first",
            n_undated,
            examples,
        )
        min_year = max_year = None
    elif min_year is None:
        log.error("No year has at least %d order lines", min_lines)
    first_year = lit(min_year).cast("int")
    last_year = lit(max_year).cast("int")
    # Filter on the date rather than its year so the predicate is pushed down to the Parquet scan.
    start = make_date(first_year, lit(1), lit(1))
    end = make_date(last_year, lit(12), lit(31))
    customers = compute_rfm(lines.filter(col("order_date").between(start, end)))
    return customers.withColumns({"first_year": first_year, "last_year": last_year})


def profile_customer_groups(customers: DataFrame, group_column: str) -> DataFrame:
    """Return each group's size and mean RFM, with a rank and persona based on mean spend. Assumes few groups."""
    groups = customers.groupBy(group_column).agg(
        count("*").alias("n_customers"),
        *(avg(name).alias(f"mean_{name}") for name in RFM),
    )
    rank_window = Window.orderBy(desc("mean_monetary"), group_column)
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return groups.select(
        group_column,
        "n_customers",
        (col("n_customers") / F.sum("n_customers").over(total_window)).alias("share"),
        *(f"mean_{name}" for name in RFM),
        row_number().over(rank_window).alias("value_rank"),
    ).withColumn("persona", try_element_at(lit(PERSONAS), "value_rank"))


def with_personas(customers: DataFrame, score_column: str) -> DataFrame:
    """Add ``tier``, the tertile of ``score_column``, and a ``persona`` based on that tier's mean spend."""
    tiered = with_quantile_tiers(customers, score_column, len(PERSONAS))
    tier_personas = broadcast(
        profile_customer_groups(tiered, "tier").select("tier", "persona")
    )
    return tiered.join(tier_personas, "tier").select(
        *customers.columns, "tier", "persona"
    )


def assign_value_tiers(lines: DataFrame, n_tiers: int = 3) -> DataFrame:
    """Assign customers to equal-frequency tiers by total spend, rounded to the cent."""
    by_customer = lines.filter(col("customer_id").isNotNull()).groupBy("customer_id")
    customer_spend = materialize(
        by_customer.agg(F.round(F.sum("total_sales"), 2).alias("monetary"))
    )
    return with_quantile_tiers(customer_spend, "monetary", n_tiers)


def get_first_purchases(lines: DataFrame) -> DataFrame:
    """Return each customer's earliest order line, with their lifetime profit.

    Taking the minimum of a struct instead of using a window allows partial aggregation, so each task shuffles only one
    candidate per customer. Ties are broken by lowest row ID, then by the remaining columns ascending, nulls last.
    """
    fields = [
        "order_date",
        "row_id",
        *FIRST_LINE_CATEGORICAL_COLUMNS,
        *FIRST_LINE_NUMERIC_COLUMNS,
    ]
    nulls_last = (
        expr
        for name in fields
        for expr in (col(name).isNull().alias(f"no_{name}"), col(name))
    )
    return (
        lines.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(struct(*nulls_last)).alias("line"),
            F.sum("total_profit").alias("lifetime_profit"),
        )
        .select("customer_id", *(f"line.{name}" for name in fields), "lifetime_profit")
    )
