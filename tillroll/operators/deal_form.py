"""Allowed values and request validation for the deal form, derived from the order history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    lit,
    struct,
    when,
)

from tillroll.functions.columns import explode_records
from tillroll.operators.lookups import Lookup
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import create_literal_dataframe

# Placeholder customer ID that the deal form submits for first-time customers.
NEW_CUSTOMER = "New Customer"
# Maps each deal form field to the parent field that filters its choices.
FORM_FIELDS = {
    "segment": None,
    "region": None,
    "category": None,
    "customer_id": None,
    "state": "region",
    "postal_code": "state",
    "sub_category": "category",
}


def _build_choice_columns(field: str) -> dict[str, Column]:
    parent = FORM_FIELDS[field]
    return {
        "field_name": lit(field),
        "parent": col(parent) if parent else lit(""),
        "choice": col(field),
    }


def _explode_form_choices(lines: DataFrame) -> DataFrame:
    return lines.select(
        explode_records(map(_build_choice_columns, FORM_FIELDS))
    ).dropna()


def choices(lines: DataFrame) -> DataFrame:
    """Return each distinct ``choice`` per deal form field, with the ``parent`` value it depends on."""
    new_customer_choice = create_literal_dataframe(
        lines.sparkSession,
        [("customer_id", "", NEW_CUSTOMER)],
        "field_name string, parent string, choice string",
    )
    return _explode_form_choices(lines).unionByName(new_customer_choice).distinct()


def compute_price_bounds(lines: DataFrame) -> DataFrame:
    """Compute the deal form's price range and default (mean) price for each sub-category."""
    return (
        lines.filter(col("sub_category").isNotNull())
        .groupBy("sub_category")
        .agg(
            count("*").alias("n_lines"),
            F.min("sales_price").alias("min_price"),
            F.max("sales_price").alias("max_price"),
            avg("sales_price").alias("mean_price"),
        )
    )


def validate_requests(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate external deal requests against the form's rules, listing any failures in ``invalid_fields``.

    The models still score invalid requests, but use fallback values or inputs outside the training range.
    """
    valid_choices = materialize(
        _explode_form_choices(lines)
        .groupBy("field_name", "parent", "choice")
        .agg(count("*").alias("n_lines"))
    )
    price_lookup = Lookup.of(
        materialize(compute_price_bounds(lines)),
        col("sub_category"),
        struct("min_price", "max_price"),
    )
    # New customers need no lookup entry. Nulling their shared ID keeps their many requests from skewing the join.
    is_new = col("customer_id") == NEW_CUSTOMER
    enriched = requests.withColumns({"request": struct("*"), "is_new": is_new})
    enriched = enriched.withColumn("customer_id", when(~is_new, col("customer_id")))
    enriched = price_lookup.attach(enriched, col("sub_category"), "prices")
    for field in FORM_FIELDS:
        choice_columns = _build_choice_columns(field)
        choice_lookup = Lookup.of(
            valid_choices.filter(col("field_name") == field),
            array("parent", "choice"),
            lit(True),
        )
        join_key = when(
            choice_columns["choice"].isNotNull(),
            array(choice_columns["parent"], choice_columns["choice"]),
        )
        enriched = choice_lookup.attach(enriched, join_key, f"{field}_offered")

    is_valid = {field: col(f"{field}_offered") for field in FORM_FIELDS}
    is_valid["customer_id"] |= col("is_new")
    is_valid["sales_price"] = col("sales_price").between(
        col("prices.min_price"), col("prices.max_price")
    )
    is_valid["quantity"] = col("quantity") >= 1
    is_valid["discount"] = col("discount").between(0, 1)
    invalid_fields = (
        when(~is_valid[field].eqNullSafe(True), field) for field in sorted(is_valid)
    )
    return enriched.select(
        "request.*", array_compact(array(*invalid_fields)).alias("invalid_fields")
    )
