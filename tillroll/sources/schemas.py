"""Schema definitions for the shop's tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_LINES = _build_schema(
    row_id=LongType(),
    order_id=StringType(),
    order_date=StringType(),
    ship_date=StringType(),
    ship_mode=StringType(),
    customer_id=StringType(),
    customer_name=StringType(),
    segment=StringType(),
    country=StringType(),
    city=StringType(),
    state=StringType(),
    postal_code=LongType(),
    region=StringType(),
    product_id=StringType(),
    category=StringType(),
    sub_category=StringType(),
    product_name=StringType(),
    sales_price=DoubleType(),
    quantity=DoubleType(),
    discount=DoubleType(),
    profit=DoubleType(),
)

ORDER_LINES = _build_schema(
    row_id=LongType(),
    order_id=StringType(),
    order_date=DateType(),
    ship_date=DateType(),
    ship_mode=StringType(),
    customer_id=StringType(),
    segment=StringType(),
    country=StringType(),
    city=StringType(),
    state=StringType(),
    postal_code=StringType(),
    region=StringType(),
    product_id=StringType(),
    category=StringType(),
    sub_category=StringType(),
    product_name=StringType(),
    sales_price=DoubleType(),
    quantity=IntegerType(),
    discount=DoubleType(),
    profit=DoubleType(),
    days_to_ship=IntegerType(),
    original_price=DoubleType(),
    total_sales=DoubleType(),
    total_profit=DoubleType(),
    total_discount=DoubleType(),
)

EXPORT_LINES = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)

DEAL_REQUESTS = _build_schema(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    customer_id=StringType(),
    segment=StringType(),
    region=StringType(),
    state=StringType(),
    postal_code=StringType(),
    category=StringType(),
    sub_category=StringType(),
    sales_price=DoubleType(),
    quantity=IntegerType(),
    discount=DoubleType(),
)

PAIR_REQUESTS = _build_schema(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    product_a=StringType(),
    product_b=StringType(),
)

# Synthetic order lines include every column except the country and the row, order, customer and product identifiers.
SYNTHETIC_COLUMNS = tuple(
    name
    for name in ORDER_LINES.names
    if not name.endswith("_id") and name not in ("country", "product_name")
)
