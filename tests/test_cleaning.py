import logging
from datetime import date

import pytest
from pyspark.sql.functions import col, lit
from tillroll.functions import orders
from tillroll.sources.tables import read_table
from tillroll.streaming.orders import track_months


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            orders.parse_export_date,
            {
                "1/1/69": date(1969, 1, 1),
                "31/12/68": date(2068, 12, 31),
                "29/2/23": None,
                "5/3/2023": None,
            },
        ),
        (
            lambda order_id: orders.repair_order_id(order_id, lit(2023)),
            {
                "US-2023-7": "US-2023-7",
                "US-2022-7-x": "CA-2023-7",
                "US-2022": None,
                None: None,
            },
        ),
        (
            orders.padded_postal_code,
            {"501": "00501", "123456789": "123456789", None: None},
        ),
        (
            orders.standard_state,
            {" TX ": "Texas", "WA\\": "Washington", "WA": "WA", "tx": "tx", None: None},
        ),
    ],
)
def test_field_cleaning_rules(spark, rule, expected):
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")

    assert dict(input_df.select("text", rule(col("text"))).collect()) == expected
