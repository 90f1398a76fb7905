"""Edge-case rows that are permitted as input. All rows, including the malformed lines, are synthetic test data."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    make_csv_line,
    make_deal_request,
    make_order_line,
    make_raw_line,
)
from tillroll.sources.schemas import RAW_LINES

TEXT_COLUMNS = (
    "order_id",
    "customer_id",
    "segment",
    "city",
    "state",
    "region",
    "category",
    "sub_category",
    "product_name",
)
# Covers whitespace, case, NFC/NFD forms, and two characters that sort differently in UTF-16 and code point order.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "paper",
    "Paper ",
    "Café",
    "Café",
    "～",
    "\U0001f4ce",
    'a "b", c|d',
    "x" * 3000,
)


def _make_order_lines() -> list[dict]:
    return [
        make_order_line(
            row_id=-1,
            **dict.fromkeys(
                [*TEXT_COLUMNS, "postal_code", "ship_date", "days_to_ship", "discount"]
            ),
        ),
        *(
            make_order_line(
                row_id=-2, **dict.fromkeys(TEXT_COLUMNS, text), profit=0.25 * i
            )
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            make_order_line(
                row_id=-3, order_id="mixed", sub_category=text, product_name=text
            )
            for text in EDGE_CASE_TEXTS
        ),
        make_order_line(
            row_id=-4,
            order_id="empty",
            sub_category=None,
            product_name=None,
            customer_id="C-2",
        ),
        make_order_line(
            row_id=-4,
            order_id="empty",
            sub_category=None,
            product_name=None,
            customer_id="C-2",
            segment=None,
        ),
        make_order_line(
            row_id=-5,
            sales_price=0.0,
            discount=1.0,
            profit=-0.0,
            original_price=None,
            total_discount=None,
        ),
        make_order_line(
            row_id=-6,
            quantity=-3,
            product_name="Only returned",
            customer_id="C-3",
            order_id=None,
        ),
        make_order_line(
            row_id=-7,
            order_date=date(2031, 1, 31),
            customer_id=None,
            category="No discounts",
            discount=None,
        ),
        make_order_line(
            row_id=-8, order_date=date(1999, 12, 31), customer_id="New Customer"
        ),
        *[make_order_line(row_id=-9, customer_id="Marketplace", order_id="CA-2023-9")]
        * 500,
    ]


def _make_raw_order_lines() -> list[dict]:
    dates = (
        "31/2/23",
        "29/2/24",
        "29/2/00",
        "1/1/69",
        "1/1/68",
        "05/03/2023",
        " 5/3/23",
        "5/3/23\n",
        "0/3/23",
        "",
    )
    order_ids = (
        "US-2022-1",
        "CA-2021-1",
        "US-2022-77",
        "NOPE",
        "CA-2023",
        "CA-22",
        "CA--",
        "ca-2022-5-x",
        "",
        None,
    )
    return [
        dict.fromkeys(RAW_LINES.names) | {"row_id": -1},
        *(make_raw_line(row_id=-2, order_date=text) for text in dates),
        *(make_raw_line(row_id=-3, order_id=order_id) for order_id in order_ids),
        *(
            make_raw_line(
                row_id=-4, **dict.fromkeys(TEXT_COLUMNS, text), profit=0.25 * i
            )
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            make_raw_line(row_id=-5, ship_mode=None, ship_date=day)
            for day in ("4/3/23", "5/3/23", "12/3/23", "4/6/23")
        ),
        *(
            make_raw_line(row_id=-6, state=state)
            for state in (" CA\t", "WA\\", "WA", "ny", "　")
        ),
        *(make_raw_line(row_id=-7, postal_code=code) for code in (0, 123456789, None)),
        *(
            make_raw_line(row_id=-8, quantity=quantity)
            for quantity in (None, -1.5, 0.0, 2.9)
        ),
        make_raw_line(row_id=-9, sales_price=-10.0, discount=1.0),
        make_raw_line(row_id=-9, sales_price=None),
        make_raw_line(row_id=-9, profit=None),
        make_raw_line(row_id=-10, city=None, country="Swapped"),
        make_raw_line(row_id=-10, city="Swapped", country=None),
        make_raw_line(row_id=-11, customer_name="Other Person"),
        *[make_raw_line(row_id=-11)] * 250,
    ]


def _make_export_lines() -> list[dict]:
    csv_lines = [
        "",
        " ",
        ",".join(RAW_LINES.names),
        "," * 20,
        make_csv_line(product_name='"A ""quoted"", long name"'),
        make_csv_line(product_name='""', state="WA\\"),
        make_csv_line(product_name='5" disk'),
        make_csv_line(product_name='"never closed'),
        make_csv_line(row_id="9223372036854775808"),
        make_csv_line(sales_price="1e3"),
        make_csv_line() + ",",
    ]
    return [
        {"line_id": -i, "file_name": "odd.csv", "line_no": i, "line_text": text}
        for i, text in enumerate(csv_lines, 2)
    ]


def _make_holdout_scores() -> list[dict]:
    null_prediction = {"model_name": "silent", "fold": 1, "actual_profit": 1.0}
    constant_prediction = {
        "model_name": "flat",
        "fold": 2,
        "actual_profit": 0.5,
        "p_profitable": 0.5,
        "predicted_profit": 1.0,
    }
    return [{"score_id": -1} | null_prediction] * 2 + [
        {"score_id": -i, "predicted_class": i % 3} | constant_prediction
        for i in (2, 3, 4)
    ]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    categorical_columns = [
        "customer_id",
        "segment",
        "region",
        "state",
        "postal_code",
        "category",
        "sub_category",
    ]
    return {
        "order_lines": _make_order_lines(),
        "raw_order_lines": _make_raw_order_lines(),
        "export_lines": _make_export_lines(),
        "holdout_scores": _make_holdout_scores(),
        "synthetic_lines": [
            {"sample_no": -1},
            {
                "sample_no": -2,
                "order_date": date(2023, 1, 1),
                "state": "No sales",
                "category": "Unseen",
            },
        ],
        "deal_requests": [
            make_deal_request(-1, **dict.fromkeys(categorical_columns)),
            make_deal_request(-2, **dict.fromkeys(categorical_columns, "Unseen")),
            make_deal_request(
                -3, category="No discounts", requested_at=datetime(2001, 12, 31, 23, 59)
            ),
            *[make_deal_request(-4, customer_id="New Customer")] * 100,
        ],
        "segment_labels": [
            {"customer_id": "C-2", "segment_label": 7},
            {"customer_id": "Nobody", "segment_label": 8},
        ],
        "pair_requests": [],
        "new_products": [],
    }


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name, rows in _make_edge_case_rows().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        pq.write_table(table, table_dir / "usual.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), table_dir / "odd.parquet"
        )
