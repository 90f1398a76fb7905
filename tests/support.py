"""Test helpers for building small inputs and reading and comparing results. All values are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.plans import load_sql_definition
from tillroll.sources.schemas import DEAL_REQUESTS, ORDER_LINES, RAW_LINES

_DEFAULT_LINE = {
    "row_id": 1,
    "order_id": "CA-2023-1",
    "ship_mode": "Second Class",
    "customer_id": "C-1",
    "segment": "Consumer",
    "country": "United States",
    "city": "Springfield",
    "state": "Ohio",
    "region": "East",
    "product_id": "P-1",
    "category": "Stationery",
    "sub_category": "Paper",
    "product_name": "Plain paper",
    "sales_price": 10.0,
    "quantity": 2,
    "discount": 0.0,
    "profit": 3.0,
}


def make_raw_line(**values) -> dict:
    defaults = {
        "order_date": "5/3/23",
        "ship_date": "8/3/23",
        "customer_name": "Test Person",
        "postal_code": 4501,
    }
    return _DEFAULT_LINE | defaults | values


def make_order_line(**values) -> dict:
    defaults = {
        "order_date": date(2023, 3, 5),
        "ship_date": date(2023, 3, 8),
        "days_to_ship": 3,
        "postal_code": "04501",
    }
    line = _DEFAULT_LINE | defaults | values
    amounts = {
        "original_price": line["sales_price"],
        "total_sales": line["sales_price"] * line["quantity"],
        "total_profit": line["profit"] * line["quantity"],
        "total_discount": 0.0,
    }
    return amounts | line


def make_deal_request(request_id: int, **values) -> dict:
    request = (
        make_order_line()
        | {"request_id": request_id, "requested_at": datetime(2025, 2, 1, 12)}
        | values
    )
    return {name: request[name] for name in DEAL_REQUESTS.names}


def make_csv_line(**raw_fields: str) -> str:
    """Build a CSV export line, inserting the given fields verbatim without quoting or escaping."""
    line = make_raw_line(**raw_fields)
    return ",".join(str(line[name]) for name in RAW_LINES.names)


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = ORDER_LINES
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet(
    path: Path, rows: Iterable[Mapping], schema: StructType = ORDER_LINES
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def read_pandas_table(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(load_sql_definition(query_name)).to_arrow_table()


def get_latest_version(path: Path) -> Path:
    return max(path.glob("v*/_PUBLISHED")).parent


def read_report_part(path: Path, part_name: str = "") -> pd.DataFrame:
    """Read one part of the latest published report version. The part must be a single CSV file."""
    (csv_path,) = (get_latest_version(path) / part_name).glob("*.csv")
    return pd.read_csv(csv_path)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def r_squared(actual: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)


def exact_silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from the full pairwise distance matrix."""
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    scores = np.zeros(len(points))
    for i, label in enumerate(labels):
        if (same_cluster := labels == label).sum() > 1:
            intra_dist = distances[i, same_cluster].sum() / (same_cluster.sum() - 1)
            inter_dist = min(
                distances[i, labels == other].mean() for other in set(labels) - {label}
            )
            scores[i] = (inter_dist - intra_dist) / (max(intra_dist, inter_dist) or 1.0)
    return scores


def _sort_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-float columns first, so floating-point error in sums cannot change the order."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )

    def sort_key(row: dict) -> list:
        values = (
            float(f"{round(v, 8):.7g}") if isinstance(v := row[name], float) else v
            for name in sort_columns
        )
        return [(value is None, value) for value in values]

    return sorted(table.to_pylist(), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        unequal_floats = {
            name: value
            for name, value in expected_row.items()
            if isinstance(value, float) and value != actual_row[name]
        }
        assert actual_row == expected_row | {
            name: pytest.approx(value, rel=1e-9, abs=1e-9)
            for name, value in unequal_floats.items()
        }
