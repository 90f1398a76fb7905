"""General helpers for selecting and combining columns."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, from_json, inline, lit, struct
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)


def _columns_of_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    return _columns_of_type(df, NumericType)


def string_columns(df: DataFrame) -> list[str]:
    return _columns_of_type(df, StringType)


def date_columns(df: DataFrame) -> list[str]:
    return _columns_of_type(df, DateType, TimestampType, TimestampNTZType)


def unpivot_numeric_columns(
    df: DataFrame, value_cols: Sequence[str], *id_cols: Column
) -> DataFrame:
    """Unpivot to one row per non-null value, with ``id_cols``, ``column_name`` and ``value`` cast to double."""
    wide_df = df.select(*id_cols, *(col(name).cast("double") for name in value_cols))
    return wide_df.unpivot(
        wide_df.columns[: len(id_cols)], list(value_cols), "column_name", "value"
    ).dropna(subset=["value"])


def double(value: float | None) -> Column:
    """Return a literal typed as double, even when the value is null."""
    return lit(value).cast("double")


def collection_literal(values: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal of SQL type ``data_type`` as one plan node; ``lit`` creates one per element."""
    return from_json(lit(json.dumps(values)), data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator expression that explodes each input row into one row per record."""
    return inline(array(*(struct(*alias_columns(record)) for record in records)))
