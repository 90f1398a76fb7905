"""I/O helpers for Parquet tables and CSV reports."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.errors import MissingInputError, SchemaError
from tillroll.sources import files, versions
from tillroll.sources.ranges import RangedTable


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def column_name(heading: str) -> str:
    """The library's spelling of a column heading: ``Sub-Category`` becomes ``sub_category``."""
    return re.sub(r"\W+", "_", heading).strip("_").lower()


def has_columns(df: DataFrame, columns: Iterable[str]) -> bool:
    return set(columns) <= set(df.columns)


def project_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing from ``df``."""
    return df.select(*(name for name in columns if name in df.columns))


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{description} lacks the columns {', '.join(missing)}.")


def resolve_table_path(spark: SparkSession, path: str) -> str:
    """Return a table's current version directory, or ``path`` itself if it is unversioned."""
    if not files.exists(spark, path):
        raise MissingInputError(f"No input at {path}.")
    return (
        versions.require_version(spark, path, "table")
        if versions.list_version_folders(spark, path)
        else path
    )


def read_table(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a versioned table or plain Parquet, normalize its column names and check for ``required_columns``."""
    resolved_path = resolve_table_path(spark, path)
    ranged_table = RangedTable.of_version(spark, resolved_path)
    df = ranged_table.read() if ranged_table else spark.read.parquet(resolved_path)
    df = df.toDF(*map(column_name, df.columns))
    require_columns(df, required_columns, f"The table at {path}")
    return df


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read order lines, casting string or timestamp order dates to dates and dropping rows without a valid date."""
    lines_df = read_table(spark, path, ["order_date"])
    return lines_df.withColumn("order_date", col("order_date").try_cast("date")).where(
        "order_date IS NOT NULL"
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``df`` as a new version of the table at ``path``, and return a scan of it."""
    spark = df.sparkSession
    with versions.new_version(spark, path) as version_dir:
        df.write.partitionBy(*partition_by).parquet(version_dir)
    return spark.read.schema(df.schema).parquet(version_dir).select(*df.columns)


def round_doubles(df: DataFrame, decimals: int) -> DataFrame:
    """Round all double columns for display."""
    return df.withColumns(
        {
            name: F.round(name, decimals)
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame of any size as CSV files with a header, preserving leading and trailing whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_csv_report(df: DataFrame, path: str, *order_by) -> None:
    """Write a summary as a single sorted CSV file. Use only for results whose size does not grow with the input."""
    write_csv(df.repartition(1).sortWithinPartitions(*(order_by or df.columns)), path)


def publish_csv_report(df: DataFrame, path: str, *order_by) -> None:
    """Publish a single sorted CSV file as a new version of the report at ``path``."""
    with versions.new_version(df.sparkSession, path) as version_dir:
        write_csv_report(df, version_dir, *order_by)


def create_literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and literal rows, such as column names or fold scores."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialise_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary on the driver for reuse. Use only for results whose size does not grow with the input."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )
