"""Column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    pmod,
    transform,
    translate,
    xxhash64,
)

from tillroll.session import get_cluster_parallelism


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def salt_column(spark: SparkSession, row_id: Column | str) -> Column:
    """Build a ``salt`` column that distributes the rows of a hot key across the cluster."""
    return pmod(xxhash64(row_id), lit(get_cluster_parallelism(spark))).alias("salt")
