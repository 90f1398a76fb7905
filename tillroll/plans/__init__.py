"""Registry of named queries. Each takes a SparkSession and a data directory of ``<name>.parquet`` tables.

Queries that wrap a job write to the run's scratch directory; call the job directly to choose the output paths.
Queries expressible in plain SQL have a DuckDB reference implementation in ``sql/<query>.sql``, used by the tests.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    customers,
    evaluation,
    features,
    profiles,
    sales,
    streams,
    synthetic,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL = resources.files(__name__) / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (profiles, sales, features, customers, synthetic, evaluation, streams)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definition(name: str) -> str | None:
    """Load a query's reference SQL, if any, expanding each ``{{other}}`` placeholder to the SQL of that name."""
    sql_file = _SQL / f"{name}.sql"
    if not sql_file.is_file():
        return None
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        sql_file.read_text("utf-8"),
    )
