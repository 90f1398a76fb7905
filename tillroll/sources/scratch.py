"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are materialized here instead of cached: they survive executor loss, every
reader sees the same floating-point sums, later scans benefit from column pruning, and the planner has accurate size
statistics when choosing between a broadcast and a shuffle join.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import JobError
from tillroll.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_RUN_FOLDER = f"tillroll-{uuid.uuid4().hex}"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _create_temp_folder() -> str:
    """Create a local temporary directory that is deleted when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="tillroll-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise JobError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or _create_temp_folder())
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def get_run_folder(spark: SparkSession) -> str:
    """Return the directory that holds all intermediate results of this process."""
    return f"{get_shared_folder(spark)}/{_RUN_FOLDER}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active scratch scope, or in the run directory if there is none."""
    return f"{_scope_folder.get() or get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a new directory and delete it on exit.

    Use this for a job or micro-batch that writes its outputs within the block. DataFrames that depend on the
    intermediate results are invalid afterwards.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a scan of the result, avoiding recomputation."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for iterative algorithms, preserving its partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def delete_run_folder(spark: SparkSession) -> None:
    """Delete this process's intermediate results, invalidating any DataFrames that depend on them."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, get_run_folder(spark))
    fs.delete(hadoop_path, True)
