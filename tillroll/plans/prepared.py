"""Persisted models and lookups used by the scoring queries.

The data directory contains only tables, so each model is trained on first use and reused for the rest of the run.
Model paths include a fingerprint of the input files, so changing a table invalidates the cached model.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import copurchase, profit
from tillroll.sources import files
from tillroll.sources.scratch import get_run_folder, new_scratch_path
from tillroll.sources.tables import resolve_table_path, table_path
from tillroll.sources.versions import get_current_version


def history_path(data_dir: str) -> str:
    return table_path(data_dir, "order_lines")


def training_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the real and synthetic order line tables."""
    return history_path(data_dir), table_path(data_dir, "synthetic_lines")


def _model_path(spark: SparkSession, model_name: str, *input_paths: str) -> str:
    fingerprints = "\n".join(
        files.get_path_fingerprint(spark, resolve_table_path(spark, path))
        for path in input_paths
    )
    return f"{get_run_folder(spark)}/{model_name}-{hashlib.sha256(fingerprints.encode()).hexdigest()[:16]}"


def engine_path(spark: SparkSession, data_dir: str) -> str:
    return _model_path(spark, "profit-engine", *training_paths(data_dir))


def copurchase_path(spark: SparkSession, data_dir: str) -> str:
    return _model_path(spark, "copurchase", history_path(data_dir))


def ensure_engine_trained(
    spark: SparkSession, data_dir: str, features: DataFrame | None = None
) -> str:
    path = engine_path(spark, data_dir)
    if not get_current_version(spark, path):
        profit.train_profit_engine(
            spark,
            *training_paths(data_dir),
            path,
            cross_validate=False,
            features=features,
        )
    return path


def ensure_copurchase_model_trained(spark: SparkSession, data_dir: str) -> str:
    path = copurchase_path(spark, data_dir)
    if not get_current_version(spark, path):
        copurchase.train_copurchase_model(
            spark, history_path(data_dir), path, cross_validate=False
        )
    return path


def ensure_lookups_stored(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "lookups")
    profit.build_lookups(spark, history_path(data_dir), path)
    return path
