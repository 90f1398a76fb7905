"""Atomic, versioned outputs.

An output path holds numbered version directories. A version is committed once its marker file exists, and readers
use the latest committed version. A rerun therefore replaces an output atomically, a failed run leaves the previous
output intact, and no job has to delete files that another may be reading.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillroll.errors import MissingInputError
from tillroll.sources import files

COMMIT_MARKER = "_PUBLISHED"

_VERSION_DIGITS = 6


def list_version_folders(spark: SparkSession, path: str) -> list[str]:
    """List all version directories of an output, committed or not, oldest first."""
    return files.glob_paths(spark, f"{path}/v{'[0-9]' * _VERSION_DIGITS}")


def get_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest committed version directory, or None if there is none."""
    newest_first = reversed(list_version_folders(spark, path))
    return next(
        (
            version_dir
            for version_dir in newest_first
            if files.exists(spark, f"{version_dir}/{COMMIT_MARKER}")
        ),
        None,
    )


def require_version(spark: SparkSession, path: str, description: str) -> str:
    """Return the latest committed version directory, or raise ``MissingInputError`` mentioning ``description``."""
    version_dir = get_current_version(spark, path)
    if version_dir is None:
        raise MissingInputError(f"No finished {description} at {path}.")
    return version_dir


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block exits without an error."""
    existing_dirs = list_version_folders(spark, path)
    next_version = int(existing_dirs[-1][-_VERSION_DIGITS:]) + 1 if existing_dirs else 1
    version_dir = f"{path}/v{next_version:0{_VERSION_DIGITS}d}"
    yield version_dir
    files.write_text(spark, f"{version_dir}/{COMMIT_MARKER}", "")
