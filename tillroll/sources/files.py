"""File listing and small metadata file I/O through Spark's Hadoop FileSystem API."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    first, second = (
        fs.makeQualified(hadoop_path)
        for fs, hadoop_path in (
            resolve_hadoop_path(spark, path),
            resolve_hadoop_path(spark, other_path),
        )
    )
    return first.equals(second)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or directory at ``path`` is overwritten or appended to."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    content_summary = fs.getContentSummary(hadoop_path)
    return f"{status.getPath().toString()}|{status.getModificationTime()}|{content_summary.getLength()}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=2))


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))
