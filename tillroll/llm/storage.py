"""Task-side writes and range reads for file formats that Spark has no writer for.

Each task attempt writes uniquely named files and returns their names. Spark commits the rows of one attempt per task
to the folder's manifest, and readers open only the files listed there. Failed or duplicate attempts therefore add no
rows, and no file is ever renamed or deleted.
"""

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import JobError, MissingInputError
from tillroll.sources import files
from tillroll.sources.versions import COMMIT_MARKER

_MANIFEST_FILE = "manifest.parquet"
_WRITE_BUFFER_BYTES = 1024 * 1024


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI as resolved by Spark, so it is unambiguous on every node."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, which must be new or empty, and return its URI."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)):
        raise JobError(f"The output folder {folder} is not empty.")
    file_system.mkdirs(hadoop_path)
    return resolve_folder_uri(spark, folder)


def new_file_name(suffix: str) -> str:
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_for_writing(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_output_stream(
        path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )


def open_for_random_access(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def write_manifest(manifest_df: DataFrame, folder: str) -> None:
    manifest_df.write.parquet(f"{folder}/{_MANIFEST_FILE}")
    files.write_text(manifest_df.sparkSession, f"{folder}/{COMMIT_MARKER}", "")


def has_manifest(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a manifest, even an uncommitted one."""
    return files.exists(spark, f"{folder}/{_MANIFEST_FILE}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    if not files.exists(spark, f"{folder}/{COMMIT_MARKER}"):
        raise MissingInputError(f"No finished output at {folder}.")
    return spark.read.parquet(f"{folder}/{_MANIFEST_FILE}")
