"""Streaming file sources and exactly-once table sinks."""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillroll.sources import files
from tillroll.sources.ranges import RangedTable
from tillroll.sources.scratch import materialize, scratch_scope
from tillroll.sources.tables import resolve_table_path

# Table readers ignore directories whose names start with an underscore.
CHECKPOINT_FOLDER = "_checkpoint"


@dataclass(frozen=True)
class StreamConfig:
    """Batch size and trigger settings for a streaming query.

    By default the query processes all available files and stops. With ``every_seconds`` it keeps polling for new ones.
    """

    files_per_batch: int = 1000
    every_seconds: int | None = None

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read the Parquet directory or single file at ``path`` as a stream with the given schema."""
        path = resolve_table_path(spark, path)
        if ranged_table := RangedTable.of_version(spark, path):
            path = f"{ranged_table.path}/{{{','.join(id_range.folder for id_range in ranged_table.ranges if id_range.folder)}}}"
        elif files.is_file(spark, path):
            # The file source requires a directory or glob, so use a glob that matches only this file.
            path = re.sub(r"(.)$", r"[\1]", path)
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(path)
        )

    def read_text(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read the text files in ``input_dir`` as a stream of lines."""
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch).text(
            resolve_table_path(spark, input_dir)
        )

    def run(self, writer: DataStreamWriter) -> None:
        """Start the streaming query and block until it terminates, stopping it if interrupted."""
        trigger = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream_df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a row would be shuffled to one task. They
    are therefore dropped within each Arrow batch before the shuffle; only the key columns are sent to Python.
    """

    @arrow_udf("boolean")
    def is_duplicate(keys: pa.Array) -> pa.Array:
        return pa.array(
            pa.Table.from_struct_array(keys)
            .to_pandas(types_mapper=pd.ArrowDtype)
            .duplicated()
            .to_numpy()
        )

    return stream_df.where(
        ~is_duplicate.asNondeterministic()(struct(*key_columns))
    ).dropDuplicates(list(key_columns))


def append_stream(stream_df: DataFrame, path: str, pace: StreamConfig) -> DataFrame:
    """Append the stream to the Parquet table at ``path``, and return the table once the query terminates.

    The sink's commit log hides uncommitted batches from readers.
    """
    pace.run(
        stream_df.writeStream.format("parquet").options(
            path=path, checkpointLocation=f"{path}/{CHECKPOINT_FOLDER}"
        )
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently append ``df`` to the Parquet table at ``path`` as the partition ``batch=<batch_id>``.

    Rows are written to a hidden staging directory and published with a single rename. A replayed batch is skipped
    if its partition already exists.
    """
    fs, partition_path = files.resolve_hadoop_path(
        df.sparkSession, f"{path}/batch={batch_id}"
    )
    if not fs.exists(partition_path):
        staging_path = f"{path}/_draft-{uuid.uuid4().hex}"
        df.write.parquet(staging_path)
        if not fs.rename(
            files.resolve_hadoop_path(df.sparkSession, staging_path)[1], partition_path
        ):
            raise OSError(f"Could not add batch {batch_id} to {path}.")


def build_batch_writer(
    stream_df: DataFrame, path: str, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that calls ``write_batch`` and then deletes the micro-batch's scratch tables."""

    def write_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(write_in_scope).option(
        "checkpointLocation", f"{path}/{CHECKPOINT_FOLDER}"
    )


def transform_and_append_batches(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    pace: StreamConfig,
) -> DataFrame:
    """Materialize each micro-batch, apply ``transform`` and append the result to the table at ``path``.

    Return the table once the query terminates.
    """
    spark = stream_df.sparkSession
    pace.run(
        build_batch_writer(
            stream_df,
            path,
            lambda batch_df, batch_id: append_batch(
                transform(materialize(batch_df)), path, batch_id
            ),
        )
    )
    if files.glob_paths(spark, f"{path}/batch=*"):
        return spark.read.parquet(path).drop("batch")
    return transform(spark.createDataFrame([], stream_df.schema))
