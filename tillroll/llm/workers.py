"""Utilities for processing text in Python workers with bounded memory, regardless of Spark's input batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SLICE_BYTES = 4 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already has an explicit limit.

    A task holds several copies of each batch outside the executor heap, and text batches default to 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


class WorkerSingleton(Generic[T]):
    """An object built lazily, once per Python worker, from a small broadcast ``source`` such as a vocabulary."""

    def __init__(self, spark: SparkSession, build: Callable[[Any], T], source: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is less than ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    split_indices = (np.flatnonzero(np.diff(offsets // limit)) + 1).tolist()
    return (
        [slice(*bounds) for bounds in pairwise([0, *split_indices, len(sizes)])]
        if len(sizes)
        else []
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES``, measured on a non-null string or binary ``column``."""
    for batch in batches:
        for row_slice in split_by_size(byte_lengths(batch[column]), SLICE_BYTES):
            yield batch[row_slice]
    # Workers are reused across tasks, and the Arrow and system allocators would otherwise retain a task's peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def ddl_to_arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Parsing requires a Spark session, so call this on the driver."""
    return to_arrow_schema(StructType.fromDDL(columns))


def to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a non-empty sequence of rows to an Arrow record batch."""
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], schema=schema
    )


def transform_values(
    df: DataFrame, transform: Callable[[Any], tuple], output_ddl: str
) -> DataFrame:
    """Apply ``transform`` to each value and return the id column followed by the columns in ``output_ddl``.

    ``df`` must have exactly two columns: an id and a string or binary value.
    """
    id_field, value_field = df.schema.fields
    output_schema = ddl_to_arrow_schema(output_ddl)
    limit_arrow_batch_size(df.sparkSession)

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, value_field.name):
            yield to_record_batch(
                list(map(transform, batch[1].to_pylist())), output_schema
            ).add_column(0, id_field.name, batch[0])

    return df.mapInArrow(
        transform_partition, StructType([id_field, *StructType.fromDDL(output_ddl)])
    )
