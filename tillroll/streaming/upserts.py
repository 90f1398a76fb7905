"""Streaming upserts into plain Parquet tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillroll.errors import MissingInputError
from tillroll.sources import files
from tillroll.sources.tables import create_literal_dataframe, write_table
from tillroll.sources.versions import get_current_version
from tillroll.streaming.arrivals import build_batch_writer


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, updated by a stream.

    ``merge`` combines rows with the same key into one row with the same schema, and must be associative and
    commutative. Each batch writes only the keys it updates, and reads merge those with the existing rows, which avoids
    rewriting a large table for a small batch. Every ``batches_per_generation`` batches, the table is compacted into a
    full snapshot that starts a new generation. Writes are idempotent: each batch is committed under its batch id, so a
    batch replayed after a restart overwrites its previous output.
    """

    spark: SparkSession
    path: str
    merge: Callable[[DataFrame], DataFrame]
    batches_per_generation: int = 20

    def _generation_path(self, generation: int) -> str:
        return f"{self.path}/generation-{generation:010d}"

    def _finished_batches(self, generation_path: str) -> list[str]:
        batch_paths = files.glob_paths(self.spark, f"{generation_path}/batch-*")
        return [
            version_path
            for batch_path in batch_paths
            if (version_path := get_current_version(self.spark, batch_path))
        ]

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        generation, batch_index = divmod(batch_id, self.batches_per_generation)
        if generation and not batch_index:
            previous_batch_paths = self._finished_batches(
                self._generation_path(generation - 1)
            )
            updates_df = updates_df.unionByName(
                updates_df.sparkSession.read.parquet(*previous_batch_paths)
            )
        write_table(
            self.merge(updates_df),
            f"{self._generation_path(generation)}/batch-{batch_id:012d}",
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that upserts each micro-batch of ``stream_df``."""
        return build_batch_writer(stream_df, self.path, self.upsert)

    def read(self, schema_if_empty: StructType | None = None) -> DataFrame:
        """Read the table as of the latest committed batch."""
        for generation_path in reversed(
            files.glob_paths(self.spark, f"{self.path}/generation-*")
        ):
            if batch_paths := self._finished_batches(generation_path):
                df = self.spark.read.parquet(*batch_paths)
                return df if len(batch_paths) == 1 else self.merge(df)
        if schema_if_empty is None:
            raise MissingInputError(f"No finished batch at {self.path}.")
        return create_literal_dataframe(self.spark, [], schema_if_empty.toDDL())
