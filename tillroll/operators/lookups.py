"""Skew-aware left joins to lookup tables of any size."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.columns import sum_or_zero, string_columns
from tillroll.sources.scratch import materialize, new_scratch_path

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 10_000

_BYTES_PER_ENTRY = 64


def count_lines_per_key(lines: DataFrame, key: str) -> DataFrame:
    return (
        lines.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("n_lines"))
    )


def build_size_aggregates(table: DataFrame) -> list[Column]:
    """Build aggregates for a ``Lookup``'s ``n_bytes`` and ``n_lines``, given a table with ``n_lines`` per key."""
    n_bytes = sum(
        (zeroifnull(octet_length(name)) for name in string_columns(table)),
        lit(_BYTES_PER_ENTRY),
    )
    return [
        sum_or_zero(n_bytes).alias("n_bytes"),
        sum_or_zero("n_lines").alias("n_lines"),
    ]


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("key"), lit(n_buckets)).cast("int")


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose ``entries`` hold one row per ``key``, with its ``value`` and frequency ``n_lines``.

    The frequencies identify hot keys. To join rows other than those counted, call ``narrowed_to`` with them first.
    """

    entries: DataFrame
    n_bytes: int
    n_lines: int
    n_buckets: int = 0

    @classmethod
    def of(cls, table: DataFrame, key: Column, value: Column) -> "Lookup":
        """Build a lookup and estimate its size from a materialized table with one row and ``n_lines`` per ``key``."""
        entries = table.select(key.alias("key"), value.alias("value"), "n_lines")
        return cls(entries, *table.agg(*build_size_aggregates(table)).first())

    @classmethod
    def of_keys(cls, key_counts: DataFrame, key: str) -> "Lookup":
        """Materialize a table of ``key`` and ``n_lines`` as a lookup for membership tests."""
        return cls.of(materialize(key_counts), col(key), lit(True))

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def bucketed(self) -> "Lookup":
        """Write a large lookup partitioned by key hash, so that repeated small batches read only their own buckets."""
        if self.is_small:
            return self
        spark = self.entries.sparkSession
        n_buckets = math.ceil(self.n_bytes / MAX_BROADCAST_BYTES)
        entries = self.entries.withColumn("bucket", _hash_bucket(n_buckets))
        path = new_scratch_path(spark, "lookup")
        entries.repartition("bucket").write.partitionBy("bucket").parquet(path)
        return replace(
            self,
            entries=spark.read.schema(entries.schema).parquet(path),
            n_buckets=n_buckets,
        )

    def narrowed_to(self, df: DataFrame, *keys: Column) -> "Lookup":
        """Restrict a large lookup to the ``keys`` in ``df``, including unknown ones, using their counts in ``df``.

        A small key set is broadcast to avoid shuffling the lookup entries.
        """
        if self.is_small:
            return self
        batch_keys = Lookup.of_keys(
            count_lines_per_key(df.select(explode(array(*keys)).alias("key")), "key"),
            "key",
        )
        counts = batch_keys.entries.drop("value")
        entries = self.entries
        if self.n_buckets:
            buckets = [
                bucket
                for (bucket,) in counts.select(_hash_bucket(self.n_buckets))
                .distinct()
                .collect()
            ]
            entries = entries.filter(col("bucket").isin(buckets))
        matched = entries.select("key", "value").join(
            broadcast(counts) if batch_keys.is_small else counts, "key", "semi"
        )
        table = materialize(counts.join(matched, "key", "left"))
        stringified = table.withColumn("value", col("value").cast("string"))
        return Lookup(
            table, *stringified.agg(*build_size_aggregates(stringified)).first()
        )

    def known(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` exists in the lookup."""
        return self.attach(df, col(key), "entry").dropna(subset=["entry"]).drop("entry")

    def attach(self, df: DataFrame, key: Column, name: str) -> DataFrame:
        """Left join on ``key`` and add the lookup value as column ``name``; null or unknown keys yield null."""
        keyed_df = df.withColumn("key", key)
        if self.is_small:
            joined = keyed_df.join(
                broadcast(self.entries.select("key", "value")), "key", "left"
            )
        else:
            joined = self._join_around_hot_keys(keyed_df)
        return joined.select(*df.columns, col("value").alias(name))

    def _join_around_hot_keys(self, keyed_df: DataFrame) -> DataFrame:
        """Broadcast join the hot keys (over ``1 / MAX_HOT_KEYS`` of all lines each) and shuffle join the rest.

        Rows matched by the broadcast join and rows with a null key are salted with their source partition ID. They
        match nothing in the shuffle join and are spread across partitions instead of skewing a single task.
        """
        is_hot = col("n_lines") > self.n_lines / MAX_HOT_KEYS
        hot_entries = self.entries.filter(is_hot).select(
            "key", struct("value").alias("hot")
        )
        cold_entries = self.entries.filter(~is_hot).select(
            "key", F.hash("key").alias("route"), "value"
        )
        is_resolved = col("key").isNull() | col("hot").isNotNull()
        return (
            keyed_df.join(broadcast(hot_entries), "key", "left")
            .withColumn(
                "route",
                when(is_resolved, spark_partition_id()).otherwise(F.hash("key")),
            )
            .join(cold_entries, ["key", "route"], "left")
            .withColumn("value", coalesce("hot.value", "value"))
        )
