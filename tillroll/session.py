"""Spark session setup for the CLI and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 12

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split partitions skewed by a hot customer or product key, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Folds and report sections can reuse generated code only if it stays cached and they share a class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state retains every key seen, so it would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_concurrent_action_count: ContextVar[int] = ContextVar("side_by_side", default=1)


def build_session(
    app_name: str = "tillroll", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. Master, memory and shuffle partitions come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even before dynamic allocation has scaled up executors."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_cores_per_action(spark: SparkSession) -> int:
    """Return the caller's share of cores, split evenly among the actions running under ``run_concurrently``."""
    return spark.sparkContext.defaultParallelism // _concurrent_action_count.get()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work. Scans with enough partitions are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions, up to ``max_workers`` at a time, and return their results in order.

    A single cross-validation fold or report section rarely saturates a cluster. The threads inherit the caller's
    scratch scope, job group and tags, so cancelling the caller cancels them too.
    """
    pool, actions = ThreadPoolExecutor(max_workers), list(actions)
    token = _concurrent_action_count.set(
        _concurrent_action_count.get() * min(max_workers, len(actions))
    )
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        _concurrent_action_count.reset(token)
        pool.shutdown(cancel_futures=True)
