"""Run a function on all partitions concurrently in a barrier stage whose tasks can exchange small summaries.

An algorithm with thousands of short iterations spends most of its time scheduling jobs and serialising the same rows
to Python. Barrier tasks keep their rows between iterations. The built-in ``allGather`` takes a second per call, so
summaries are exchanged through the shared scratch folder instead.
"""

import pickle
import time
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import Any

from pyspark import RDD, BarrierTaskContext
from pyspark.sql import SparkSession

from tillroll.sources import files
from tillroll.sources.scratch import new_scratch_path, scratch_scope, get_shared_folder

# Latency check: a folder that exceeds this time limit is no faster than running one Spark job per exchange.
TRIAL_EXCHANGES, TRIAL_SECONDS = 50, 5.0
# Spark kills all tasks in the stage when one fails, so only a stalled file system or node triggers this timeout.
PEER_TIMEOUT_SECONDS = 600.0

# Takes this task's value and returns the values of all tasks. Every task must call it the same number of times.
AllGather = Callable[[Any], list]


def _build_all_gather(folder: Path, partition_id: int, n_tasks: int) -> AllGather:
    step = 0

    def all_gather(value: Any, timeout_seconds: float = PEER_TIMEOUT_SECONDS) -> list:
        nonlocal step
        step, start_time, values = step + 1, time.monotonic(), []
        temp_path = folder / f"draft-{partition_id}"
        temp_path.write_bytes(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
        temp_path.rename(folder / f"{step}-{partition_id}")
        for peer_id in range(n_tasks):
            message_path = folder / f"{step}-{peer_id}"
            while not message_path.exists():
                if (elapsed := time.monotonic() - start_time) > timeout_seconds:
                    raise TimeoutError(
                        f"Task {peer_id} has not written {message_path}."
                    )
                time.sleep(min(0.0001 + elapsed / 20, 0.05))
            values.append(
                value
                if peer_id == partition_id
                else pickle.loads(message_path.read_bytes())
            )
        # Safe to delete: every task has written this step's message, so all have read the previous step's messages.
        (folder / f"{step - 1}-{partition_id}").unlink(missing_ok=True)
        return values

    return all_gather


def _rendezvous(parent: str, n_tasks: int) -> AllGather | None:
    """Return the current task's all-gather function, or ``None`` in every task if the folder check fails in any."""
    context = BarrierTaskContext.get()
    # Use a unique folder per attempt so that a retried stage cannot read stale messages.
    folder = Path(parent, min(context.allGather(uuid.uuid4().hex)))
    all_gather = _build_all_gather(folder, context.partitionId(), n_tasks)
    deadline = time.monotonic() + TRIAL_SECONDS
    try:
        folder.mkdir(parents=True, exist_ok=True)
        for _ in range(TRIAL_EXCHANGES):
            all_gather(None, deadline - time.monotonic())
        failure_reason = "too slow" if time.monotonic() > deadline else ""
    except OSError as error:
        failure_reason = repr(error)
    return None if any(context.allGather(failure_reason)) else all_gather


def _supports_barrier_execution(spark: SparkSession, n_tasks: int) -> bool:
    sc = spark.sparkContext
    jvm_sc, (file_system, _) = sc._jsc.sc(), files.resolve_hadoop_path(
        spark, get_shared_folder(spark)
    )
    return (
        file_system.getUri().getScheme() == "file"
        and sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower()
        != "true"
        and n_tasks
        <= jvm_sc.maxNumConcurrentTasks(
            jvm_sc.resourceProfileManager().defaultResourceProfile()
        )
    )


def run_barrier_stage(
    spark: SparkSession, rows: RDD, work: Callable[[Iterable, AllGather], Any]
) -> Any | None:
    """Run ``work`` on every partition and return its result, which must be identical across partitions.

    Returns ``None`` without calling ``work`` if the cluster cannot run all partitions concurrently or the shared folder
    is not on a low-latency mounted file system.
    """
    n_tasks = rows.getNumPartitions()
    if not _supports_barrier_execution(spark, n_tasks):
        return None
    with scratch_scope(spark):
        file_system, scratch_path = files.resolve_hadoop_path(
            spark, new_scratch_path(spark, "peers")
        )
        parent = file_system.makeQualified(scratch_path).toUri().getPath()

        def process_partition(partition_id: int, partition_rows: Iterable) -> list:
            all_gather = _rendezvous(parent, n_tasks)
            result = work(partition_rows, all_gather) if all_gather else None
            return [] if partition_id else [result]

        # Spark retries a failed barrier stage only if it is followed by a shuffle.
        return (
            rows.barrier()
            .mapPartitionsWithIndex(process_partition)
            .repartition(1)
            .collect()[0]
        )
