from pathlib import Path

from tillroll.models.peers import run_barrier_stage
from tillroll.sources.scratch import get_run_folder


def test_barrier_stage_all_gathers_each_step_and_retries_after_failure(spark, tmp_path):
    failure_marker = tmp_path / "has_failed"

    def gather_partition_sums(partition, all_gather):
        local_sum = sum(partition)
        gathered = [
            all_gather(local_sum * step if failure_marker.exists() else None)
            for step in range(20)
        ]
        if local_sum == 10 and not failure_marker.exists():
            failure_marker.touch()
            raise OSError("A failure made up for the test.")
        return gathered + [all_gather(local_sum)]

    gathered = run_barrier_stage(
        spark, spark.sparkContext.parallelize(range(10), 2), gather_partition_sums
    )

    assert gathered == [[10 * step, 35 * step] for step in (*range(20), 1)]
    assert not list(Path(get_run_folder(spark)).glob("*/peers-*"))


def test_barrier_stage_returns_none_instead_of_hanging_when_partitions_exceed_cores(
    spark,
):
    rdd = spark.sparkContext.parallelize(
        range(10), spark.sparkContext.defaultParallelism + 1
    )

    assert (
        run_barrier_stage(
            spark, rdd, lambda partition, all_gather: all_gather(sum(partition))
        )
        is None
    )
