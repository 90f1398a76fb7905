"""Test that streams produce the same table regardless of micro-batch boundaries and restarts."""

import os
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, make_csv_line, run_sql
from tillroll.jobs.profit import build_lookups
from tillroll.sources.schemas import RAW_LINES
from tillroll.sources.tables import table_path
from tillroll.streaming import orders, requests
from tillroll.streaming.arrivals import CHECKPOINT_FOLDER, StreamConfig

ONE_FILE_PER_BATCH = StreamConfig(files_per_batch=1)


def delete_last_commits(root_dir: Path) -> None:
    """Simulate a crash between writing and committing the last batch of every stream under ``root_dir``."""
    for commits_dir in root_dir.glob(f"*/{CHECKPOINT_FOLDER}/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture
def run_with_a_stop(odd_data, tmp_path):
    """Return a runner that streams a table as three shuffled files, simulating a crash after the second."""

    def run(
        table_name: str, stream_job: Callable[..., DataFrame], **paths: str
    ) -> DataFrame:
        table = pq.read_table(table_path(odd_data, table_name))
        input_dir = tmp_path / "inbox"
        run_stream = partial(
            stream_job,
            str(input_dir),
            table_path=str(tmp_path / "table"),
            pace=ONE_FILE_PER_BATCH,
            **paths,
        )
        input_dir.mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(np.random.default_rng(1).permutation(len(table)), 3)
        ):
            if file_index == 2:
                run_stream()
                delete_last_commits(tmp_path)
            pq.write_table(table.take(row_indices), input_dir / f"{file_index}.parquet")
        return run_stream()

    return run


def test_clean_lines_deduplicates_across_batches(spark, odd_data, run_with_a_stop):
    history_path = table_path(odd_data, "order_lines")

    result_df = run_with_a_stop(
        "raw_order_lines", partial(orders.clean_lines, spark), history_path=history_path
    )

    assert_same_rows(result_df, run_sql("stream_clean_lines", odd_data))


def test_order_spanning_batches_is_counted_once(spark, odd_data, run_with_a_stop):
    result_df = run_with_a_stop("order_lines", partial(orders.track_customers, spark))

    assert_same_rows(result_df, run_sql("stream_customer_values", odd_data))


def test_late_arriving_lines_are_aggregated_by_order_month(
    spark, odd_data, run_with_a_stop
):
    result_df = run_with_a_stop("order_lines", partial(orders.track_months, spark))

    assert_same_rows(result_df, run_sql("stream_monthly_trends", odd_data))


@pytest.mark.parametrize("limit", [2**25, 3000], ids=["broadcast", "bucketed"])
def test_redelivered_request_is_enriched_once(
    spark, odd_data, run_with_a_stop, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("tillroll.operators.lookups.MAX_BROADCAST_BYTES", limit)
    lookups_dir = str(tmp_path / "lookups")
    build_lookups(spark, table_path(odd_data, "order_lines"), lookups_dir)

    result_df = run_with_a_stop(
        "deal_requests", partial(requests.enrich_deals, spark), lookups_path=lookups_dir
    )

    assert_same_rows(result_df, run_sql("stream_live_features", odd_data))


def test_empty_input_dir_produces_empty_table(spark, odd_data, tmp_path):
    input_dir, lookups_dir, table_dir = (
        tmp_path / name for name in ("inbox", "lookups", "table")
    )
    input_dir.mkdir()
    build_lookups(spark, table_path(odd_data, "order_lines"), str(lookups_dir))

    assert (
        requests.enrich_deals(spark, str(input_dir), str(lookups_dir), str(table_dir))
        .select("request_id")
        .collect()
        == []
    )


def test_csv_upsert_keeps_last_record_from_latest_file(spark, tmp_path):
    input_dir, table_dir, quarantine_dir = (
        tmp_path / name for name in ("inbox", "table", "quarantine")
    )
    run_stream = partial(
        orders.upsert_export_files,
        spark,
        str(input_dir),
        str(table_dir),
        str(quarantine_dir),
    )
    input_dir.mkdir()

    def write_csv(name: str, mtime_offset: int, *lines: str) -> None:
        (input_dir / name).write_text("\n".join([",".join(RAW_LINES.names), *lines]))
        os.utime(input_dir / name, (1e9 + mtime_offset, 1e9 + mtime_offset))

    write_csv(
        "b.csv",
        1,
        *(make_csv_line(row_id=row_id, city="First") for row_id in "123"),
        "broken",
        "",
    )
    write_csv(
        "a.csv",
        2,
        make_csv_line(row_id="2", city="Second"),
        make_csv_line(row_id="2", city="Third"),
    )
    run_stream()
    delete_last_commits(tmp_path)
    write_csv("c.csv", 3, make_csv_line(row_id="3", city=""))

    latest_records = sorted(
        run_stream().select("row_id", "city", "n_versions").collect()
    )
    assert latest_records == [(1, "First", 1), (2, "Third", 3), (3, None, 2)]
    assert spark.read.parquet(str(quarantine_dir)).collect() == [
        (4, "b.csv", "broken", "bad_layout", 0)
    ]


def test_new_generation_compacts_previous_batches(spark, tmp_path):
    table = replace(orders.month_table(spark, str(tmp_path)), batches_per_generation=2)
    schema = "month_end date, n_lines long, total_sales double, total_profit double"
    batch_df = spark.createDataFrame([(date(2023, 1, 31), 1, 2.0, 3.0)], schema)

    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(batch_df, batch_id)

    assert table.read().collect() == [(date(2023, 1, 31), 4, 8.0, 12.0)]
