from pathlib import Path

import pytest

from tests.support import read_report_part
from tillroll.errors import MissingInputError, SchemaError
from tillroll.session import run_concurrently
from tillroll.sources import scratch, tables
from tillroll.sources.versions import new_version


def test_interrupted_write_preserves_previous_table_version(spark, tmp_path):
    path = str(tmp_path)
    tables.write_table(spark.range(3), path)
    with pytest.raises(InterruptedError), new_version(spark, path) as version_dir:
        spark.range(5).write.parquet(version_dir)
        raise InterruptedError

    assert tables.read_table(spark, path).count() == 3
    tables.write_table(spark.range(7), path)
    assert tables.read_table(spark, path).count() == 7


def test_reading_uncommitted_table_raises_missing_input_error(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "v000001"))

    with pytest.raises(MissingInputError, match="No finished table"):
        tables.read_table(spark, str(tmp_path))


def test_read_normalizes_column_names_and_drops_lines_with_invalid_dates(
    spark, tmp_path
):
    raw_df = spark.createDataFrame(
        [("2023-03-05", "Paper"), ("soon", "Pens")], ["Order Date", "Sub-Category"]
    )
    tables.write_table(raw_df, str(tmp_path))

    lines = tables.read_order_lines(spark, str(tmp_path))

    assert lines.dtypes == [("order_date", "date"), ("sub_category", "string")]
    assert tables.project_columns(lines, ["region", "sub_category"]).collect() == [
        ("Paper",)
    ]
    with pytest.raises(SchemaError, match="region"):
        tables.read_table(spark, str(tmp_path), ["region"])


def test_partitioned_table_preserves_column_order(spark, tmp_path):
    df = spark.createDataFrame([(2022, "a"), (2023, "b")], "year int, text string")

    assert (
        sorted(tables.write_table(df, str(tmp_path), ["year"]).collect())
        == df.collect()
    )
    assert len(list(tmp_path.glob("*/year=*"))) == 2


def test_csv_report_is_single_sorted_file(spark, tmp_path):
    df = spark.createDataFrame([(2, ' "b", c '), (1, "a")], "rank_no int, text string")

    tables.publish_csv_report(df, str(tmp_path), "rank_no")

    assert read_report_part(tmp_path).text.tolist() == ["a", ' "b", c ']


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY)).as_uri()

    assert all(
        file.startswith(checkpoint_uri)
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    def write_scratch_file() -> Path:
        return Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )

    existing_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(file.exists() for file in scoped_files)

    assert (
        existing_file.exists()
        and write_scratch_file().exists()
        and not any(file.exists() for file in scoped_files)
    )
