import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import write_edge_case_tables
from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    session = build_session("tillroll tests", spark_conf)
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    """Path to the sample retail tables with about 1,000 order lines."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Path to the sample retail tables with about 10,000 order lines, enough for model evaluation."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Path to the sample retail tables with about 8,000 customers, for models with one example per customer."""
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the small dataset with edge-case rows added and each table split across multiple files."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(Path(small_data), output_dir)
    return str(output_dir)
