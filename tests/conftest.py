import os
from pathlib import Path

import pytest

from cutline.session import build_session
from tests.contest import edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "4g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to the generated dataset with 10 seasons."""
    return _generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to the generated dataset with 100 seasons."""
    return _generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """Return the path to the generated dataset with 1,000 seasons."""
    return _generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    """Write a few handcrafted seasons that cover edge cases and return the dataset path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables())
