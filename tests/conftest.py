import os
from pathlib import Path

import pytest

from parkpulse.session import build_session
from tests.messy import generate_messy_tables
from tests.support import planning_for_large_data, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    """A realistic sample warehouse with a few thousand memberships."""
    return sample("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """A warehouse with ten times the rows of ``sample_dir``, which should train better models."""
    return sample("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """A small warehouse with many nulls, duplicates, hot keys and boundary dates."""
    return write_warehouse(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A warehouse with empty fact tables."""
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_of(tmp_path_factory):
    """A factory that writes the given tables to a temporary warehouse and returns its path."""
    return lambda **tables: write_warehouse(
        tmp_path_factory.mktemp("warehouse"), **tables
    )


@pytest.fixture
def large_data_plans(spark):
    with planning_for_large_data(spark):
        yield
