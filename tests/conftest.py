"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from shelfrank.session import get_session
from tests.helpers import force_skew_handling
from tests.odd_shop import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with daylight saving time, to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Europe/Warsaw",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_shop():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_shop():
    """A dataset large enough for models to learn user preferences."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd_shop"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    """A dataset in which every table except ``training_runs`` is empty."""
    tables = {
        name: rows if name == "training_runs" else []
        for name, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty_shop"), tables)


@pytest.fixture
def eager_splitting():
    with force_skew_handling():
        yield
