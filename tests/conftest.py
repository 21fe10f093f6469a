"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests import awkward_shop
from tests.ahead import CLUSTER_SETTINGS
from tests.rows import write_tables
from tillbook.session import build_session, default_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillbook-tests",
        {
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark):
    with default_settings(spark, CLUSTER_SETTINGS):
        assert all(
            spark.conf.get(key) == value for key, value in CLUSTER_SETTINGS.items()
        )
        yield


@pytest.fixture(scope="session")
def sample_data():
    """Gives the folder of the sample tables at a scale such as `sf0.01`."""

    def get_data_dir(scale_factor):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
        return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))

    return get_data_dir


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_shop.tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
