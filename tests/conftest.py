"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from gridcast.jobs.output import OutputStore
from gridcast.session import build_session
from tests.awkward_tables import write_edge_case_tables

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "gridcast-tests",
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # A half-hour offset and different DST rules expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(data_dir, tmp_path_factory):
    """Path to the sf0.001 tables with nulls, duplicates, non-finite numbers and edge cases added."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def output(spark, tmp_path):
    return OutputStore(spark, tmp_path / "output")
