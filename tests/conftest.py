"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from requestlake.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.support import LARGE_SCALE_SETTINGS, configured

# Tests run many short jobs, which gain nothing from the JVM's slow optimizing compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
