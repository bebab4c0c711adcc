"""Fixtures shared by all tests."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgermart.session import start_session
from tests.awkward_bank import write_edge_case_archive
from tests.support import LARGE_INPUT_CONF, settings, write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # PySpark converts timestamps to naive datetimes in the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
    }
    session = start_session("local[4]", local_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_bank(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths on small data: split hot keys and disable automatic broadcast joins."""
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Parametrize a test over the small-input and large-input code paths."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "huge" else {}):
        yield
