"""Shared fixtures: a local Spark session and input datasets used by several test modules."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import generate_edge_case_feeds
from tests.support.landing import write_landing
from transitloom.session import ROWS_PER_TASK, build_session, local_settings

pytest.register_assert_rewrite("tests.support.comparison")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        local_settings(cores=8) | {"spark.sql.shuffle.partitions": "3"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session where even small groups exceed the per-task row limit, with auto-broadcast off."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, 12)
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def small_sample() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small landing directory populated with edge-case rows."""
    return write_landing(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def nothing(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A landing directory with empty tables."""
    return write_landing(tmp_path_factory.mktemp("nothing"), [])


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
