"""Shared fixtures for the Spark session and input datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from dealmeter import build_session
from dealmeter.sinks.store import Store
from tests.awkward import generate_edge_case_tables
from tests.example import EXAMPLE
from tests.support import FakeRemote, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            # Allow two attempts per task, so that a test can make the first one fail.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A time zone with a half-hour offset and DST exposes any reliance on UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_source(tmp_path_factory):
    """Return a factory that writes input tables to a new folder; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def store(spark, output) -> Store:
    return Store(spark, output)


@pytest.fixture
def remote(tmp_path) -> FakeRemote:
    return FakeRemote(tmp_path / "calls")


@pytest.fixture(scope="session")
def example(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("example"), **EXAMPLE)
