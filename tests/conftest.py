"""Fixtures for all tests. ``TEST_DATA_DIR`` names the folder of sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import PROVINCE_NAMES, make_dataframe, write_tables
from topuplens.session import session_builder
from topuplens.sinks.store import Store
from topuplens.sources.tables import PROVINCES

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with a half-hour offset and DST, which must not affect results."""
    repo_root = str(Path(__file__).resolve().parents[1])
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.executorEnv.PYTHONPATH", repo_root)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with many ties, boundary values and malformed rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def provinces(spark):
    return make_dataframe(spark, PROVINCES, PROVINCE_NAMES)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
