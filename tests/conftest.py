"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from pestle.session import build_session
from tests.on_bounds import make_boundary_tables
from tests.support import write_extract
from tests.unruly import generate_dirty_tables


def get_sample_extract_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample extract {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Daylight saving time and a half-hour offset expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("pestle-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to a realistic sample extract."""
    return get_sample_extract_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Path to a realistic extract large enough for testing estimates and models."""
    return get_sample_extract_path("sf0.1")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    """Path to a small, dirty extract with many nulls, duplicates, ties and timestamps on window boundaries."""
    return write_extract(
        tmp_path_factory.mktemp("unruly"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def on_bounds_dir(tmp_path_factory) -> str:
    """Path to an extract that places each kind of timestamp on each window boundary, one at a time."""
    return write_extract(tmp_path_factory.mktemp("on_bounds"), **make_boundary_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Path to an extract whose tables are empty."""
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
