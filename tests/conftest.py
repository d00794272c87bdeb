"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from scorehall.session import build_session
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_rows

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour UTC offset to catch results that depend on time zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("scorehall tests", local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def override(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the sample dataset, which has about 500 candidates."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a small edge-case dataset and return its path.

    The data is dominated by nulls, duplicates, ties, extreme ids and malformed payloads.
    """
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())
