"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from racetrace.session import build_session, temporary_settings
from tests.odd_tables import generate_edge_case_rows
from tests.support import FORCE_SLICING_CONF, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["whole", "sliced"])
def either_path(request, spark):
    """Run a test twice: once with unsliced groups, and once with all but the smallest groups sliced as hot keys."""
    with temporary_settings(
        spark, FORCE_SLICING_CONF if request.param == "sliced" else {}
    ):
        yield


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
