"""Shared fixtures for the Spark session and test data sources."""

from __future__ import annotations

import os
from pathlib import Path

import hypothesis
import pytest

from quotelake.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_source

# Spark's threads make timings unpredictable, so disable Hypothesis's timing checks.
hypothesis.settings.register_profile(
    "patient", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("patient")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        # Fail any job whose join is planned as an implicit Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample():
    """Sample source with three and a half weeks of raw history and six landed runs."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Sample source covering the same period with ten times as many coins and venues."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Small edge-case source with many ties, nulls, duplicates and inconsistent spellings."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def source(tmp_path_factory):
    """Return a function that writes rows to a new source folder and returns its path."""
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def location(tmp_path):
    """Return the output path for a test's dataset."""
    return str(tmp_path / "dataset")


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
