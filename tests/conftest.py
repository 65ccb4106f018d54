"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tablewright.session import build_session
from tests import odd_rows
from tests.tables import write_parquet


@pytest.fixture(scope="session")
def checkpoint_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("checkpoints")


@pytest.fixture(scope="session")
def spark(checkpoint_dir):
    session = build_session(
        "tablewright-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.sql.shuffle.partitions": "8",
            # This zone has a DST gap at midnight, exposing any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Create a data directory with a few edge-case rows per table."""
    return _write_data_folder(tmp_path_factory.mktemp("odd"), odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a data directory in which all tables are empty except the two lookup tables."""
    return _write_data_folder(
        tmp_path_factory.mktemp("empty"), [(s, []) for s, _ in odd_rows.TABLES]
    )


def _write_data_folder(data_dir: Path, tables) -> str:
    for schema, rows in [*odd_rows.LOOKUPS, *tables]:
        write_parquet(data_dir / f"{schema.name}.parquet", schema, rows)
    return str(data_dir)
