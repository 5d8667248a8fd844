"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from frostline.schemas import TABLE_SCHEMAS
from frostline.sources.standard_masters import STANDARD_MASTERS
from tests.awkward_data import write_edge_case_data
from tests.support import append_to_tables, create_local_session, read_table_rows

# Property tests compete with Spark for CPU, so per-example timings are unreliable.
settings.register_profile(
    "untimed",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, awkward_dir) -> str:
    """Return a data directory in which only the master tables and saved models are populated."""
    populated_tables = {
        name: read_table_rows(awkward_dir, name)
        for name in (*STANDARD_MASTERS, "model_trees")
    }
    return append_to_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(TABLE_SCHEMAS, []) | populated_tables,
    )
