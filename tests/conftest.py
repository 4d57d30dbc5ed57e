"""Shared pytest fixtures for the SparkSession and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tests.brute_force.data import ReferenceDataset

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Use a time zone with daylight saving time to catch time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small() -> ReferenceDataset:
    return ReferenceDataset(_get_test_data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def medium() -> ReferenceDataset:
    return ReferenceDataset(_get_test_data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> ReferenceDataset:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return ReferenceDataset(data_dir)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> ReferenceDataset:
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(data_dir, settings_only=True)
    return ReferenceDataset(data_dir)


@pytest.fixture(params=["medium", "awkward"])
def data(request) -> ReferenceDataset:
    return request.getfixturevalue(request.param)
