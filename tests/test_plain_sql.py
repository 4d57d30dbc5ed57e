"""Check that Spark jobs return the same columns and rows as their reference SQL in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from colsieve.jobs import discover_jobs
from colsieve.plans import in_plain_sql
from tests.helpers import assert_rows_equal

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def database(small):
    with duckdb.connect() as connection:
        for path in Path(small.folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


@pytest.mark.parametrize(
    "name", [name for name in JOBS if hasattr(in_plain_sql, name.upper())]
)
def test_job_matches_reference_sql(spark, small, database, name):
    expected = database.sql(getattr(in_plain_sql, name.upper()))
    actual = JOBS[name](spark, small.folder)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())
