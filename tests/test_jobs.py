"""Tests that every job with an exact result matches its pure-Python reference implementation."""

from __future__ import annotations

import pytest

from colsieve.jobs import discover_jobs
from tests.brute_force import audits, leaks, scans
from tests.helpers import assert_rows_equal

JOBS = discover_jobs()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (scans, audits, leaks)
    for name in JOBS
    if hasattr(module, name)
}


def test_only_approximate_and_model_jobs_lack_reference_implementation():
    # own_catalog_scan reads the session's tables, not these data directories; see test_scan.py.
    jobs_without_reference = (
        JOBS.keys() - REFERENCE_IMPLEMENTATIONS.keys() - {"own_catalog_scan"}
    )
    assert all(
        name.startswith(("approx_", "learned_", "pretrained_"))
        for name in jobs_without_reference
    )


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference(spark, data, name):
    expected = list(REFERENCE_IMPLEMENTATIONS[name](data))
    assert expected
    assert_rows_equal(JOBS[name](spark, data.folder), expected)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_on_empty_tables(spark, empty, name):
    assert_rows_equal(
        JOBS[name](spark, empty.folder), REFERENCE_IMPLEMENTATIONS[name](empty)
    )
