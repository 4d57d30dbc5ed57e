"""Test helpers for comparing results and building small input DataFrames."""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterable
from contextlib import contextmanager, redirect_stdout
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession

from colsieve import NameModel
from colsieve.keys import COLUMN_FIELDS


def plain(value):
    """Recursively convert rows, structs and arrays to nested tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert rows are equal in any order, with a float tolerance for summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def make_long_df(spark: SparkSession, values: Iterable, column: str = "c") -> DataFrame:
    """Build a long-format DataFrame from the values of a single column."""
    rows = [("cat", "sch", "t", column, value) for value in values]
    return spark.createDataFrame(rows, f"{COLUMN_FIELDS}, string_value string")


def make_text_df(spark: SparkSession, texts: Iterable) -> DataFrame:
    """Build a DataFrame of texts, using each text's index as its ``id``."""
    return spark.createDataFrame(
        list(enumerate(texts)), "id bigint, text string"
    ).coalesce(1)


def make_stub_model() -> NameModel:
    """Build a stub model that tags each ``LABEL=confidence`` and fails on batches with 'boom'."""

    def tag(texts):
        if any("boom" in text for text in texts):
            raise ValueError(f"cannot read {texts}")
        batch_matches = (re.finditer(r"([A-Z]+)=([\d.]+)", text) for text in texts)
        return [
            [(*match.span(), match[1], float(match[2])) for match in matches]
            for matches in batch_matches
        ]

    return NameModel("Scripted", lambda: tag)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_operator_output_rows(df: DataFrame, operator: str) -> int:
    """Return an operator's output row count. ``df`` must have been collected with AQE disabled."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == operator:
            total += node.metrics().apply("numOutputRows").value()
    return total


def sum_task_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Run ``action`` and sum a metric, such as ``inputRecords``, across its tasks."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in tracked_ids
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override session configs, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = map(plain, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )
