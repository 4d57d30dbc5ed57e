"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from colsieve.operators.sampling import random_sample_per_group
from colsieve.plans import estimates
from tests.brute_force import scans
from tests.brute_force.data import lower
from tests.helpers import assert_rows_equal


def test_approx_distinct_identifiers(spark, data):
    groups = defaultdict(list)
    for cell in data.cells():
        catalog, schema = cell.column[:2]
        for hit in data.hits(cell.text):
            groups["schema", catalog, schema, hit.entity_type].append(lower(hit.text))
            groups["catalog", catalog, None, hit.entity_type].append(lower(hit.text))
    rows = estimates.approx_distinct_identifiers(spark, data.folder).collect()
    assert_rows_equal(
        (row[:5] for row in rows), ((*key, len(hits)) for key, hits in groups.items())
    )
    for row in rows:
        assert row.distinct_estimate == pytest.approx(
            len(set(groups[row[:4]])), rel=0.05, abs=2
        )


def test_approx_confidence_quantiles(spark, data):
    groups = defaultdict(list)
    for cell in data.cells():
        for tag in data.tags(cell.text):
            groups[*cell.column[:2], tag.entity_type].append(tag.source.confidence)
    rows = estimates.approx_confidence_quantiles(spark, data.folder).collect()
    assert_rows_equal(
        (row[:4] for row in rows),
        ((*key, len(scores)) for key, scores in groups.items()),
    )
    for row in rows:
        confidences = groups[row[:3]]
        for quantile, estimate in zip((0.1, 0.5, 0.9), (row.p10, row.p50, row.p90)):
            assert estimate in confidences
            assert sum(score < estimate for score in confidences) <= (
                quantile + 0.01
            ) * len(confidences)
            assert sum(score <= estimate for score in confidences) >= (
                quantile - 0.01
            ) * len(confidences)


def test_approx_frequent_hits(spark, data):
    hits = [
        (hit.entity_type, hit.text)
        for cell in data.cells()
        for hit in data.hits(cell.text)
    ]
    hit_counts = Counter(hits)
    type_counts = Counter(entity_type for entity_type, _ in hits)
    rows = estimates.approx_frequent_hits(spark, data.folder).collect()
    frequent_hits = {
        hit for hit, count in hit_counts.items() if count >= 0.01 * type_counts[hit[0]]
    }
    assert frequent_hits and frequent_hits <= {row[:2] for row in rows}
    for row in rows:
        assert row.type_hits == type_counts[row.entity_type]
        assert hit_counts[row[:2]] >= 0.005 * row.type_hits
        assert abs(row.count_estimate - hit_counts[row[:2]]) <= 0.005 * row.type_hits


def test_approx_scan_scores(spark, data):
    exact_report = data.pattern_report(data.cells())
    column_sizes = Counter(cell.column for cell in data.cells())
    assert max(column_sizes.values()) > 1_000
    rows_by_key = {
        row[:5]: row
        for row in estimates.approx_scan_scores(spark, data.folder).collect()
    }
    assert rows_by_key.keys() <= exact_report.keys()
    for key, row in rows_by_key.items():
        assert row.total_values == column_sizes[key[:4]]
        assert row.sampled_values == min(row.total_values, 1_000)
    for key, finding in exact_report.items():
        estimate = rows_by_key[key].score_estimate if key in rows_by_key else 0
        tolerance = 0.09 if column_sizes[key[:4]] > 1_000 else 1e-9
        assert estimate == pytest.approx(finding.score, abs=tolerance)


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).selectExpr(
        "'hot' AS name", "IF(id < 10000, -1, id) AS value"
    )
    sample = random_sample_per_group(df, ["name"], 900, seed=1).collect()
    assert len(sample) == 900
    assert sum(row.value == -1 for row in sample) == pytest.approx(300, abs=60)


def test_progressive_sample_doubles_over_multiple_rounds(spark, awkward):
    expected = list(scans.progressive_sample_scan(awkward, first_size=3))
    assert max(row[4] for row in expected) > 7
    assert_rows_equal(
        estimates.progressive_sample_scan(spark, awkward.folder, first_size=3), expected
    )


@pytest.mark.parametrize(
    "name", [name for name in dir(estimates) if name.startswith("approx_")]
)
def test_empty_input_returns_no_estimates(spark, empty, name):
    assert getattr(estimates, name)(spark, empty.folder).collect() == []
