"""Tests for strict parsing of landing zone files. The malformed files are synthetic."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from colsieve import PatternDetector, Recognizer
from colsieve.plans.landing import MissingLinesError, scan_csv_folder, scan_json_folder
from colsieve.sources.landing import read_csv, write_csv
from tests.awkward import FRAGMENTS, SEPARATORS
from tests.helpers import assert_rows_equal, make_text_df

SCHEMA = "id bigint, text string"
CODE_DETECTOR = PatternDetector([Recognizer("codes", "CODE", regex=r"\b\d{3}\b")])
VALID_LINES = ['{"id": 1, "text": "470"}', ' {"text": "none", "other": [1]} ', "{}"]
MALFORMED_LINES = [
    '{"id": 2, "text": "470"',
    '{"id": 3, "text": "470"} more',
    '{"id": "x", "text": "470"}',
    '{"id": 4}, {"id": 5}',
    '[{"id": 6}]',
    "null",
    "",
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        *FRAGMENTS,
        *SEPARATORS,
        *(f'a{s}"b\\"{s}' for s in SEPARATORS),
        "x" * 100_000,
    ]
    write_csv(make_text_df(spark, texts), f"{tmp_path}/csv")
    assert_rows_equal(read_csv(spark, f"{tmp_path}/csv", SCHEMA), enumerate(texts))


@pytest.mark.parametrize("content", ["key,text\n1,470\n", "id,text\n1,470,extra\n"])
def test_csv_scan_fails_on_header_mismatch_or_malformed_row(spark, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        scan_csv_folder(spark, str(tmp_path), SCHEMA, "notes", CODE_DETECTOR)


def test_malformed_json_lines_are_quarantined_unchanged_and_counted(spark, tmp_path):
    def scan(lines_written: int):
        options = {
            "quarantine_dir": f"{tmp_path}/{lines_written}",
            "lines_written": lines_written,
        }
        return scan_json_folder(
            spark, f"{tmp_path}/lines", SCHEMA, "notes", CODE_DETECTOR, **options
        )

    (tmp_path / "lines").write_text(
        "".join(f"{line}\n" for line in VALID_LINES + MALFORMED_LINES)
    )
    assert_rows_equal(scan(10), [("text", "CODE", 1, 0.5, 1.0, len(MALFORMED_LINES))])
    assert_rows_equal(spark.read.text(f"{tmp_path}/10"), zip(MALFORMED_LINES))
    with pytest.raises(MissingLinesError):
        scan(11)
