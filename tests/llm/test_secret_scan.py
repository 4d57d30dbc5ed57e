"""Tests for pattern- and entropy-based secret detection. All credentials here are synthetic."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

from pyspark.sql import functions as F

from colsieve.llm.secret_scan import SecretScanner, max_window_entropy
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import find_formatted_secrets
from tests.llm.samples import EDGE_CASE_ROWS, documents

RANDOM_KEY = "q7Zp2LxV9tKe4WbN0sYh6RdUm3Gc"
HEX_KEY = "9f3b1c7e5a20d8461e7cb5f09a3d2c84"


def scan_secret_spans(spark, texts, scanner=SecretScanner()) -> list[list[tuple]]:
    scanned_df = scanner.scan(documents(spark, enumerate(texts))).select(
        "doc_id", "secrets"
    )
    return [[*map(tuple, row.secrets)] for row in sorted(scanned_df.collect())]


def test_known_formats_match_python_reference(spark):
    rng = random.Random(0)
    parts = ["token", "PassWd", "api_key", "ſecret", "=", " : ", "'", " ", "😀"]
    parts += ["AKIA", "ZQ7W3R", "0f3a9c1e77b"]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, "".join(rng.choices(parts, [*[1] * 11, 6], k=40)))
            for n in range(100, 400)
        ),
        (400, "token=secret= abcdefghij"),
        (401, f"é password='{HEX_KEY}' " * 5_000),
    ]
    scanned_df = SecretScanner().scan(documents(spark, rows, "secrets", "start", "x"))
    format_spans = F.filter("secrets", lambda span: ~span.kind.startswith("entropy"))
    assert_rows_equal(
        scanned_df.select("doc_id", format_spans),
        [(i, find_formatted_secrets(text)) for i, text in rows],
    )
    assert not any(
        operator in get_physical_plan(scanned_df)
        for operator in ("EvalPython", "Arrow", "Exchange")
    )
    assert SecretScanner().scan(documents(spark, [])).collect() == []


def test_incremental_window_entropy_matches_brute_force(spark):
    def entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(0)
    texts = [
        "ab" + "".join(rng.choices("abcdef"[: 1 + n % 6], k=6 + n)) for n in range(60)
    ]
    max_entropy_df = documents(spark, enumerate(texts)).select(
        "text", max_window_entropy(F.col("text"), "abcdef", 8)
    )
    expected = [
        (t, max(entropy(t[i : i + 8]) for i in range(len(t) - 7))) for t in texts
    ]
    assert_rows_equal(max_entropy_df, expected)


def test_detects_each_secret_kind_without_duplicate_spans(spark):
    expected_spans = {
        f"é {RANDOM_KEY}.": [("entropy_base64", 2, 30)],
        HEX_KEY.upper(): [("entropy_hex", 0, 32)],
        "JBSWY3DPKH7QX2MZR5TN": [("entropy_base32", 0, 20)],
        "1z" * 200 + RANDOM_KEY: [("entropy_base64", 0, 428)],
        HEX_KEY: [("hex", 0, 32)],
        f"secret: {RANDOM_KEY}": [("assign", 0, 36)],
    }
    assert scan_secret_spans(spark, expected_spans) == list(expected_spans.values())


def test_scans_long_runs_without_truncation(spark):
    benign_text = "camelCase_" * 30_000
    blob = "1z" * 100_000 + RANDOM_KEY
    assert scan_secret_spans(spark, [benign_text, blob]) == [
        [],
        [("entropy_base64", 0, len(blob))],
    ]


def test_high_recall_on_random_keys(spark):
    rng = random.Random(0)
    alphabets = [string.ascii_letters + string.digits, "0123456789ABCDEF"] * 100
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets]
    assert sum(map(bool, scan_secret_spans(spark, keys))) >= 197


def test_allow_list_suppresses_false_positives_but_not_known_formats(spark):
    benign_texts = [
        "AbstractSingletonProxyFactoryBean",
        "org/wiki/Quick_brown_fox_jumps_2019",
        "3f2b8c1e-9d4a-4e7b-a5c6-0f1d2e3b4a59",
        f"sha256-{RANDOM_KEY}",
        "Zwölfboxkaempferjagdquersylt",
    ]
    assert not any(scan_secret_spans(spark, benign_texts))
    assert all(scan_secret_spans(spark, benign_texts, SecretScanner(allow_list=())))
    assert scan_secret_spans(spark, ["AKIAQ7W3R9EXAMPLE"]) == [[("access", 0, 17)]]


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    redactions = {
        f"😀 token={HEX_KEY}\ufeff and {RANDOM_KEY}": "😀 #\ufeff and #",
        f"{HEX_KEY}AKIAQ7W3R9T2Y8U4 end": "# end",
        f"{HEX_KEY} é " * 20_000: "# é " * 20_000,
    }
    rows = [*EDGE_CASE_ROWS, *((99, text) for text in redactions)]
    df = documents(spark, rows).withColumn("n", F.lit(-1))
    redacted_df = SecretScanner().redact(df, mark="#", length="n")
    expected = [
        *((*row, -1) for row in EDGE_CASE_ROWS),
        *((99, redacted, len(redacted)) for redacted in redactions.values()),
    ]
    assert_rows_equal(redacted_df, expected)
