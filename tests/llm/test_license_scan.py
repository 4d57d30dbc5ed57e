"""Tests for license signature matching and the resolution of overlapping matches."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from colsieve.llm.license_scan import SignatureMatcher, scan_licenses
from colsieve.llm.license_signatures import SIGNATURES, Signature
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import find_common_notices
from tests.llm.samples import EDGE_CASE_ROWS, documents

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2",
        "llvm-exception",
    ],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
    "Dual licensed: GPLv2 or BSD-3-Clause": ["gpl-2", "bsd-3-clause"],
    "licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "under the GNU Lesser General Public License": ["lgpl"],
    "GNU General Public License as published by\n"
    " * the Free Software Foundation; either version 2": ["gpl-2"],
    "subject to the terms of the Mozilla Public License, v. 2.0.": ["mpl-2"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa"],
    "Creative Commons Attribution 4.0": ["cc-by"],
    "CC BY-NC-SA 3.0": ["cc-by-nc", "cc-by-nc-sa"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2020. Tous droits réservés. All Rights Reserved": ["all-rights-reserved"] * 2,
    "This code is not released under the GPL, but is compatible with the GPLv3.": [],
    "It is not in the public domain.": [],
    "Sie kommt mit dem Zug. Submit the license plate; the Apache helicopter left.": [],
}


def find_license_labels(text: str, signatures=SIGNATURES) -> list[str]:
    return [match[0] for match in SignatureMatcher(signatures).scan(text.encode())[1]]


@pytest.mark.parametrize("text", NOTICES)
def test_notice_matches_expected_labels(text):
    assert find_license_labels(text) == NOTICES[text]


def test_keyword_prefilter_has_no_false_negatives():
    assert len(SIGNATURES) > 200
    for signature in SIGNATURES:

        @settings(max_examples=8, derandomize=True, database=None, deadline=None)
        @given(
            st.from_regex(signature.pattern, fullmatch=True),
            st.just(signature.keywords),
        )
        def assert_contains_keyword(text, keywords):
            assert set(text.split()) & set(keywords)

        assert_contains_keyword()


def test_overlaps_resolve_by_priority_then_length_then_order():
    def make_signature(
        pattern: str, priority: int, label: str | None = None
    ) -> Signature:
        return Signature(label or pattern, (pattern[0],), pattern, priority)

    assert find_license_labels(
        "a b c", [make_signature("a b c", 1), make_signature("b", 2)]
    ) == ["b"]
    assert find_license_labels(
        "a b c b", [make_signature("b", 1), make_signature("a b c", 1)]
    ) == ["a b c", "b"]
    assert find_license_labels(
        "a b c", [make_signature("b c", 1, "first"), make_signature("a b", 1, "second")]
    ) == ["first"]


def test_positions_are_code_point_offsets_into_original_text(spark):
    text = "😀 é: UNDER  the\nMIT-License!"
    [match] = scan_licenses(documents(spark, [(1, text)])).first().licenses
    assert (match.first_word, text[match.start : match.end]) == (
        2,
        "UNDER  the\nMIT-License",
    )


def test_common_notices_match_brute_force_on_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "not released under the MIT license; cc by ncx, écc by nc, cc_by_nc"),
        (21, "Apache License, Version 20. apache license version 2.0"),
        (22, "filler " * 100_000 + "CC BY-NC " * 5_000),
    ]
    scanned_df = scan_licenses(documents(spark, rows, "n_words", "licenses", "label"))
    assert scanned_df.columns == ["doc_id", "text", "n_words", "licenses", "label"]
    notices_expr = (
        "transform(filter(licenses, l -> l.pinned), l -> struct(l.first_word, l.label))"
    )
    expected = [(doc_id, *find_common_notices(text)) for doc_id, text in rows]
    assert_rows_equal(
        scanned_df.selectExpr("doc_id", "n_words", notices_expr), expected
    )
    assert scan_licenses(documents(spark, [])).collect() == []
