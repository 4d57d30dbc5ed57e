"""Tests that the prefix-filtered Jaccard join exactly matches an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from colsieve.limits import BROADCAST_BYTES, ROWS_PER_KEY
from colsieve.llm import jaccard_join
from colsieve.llm.jaccard_join import JaccardJoin
from colsieve.llm.prefix_filter import JaccardBounds, PrefixIndex
from colsieve.llm.ragged import lengths_to_offsets
from tests.helpers import assert_rows_equal, settings
from tests.llm.brute_force import jaccard_groups, shingles
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_near_duplicate, prose


def make_similar_documents() -> list[tuple[int, str]]:
    """Generate duplicates, borderline near-duplicates, an edit chain and shared-passage texts."""
    rng = random.Random(0)
    passage, texts = prose(rng, 70), [prose(rng, 150)]
    for _ in range(25):
        texts.append(make_near_duplicate(rng, texts[-1], 3))
    for size, n_copies in ((12, 6), (60, 70), (300, 8), (9_000, 3)):
        original = prose(rng, size)
        texts += [
            make_near_duplicate(rng, original, rng.randint(0, 1 + size // 30))
            for _ in range(n_copies)
        ]
    texts += [f"{passage} {prose(rng, rng.randint(1, 40))}" for _ in range(40)]
    texts += [texts[-1].replace(" ", "\t \n")] * 40 + [prose(rng, 30)] * 2
    return list(zip(rng.sample(range(100, 10_000), len(texts)), texts))


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


@pytest.mark.parametrize(
    "width, percent, cell_size", [(5, 75, 128), (5, 75, 3), (2, 50, 16)]
)
def test_groups_match_brute_force(spark, width, percent, cell_size):
    rows = [
        *make_similar_documents(),
        *EDGE_CASE_ROWS,
        (None, "ONE"),
        (50, "two WORDS"),
        (51, ""),
    ]
    df = documents(spark, rows, "id", "block", "n_shingles", "digest")
    join = JaccardJoin(df, width, percent / 100, block_bytes=5_000, cell_size=cell_size)
    assert_rows_equal(join.groups(), jaccard_groups(rows, width, percent))


def test_skewed_groups_are_split_without_broadcast(spark):
    rows = make_similar_documents()
    with settings(spark, {BROADCAST_BYTES.setting: "-1", ROWS_PER_KEY.setting: "25"}):
        assert_rows_equal(
            JaccardJoin(documents(spark, rows), cell_size=8).groups(),
            jaccard_groups(rows),
        )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    rng, size = random.Random(0), 20_000
    original = prose(rng, 150)
    rows = [(n, f"{make_near_duplicate(rng, original, 1)} {n}") for n in range(size)]
    rows_compared = spark.sparkContext.accumulator(0)
    original_summarize = jaccard_join.summarize_tile

    def summarize_spy(tile, links):
        rows_compared.add(len(tile))
        return original_summarize(tile, links)

    monkeypatch.setattr(jaccard_join, "summarize_tile", summarize_spy)
    groups_df = JaccardJoin(documents(spark, rows)).groups()
    assert_rows_equal(
        groups_df.groupBy("component_id", "n_links").count(), [(0, size - 1, size)]
    )
    assert rows_compared.value == 0


def test_each_pair_of_distinct_shingle_sets_is_returned_once(spark):
    rows = sorted(make_similar_documents(), reverse=True)
    min_id_by_set = {frozenset(shingles(text)): doc_id for doc_id, text in rows}
    expected = [
        (*sorted((min_id_by_set[a], min_id_by_set[b])), len(a & b) / len(a | b))
        for a, b in combinations(min_id_by_set, 2)
        if a & b and 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert_rows_equal(
        JaccardJoin(documents(spark, rows), cell_size=5).pairs(), expected
    )


def test_similarity_threshold_is_inclusive(spark):
    spans = [(0, 104), (0, 79), (200, 304), (200, 278)]
    df = documents(spark, enumerate(numbered_words(*span) for span in spans))
    assert_rows_equal(JaccardJoin(df).pairs(), [(0, 1, 0.75)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = numbered_words(0, 50)
    text_b = numbered_words(50, 99)
    rows = [
        (3, text_a),
        (2, f"{text_a} more"),
        (7, text_b),
        (7, text_b),
        (8, None),
        (None, text_a),
    ]
    df = documents(spark, rows, "stays", "row", "a.b").select(
        "text", "stays", "doc_id", "`a.b`"
    )
    deduplicated_df = JaccardJoin(df).deduplicated()
    assert deduplicated_df.columns == df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[2], rows[4], rows[5]]
    )


def test_salted_join_drops_all_rows_of_a_removed_id(spark):
    text_a = numbered_words(0, 50)
    text_b = numbered_words(50, 99)
    df = documents(spark, [(1, text_a), (2, text_a), (2, text_b)], "_hot", "_salt")
    with settings(spark, {BROADCAST_BYTES.setting: "-1", ROWS_PER_KEY.setting: "1"}):
        assert_rows_equal(
            JaccardJoin(df).deduplicated(), [(1, text_a, "extra", "extra")]
        )


def test_empty_table_has_no_groups(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.groups().collect() == join.pairs().collect() == []


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
def test_prefix_index_finds_all_similar_pairs(percent):
    rng = random.Random(percent)
    base_sets = [rng.sample(range(60), rng.randint(1, 40)) for _ in range(6)]
    sets = [
        sorted({*rng.choice(base_sets)[rng.randint(0, 3) :], rng.randrange(60)})
        for _ in range(200)
    ]
    sorted_by_size = sorted(
        (len(shared) + rng.choice([0, 0, 2]), shared) for shared in sets
    )
    sizes, sets = zip(*sorted_by_size)
    index = PrefixIndex(
        np.array(sizes),
        np.concatenate(sets),
        lengths_to_offsets([*map(len, sets)]),
        JaccardBounds(percent / 100),
    )
    actual = [
        pair
        for batch in index.similar_pairs(np.arange(len(sets)))
        for pair in zip(*batch)
    ]
    overlaps = (
        (b, a, len({*sets[a]} & {*sets[b]}))
        for a, b in combinations(range(len(sets)), 2)
    )
    expected = [
        (b, a, n)
        for b, a, n in overlaps
        if 100 * n >= percent * (sizes[a] + sizes[b] - n)
    ]
    assert expected and sorted(actual) == sorted(expected)
