"""Tests for operators on adversarial inputs and for the physical plans of scans."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from colsieve.estate import CRM_TABLES, DataEstate
from colsieve.limits import BROADCAST_BYTES, ROWS_PER_KEY
from colsieve.operators.graph import (
    connected_components,
    find_nearest_labeled_ancestors,
)
from colsieve.operators.joins import MaterializedLookup, join_skewed
from colsieve.operators.mentions import find_term_matches
from colsieve.operators.overlaps import OverlapGraph
from colsieve.operators.sampling import sample_keys_by_hash
from colsieve.scan import compute_scan_stats
from colsieve.sources import parquet
from colsieve.sources.shared import get_job_dir
from tests.brute_force.data import md5, find_term_spans
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    count_operator_output_rows,
    settings,
    sum_task_metric,
    make_text_df,
)

SHUFFLE_JOIN_CONFIG = {
    BROADCAST_BYTES.setting: "100",
    ROWS_PER_KEY.setting: "1000",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_lookup_is_broadcast_within_limit_and_otherwise_salts_hot_keys(spark):
    lookup = MaterializedLookup(spark.range(10).toDF("key"), ["key"])
    df = spark.range(32_000, numPartitions=32).selectExpr(
        "IF(id % 10 = 0, id, 7) AS key"
    )
    assert "BroadcastHashJoin" in get_plan_operators(lookup.attach(df))
    with settings(spark, SHUFFLE_JOIN_CONFIG):
        joined_df = lookup.attach(df)
        assert "SortMergeJoin" in get_plan_operators(joined_df)
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 28_801
    assert max(partition_sizes) < 28_801 / 3


def test_salted_join_replicates_lookup_rows_only_for_hot_keys(spark):
    df = spark.range(10_000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, SHUFFLE_JOIN_CONFIG):
        joined_df = join_skewed(df, lookup_df, ["key"], "left")
        assert_rows_equal(joined_df, df.join(lookup_df, "key", "left"))
    assert count_operator_output_rows(joined_df, "Generate") == 5_000 + 2


def test_salted_join_preserves_columns_with_any_name(spark):
    extra_columns = (
        f"id AS `{name}`" for name in ("_hot", "_salt", "_salts", "count", "a.b")
    )
    df = spark.range(3_000).selectExpr("id % 2 AS key", *extra_columns)
    lookup_df = spark.range(1).selectExpr("id AS key", "'found' AS value")
    with settings(spark, SHUFFLE_JOIN_CONFIG):
        assert_rows_equal(
            join_skewed(df, lookup_df, ["key"], "left"),
            df.join(lookup_df, "key", "left"),
        )


def test_nearest_labeled_ancestors_handles_long_chain_and_cycle(spark):
    nodes_df = spark.range(1_100).selectExpr(
        "id AS node",
        "IF(id = 1000, 1099, id - 1) AS parent",
        "IF(id = 0, 'X', NULL) AS label",
    )
    assert_rows_equal(
        find_nearest_labeled_ancestors(nodes_df),
        [(node, 0, "X", node) for node in range(1_000)],
    )


def test_connected_components_of_random_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 900)), (7, 7)]
    expected = [
        *((node, 0) for node in path),
        *((node, 500) for node in (*range(500, 900), 999)),
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_spanning_links_preserve_components_with_far_fewer_edges(spark):
    rng = random.Random(0)
    near_duplicates = [sorted(rng.sample(range(100, 160), 55)) for _ in range(200)]
    member_lists = near_duplicates + [
        sorted(rng.sample(range(102), 4)) for _ in range(330)
    ]
    sizes = Counter(node for members in member_lists for node in members)
    overlap_counts = Counter(
        pair for members in member_lists for pair in combinations(members, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlap_counts.items()
        if n >= 3 and 10 * n >= max(sizes[a], sizes[b])
    ]

    graph = OverlapGraph(
        spark.createDataFrame(zip(member_lists), "members array<long>"), 3, 10
    )
    spanning_df = graph.spanning_links()
    spanning_edges = {tuple(sorted(edge)) for edge in spanning_df.collect()}
    assert spanning_edges <= set(edges) and len(spanning_edges) < len(edges) / 5
    expected_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_rows_equal(connected_components(spanning_df), expected_df)


@pytest.mark.parametrize("size", [1, 50, 1_500])
def test_hash_sample_handles_heavily_duplicated_key(spark, size):
    expected_keys = sorted(range(20_000), key=md5)[:size]
    df = spark.range(40_000).selectExpr(
        "'hot' AS name", f"IF(id < 20000, id, {expected_keys[0]}) AS key"
    )
    expected = [("hot", key, rank) for rank, key in enumerate(expected_keys, 1)]
    assert_rows_equal(
        sample_keys_by_hash(df, ["name"], "key", size).drop("digest"), expected
    )


def test_hash_sample_handles_keys_with_only_large_hashes(spark):
    df = (
        spark.range(20_000)
        .where("md5(string(id)) > 'c'")
        .selectExpr("'split' AS name", "id")
    )
    expected_keys = sorted((key for key in range(20_000) if md5(key) > "c"), key=md5)[
        :10
    ]
    assert_rows_equal(
        sample_keys_by_hash(df, ["name"], "id", 10).select("id"), zip(expected_keys)
    )


def test_overlap_graph_prunes_unlinkable_nodes_before_generating_pairs(spark):
    # Each of 60 columns has one address, which they all share with one large column.
    member_rows = [([*range(61)],), *[([60],)] * 500]
    graph = OverlapGraph(
        spark.createDataFrame(member_rows, "members array<long>"), 3, 10
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        edges_df = graph.spanning_links()
        assert edges_df.collect() == []
    assert count_operator_output_rows(edges_df, "Generate") < 70


def test_join_based_term_matching_is_equivalent_to_deny_list(spark):
    rng = random.Random(0)
    alphabet = [*"aab1_   -.\n", "é", "😀"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(300)]
    terms = ["".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(400)]
    terms_df = spark.createDataFrame(zip([None, *terms]), "term string")
    matches_df = find_term_matches(
        make_text_df(spark, [*texts, None]), "id", "text", terms_df
    )
    expected_spans = (find_term_spans(frozenset(terms), text) for text in texts)
    assert_rows_equal(
        matches_df,
        [(text_id, spans) for text_id, spans in enumerate(expected_spans) if spans],
    )


@pytest.mark.parametrize("limits", [{}, SHUFFLE_JOIN_CONFIG])
def test_term_matching_deduplicates_rows_and_skips_null_keys(spark, limits):
    terms = ["a b", "a b c", "b", "é"]
    texts = {1: "🙂 a b c, xa b; a b", 2: "", 3: "aé é a", 4: "x a b " * 5000}
    rows = [*texts.items(), *texts.items(), (5, None), (None, "a b")]
    terms_df = spark.createDataFrame(zip([*terms, *terms, "", None]), "term string")
    with settings(spark, limits):
        df = spark.createDataFrame(rows, "id bigint, text string")
        matches_df = find_term_matches(df, "id", "text", terms_df)
        assert_rows_equal(
            matches_df,
            [(key, find_term_spans(frozenset(terms), texts[key])) for key in (1, 3, 4)],
        )


def test_term_matching_shuffle_size_stays_close_to_input_size(spark):
    words_expr = "transform(sequence(1, 50), n -> left(md5(concat(id, '-', n)), 4))"
    texts_df = spark.range(4000, numPartitions=2).selectExpr(
        "id", f"concat_ws(' ', {words_expr}) AS text"
    )
    terms_df = spark.createDataFrame([("beef",), ("face fade",)], "term string")

    def run_search():
        matches_df = find_term_matches(texts_df, "id", "text", terms_df)
        assert matches_df.collect() and "SortMergeJoin" in get_plan_operators(
            matches_df
        )

    baseline_bytes = sum_task_metric(
        spark, "shuffleWriteBytes", texts_df.repartition("id").collect
    )
    assert (
        sum_task_metric(spark, "shuffleWriteBytes", run_search) < 1.2 * baseline_bytes
    )


def test_job_dir_is_under_session_checkpoint_dir(spark):
    assert get_job_dir(spark, "scan").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_job_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_job_dir(cluster_session, "scan")


@pytest.mark.parametrize(
    "kind, python_steps", [("patterns", 0), ("patterns_and_names", 1)]
)
def test_full_scan_reads_once_and_shuffles_only_partial_aggregates(
    spark, small, monkeypatch, kind, python_steps
):
    monkeypatch.setattr(parquet, "is_coarse", lambda *_: False)
    estate = DataEstate(spark, small.folder)
    stats_df = compute_scan_stats(
        spark, estate.catalog.tables(CRM_TABLES), getattr(estate, kind)()
    )
    operators = get_plan_operators(stats_df)
    assert (operators.count("Scan"), operators.count("Exchange")) == (4, 1)
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert [op for op in operators if "Python" in op] == [
        "ArrowEvalPython"
    ] * python_steps
    plan = get_physical_plan(stats_df)
    assert plan.count("regexp_instr") == 1
    assert not any(
        "bigint" in read_schema for read_schema in re.findall("ReadSchema: .*", plan)
    )
