"""Tests for each stage of the corpus pipeline. All texts and the password are synthetic."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import count_sequences, split_into_chunks
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_near_duplicate,
    make_labeled_corpus,
    prose,
)

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_corpus(spark, data_dir, texts, labels):
    rows = [
        (i, text, None, "web", text and len(text) or None, "extra")
        for i, text, *_ in texts
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(i, q) for i, _, q in labels], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    labeled_rows = [
        *make_labeled_corpus(500),
        *((n, prose(rng, 45), 1) for n in range(500, 520)),
    ]
    original = prose(rng, 190)
    injected_docs = {
        600: None,
        601: original,
        602: original,
        603: make_near_duplicate(rng, original, 2),
        604: f"{prose(rng, 180)} password=hunter-twice",
    }
    docs_df = write_corpus(
        spark,
        tmp_path,
        [*labeled_rows, *injected_docs.items(), labeled_rows[0]],
        labeled_rows,
    )
    packed = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in STAGE_NAMES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    score_filtered, rule_filtered, deduplicated, redacted = (
        sorted(df.collect()) for df in stage_dfs
    )
    clean_ids = [doc_id for doc_id, _, is_clean in labeled_rows[:500] if is_clean]
    assert [row.doc_id for row in score_filtered] == [
        0,
        *clean_ids,
        *range(500, 520),
        601,
        602,
        603,
        604,
    ]
    assert [row.doc_id for row in rule_filtered] == [0, *clean_ids, 601, 602, 603, 604]
    assert [row.doc_id for row in deduplicated] == [*clean_ids, 601, 604]
    assert redacted[:-1] == deduplicated[:-1]
    assert redacted[-1].text == injected_docs[604].replace(
        "password=hunter-twice", "[REDACTED]"
    )
    assert redacted[-1].n_chars == len(redacted[-1].text)
    assert_rows_equal([row[:5] for row in packed], split_into_chunks(redacted, 2_048))
    count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed], 2_048
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    docs_df = write_corpus(spark, tmp_path, EDGE_CASE_ROWS, [])
    counts = [
        stage(spark, docs_df, str(tmp_path)).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    n_blank = 3
    n_duplicates = 1
    n_rows = len(EDGE_CASE_ROWS)
    assert counts == [
        n_rows - n_blank,
        0,
        n_rows - n_duplicates,
        n_rows,
        len(split_into_chunks(EDGE_CASE_ROWS, 2_048)),
    ]


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
