"""Tests for the ORC token store: round trips, file splitting and predicate pushdown."""

from __future__ import annotations

import random

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException

from colsieve.llm.corpus import resolve_tokenizer_path
from colsieve.llm.token_store import read_token_store, write_token_store
from tests.helpers import assert_rows_equal, count_operator_output_rows, settings
from tests.llm.brute_force import library_encoder
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose

NAME = "byte_bpe_50k.json"


def test_edge_case_rows_have_contiguous_offsets_in_doc_id_order(spark, tmp_path):
    rng = random.Random(0)
    shuffled_rows = ((n, prose(rng, n)) for n in rng.sample(range(20, 200), 90))
    rows = [*EDGE_CASE_ROWS, *shuffled_rows, (1, "é " * 99_999)]
    df = documents(spark, rows, "shard", "start")
    write_token_store(
        df, resolve_tokenizer_path(NAME), str(tmp_path), end_id=50_256, shards=5
    )
    stored_rows = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    expected = [
        (doc_id, [*library_encoder(NAME)(text), 50_256]) for doc_id, text in rows
    ]
    assert_rows_equal([(row.doc_id, row.token_ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    end_offsets = [row.start + row.n_tokens for row in stored_rows]
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]
    assert end_offsets[-1] == sum(len(ids) for _, ids in expected)


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    write_token_store(documents(spark, []), resolve_tokenizer_path(NAME), str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            documents(spark, EDGE_CASE_ROWS),
            resolve_tokenizer_path(NAME),
            str(tmp_path),
        )


def test_stripes_are_read_in_parallel_and_pruned_by_index_and_bloom_filter(
    spark, tmp_path
):
    df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    write_token_store(
        df, resolve_tokenizer_path(NAME), str(tmp_path), shards=1, stripe_bytes=1 << 16
    )
    [path] = (tmp_path / "tokens").glob("*.orc")
    orc_file = orc.ORCFile(path)
    assert orc_file.nstripes > 3 and (
        orc_file.file_version,
        orc_file.row_index_stride,
    ) == ("0.12", 1000)

    def count_scanned_rows(predicate: str) -> int:
        filtered_df = read_token_store(spark, str(tmp_path)).where(predicate)
        filtered_df.collect()
        return count_operator_output_rows(filtered_df, "Scan orc ")

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "256k",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, small_split_conf):
        partition_ids_df = (
            read_token_store(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
        )
        assert partition_ids_df.count() > 1
        assert count_scanned_rows("doc_id = 21000") == 1000
        assert count_scanned_rows("doc_id = 21001") == 0
