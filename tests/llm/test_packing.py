"""Tests that each token is packed once, without gaps, into a near-minimal number of sequences."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from colsieve.llm.corpus import resolve_tokenizer_path
from colsieve.llm.packing import assemble_sequences, pack_documents
from colsieve.llm.packing_plan import plan_packing
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import count_sequences, crc32, split_into_chunks
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose

NAME = "word_bpe_49k.json"


def count_planned_sequences(
    histogram: dict, capacity: int, n_groups=512, large_share=1 / 3
) -> int:
    """Expand a packing plan, assert each chunk is placed once and return the sequence count."""
    ranks, placements = [], []
    for length, first_rank, n_chunks, first_seq, chunks_per_seq, offset in plan_packing(
        histogram, capacity, n_groups, large_share
    ):
        ranks += [(length, first_rank + n) for n in range(n_chunks)]
        placements += [
            (
                first_seq + n // chunks_per_seq,
                offset + n % chunks_per_seq * length,
                length,
            )
            for n in range(n_chunks)
        ]
    assert sorted(ranks) == sorted(
        (length, n) for length in histogram for n in range(histogram[length])
    )
    return count_sequences(placements, capacity)


@settings(max_examples=150, derandomize=True, database=None, deadline=None)
@given(
    st.data(),
    st.sampled_from([1, 9, 64, 5_001]),
    st.integers(1, 12),
    st.floats(0.05, 1),
)
def test_plan_is_valid_for_any_histogram(data, capacity, n_groups, large_share):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 40), max_size=25)
    )
    count_planned_sequences(histogram, capacity, n_groups, large_share)


def test_configuration_packing_beats_best_fit_on_adversarial_input():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1_200}
    assert count_planned_sequences(histogram, 1_000, large_share=1) == 1_100
    assert count_planned_sequences(histogram, 1_000, large_share=0.2) == 900


def test_typical_lengths_pack_with_minimal_padding():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2_048 + 1 for _ in range(50_000)]
    assert (
        count_planned_sequences(Counter(lengths), 2_048) <= 1.002 * sum(lengths) / 2_048
    )


def test_plan_size_does_not_grow_with_corpus_size():
    histogram = {length: 10**9 // length for length in range(1, 2_049)}
    plan = plan_packing(histogram, 2_048, 512, 1 / 3)
    assert len(plan) < 10 * 2_048
    assert sum(placement.n_pieces for placement in plan) == sum(histogram.values())


def test_edge_case_rows_are_chunked_packed_and_assembled(spark):
    rng = random.Random(0)
    texts = [
        "a " * 63,
        "a " * 64,
        "a " * 127,
        prose(rng, 9_000),
        *["same length"] * 200,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, *(prose(rng, n % 25) for n in range(200))], 100),
    ]
    df = documents(spark, rows, "length", "rank", "offset")
    packed_df = pack_documents(df, resolve_tokenizer_path(NAME), 64)
    chunks = packed_df.collect()
    assert_rows_equal([row[:5] for row in chunks], split_into_chunks(rows, 64))
    n_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in chunks], 64
    )
    assert n_sequences <= 1.01 * sum(row.length for row in chunks) / 64

    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    for row in chunks:
        assert (
            crc32(sequences[row.sequence_id][row.offset :][: row.length])
            == row.ids_crc32
        )
    assert_rows_equal(
        pack_documents(df.repartition(5), resolve_tokenizer_path(NAME), 64), chunks
    )


def test_empty_table_produces_no_chunks(spark):
    assert (
        pack_documents(documents(spark, []), resolve_tokenizer_path(NAME)).collect()
        == []
    )
