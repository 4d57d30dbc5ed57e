"""Tests for the quality classifier and quality rules, using synthetic clean and corrupted text."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from colsieve.llm.decision_list import Condition, Rule, learn_rules
from colsieve.llm.quality_classifier import extract_document_features, fit_quality_model
from colsieve.llm.quality_rules import QualityRules, learn_quality_rules
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import text_counts, words
from tests.llm.samples import EDGE_CASE_ROWS, documents, make_labeled_corpus, labels

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TRAINING_CORPUS = make_labeled_corpus(1_500, noise=0.04)
HELD_OUT_CORPUS = make_labeled_corpus(400)


@pytest.fixture(scope="module")
def described(spark):
    return extract_document_features(
        documents(spark, TRAINING_CORPUS, "label", "statistics")
    )


@pytest.fixture(scope="module")
def model(spark, described):
    return fit_quality_model(
        described, labels(spark, [*TRAINING_CORPUS, (None, 1), (3, None), (-9, 0)])
    )


def test_classifier_is_accurate_on_held_out_documents(spark, model):
    accepted_ids = {
        row.doc_id
        for row in model.filter(documents(spark, HELD_OUT_CORPUS, "score")).collect()
    }
    assert (
        np.mean(
            [
                (doc_id in accepted_ids) == quality
                for doc_id, _, quality in HELD_OUT_CORPUS
            ]
        )
        >= 0.98
    )


def test_scores_are_calibrated_to_label_noise(spark, model):
    scores = dict(
        documents(spark, HELD_OUT_CORPUS)
        .select("doc_id", model.score("text"))
        .collect()
    )
    for label, probability in ((1, 0.96), (0, 0.04)):
        mean = np.mean(
            [
                scores[doc_id]
                for doc_id, _, quality in HELD_OUT_CORPUS
                if quality == label
            ]
        )
        assert mean == pytest.approx(probability, abs=0.04)
    assert (np.diff(model.chances) >= 0).all() and (np.diff(model.knots) > 0).all()


def test_aggregated_normal_equations_match_full_ridge_solution(described, model):
    statistics = np.array([row.statistics for row in sorted(described.collect())])
    features = model.features(statistics)
    targets = np.array([row[2] for row in TRAINING_CORPUS])
    residuals = targets - targets.mean() - features @ model.weights
    assert features.T @ residuals == pytest.approx(0.1 * model.weights, abs=1e-8)


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(spark, model):
    rows = [*EDGE_CASE_ROWS, (99, " ".join(text for _, text, _ in TRAINING_CORPUS))]
    scored = documents(spark, rows).select("text", model.score("text")).collect()
    assert len(scored) == len(rows)
    assert all(0 <= score <= bool(words(text)) for text, score in scored)
    assert model.filter(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "known, score", [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_empty_or_single_class_labels_give_constant_score(
    spark, described, known, score
):
    constant_model = fit_quality_model(described, labels(spark, known))
    assert_rows_equal(
        described.select(constant_model.score_statistics("statistics")).distinct(),
        [(score,)],
    )


def test_text_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "a", "b", "B", "é😀", "#<", " ", " ", " ", " ", "\n", "\r\n", " "]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (n, "".join(rng.choices(fragments, k=rng.randint(0, 150))))
            for n in range(100, 400)
        ),
        (400, " ".join(map(str, rng.choices(range(70), k=200_000)))),
    ]
    result_df = QualityRules().apply(
        documents(spark, rows, "n_words", "kept", "words", "x")
    )
    assert_rows_equal(
        result_df.select("doc_id", *COUNT_COLUMNS),
        [(i, *text_counts(text)) for i, text in rows],
    )
    assert QualityRules().apply(documents(spark, [])).collect() == []


def test_first_matching_rule_rejects_document_and_boundary_values_pass(spark):
    def make_text(n_unique: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_unique)), *["a"] * n_repeated])

    rules = QualityRules(
        [Rule((Condition("n_words", ">", 70), Condition("digit_share", ">", 0.5)))]
    )
    df = documents(
        spark,
        enumerate(
            [make_text(49, 0), make_text(25, 25), make_text(40, 41), make_text(80, 0)]
        ),
    )
    expected = [
        (True, False, "n_words < 50"),
        (False, True, None),
        (True, False, "repeat_word_share > 0.5"),
        (False, False, "n_words > 70 AND digit_share > 0.5"),
    ]
    assert (
        rules.apply(df).select("base_failed", "kept", "failed_rule").collect()
        == expected
    )
    assert_rows_equal(rules.filter(df), [(1, make_text(25, 25))])


def test_rules_learned_from_noisy_labels_generalize_to_held_out_documents(spark):
    train_df = documents(spark, TRAINING_CORPUS, "label", "kept")
    rules = learn_quality_rules(
        train_df, labels(spark, TRAINING_CORPUS), sample_size=1_000
    )
    assert 1 <= len(rules.learned) <= 4
    accepted_df = rules.filter(
        documents(spark, HELD_OUT_CORPUS).where(F.col("doc_id") >= 0)
    )
    assert not any(
        operator in get_physical_plan(accepted_df)
        for operator in ("EvalPython", "Arrow", "Exchange")
    )
    accepted_ids = {row.doc_id for row in accepted_df.collect()}
    assert (
        np.mean(
            [
                (doc_id in accepted_ids) == quality
                for doc_id, _, quality in HELD_OUT_CORPUS
            ]
        )
        >= 0.98
    )
    assert learn_quality_rules(train_df, labels(spark, [])).learned == ()


def test_sequential_covering_learns_conjunctions_and_ignores_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6_000) for name in "abcd"}
    noise = rng.random(6_000) < 0.05
    true_labels = (features["a"] > 0.6) & (features["b"] < 0.3) | (features["c"] < 0.1)
    rules = learn_rules(features, true_labels ^ noise)
    covered = np.any([rule.covers(features) for rule in rules], axis=0)
    assert len(rules) <= 3 and (covered == true_labels).mean() > 0.99
    assert learn_rules(features, noise) == []
