"""Tests for trained models: held-out accuracy, absence of label leakage, and model reloading."""

from __future__ import annotations

import re
import shutil
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from colsieve import PatternDetector, Recognizer
from colsieve.jobs import discover_jobs
from colsieve.learning.column_classifier import learned_column_classifier
from colsieve.learning.hit_filter import extract_hit_features, learned_hit_filter
from colsieve.learning.rule_suggestions import learned_rule_suggestions
from colsieve.learning.span_tagger import (
    learned_model_scan,
    learned_span_tagger,
    load_detector,
)
from colsieve.models.linear import ENTITY_TYPES
from colsieve.sources.stored import ModelStore, SnapshotTable
from tests.brute_force.audits import get_labeled_spans, overlaps_same_type
from tests.brute_force.data import four_names, group_by
from tests.helpers import assert_rows_equal

TRAINING_JOBS = [
    "learned_column_classifier",
    "learned_hit_filter",
    "learned_model_scan",
    "learned_rule_suggestions",
    "learned_span_tagger",
]


def copy_with_held_out_label(data, target_dir, table: str, column: str, label) -> str:
    """Copy the dataset, replacing every non-empty held-out label with ``label``."""
    shutil.copytree(data.folder, target_dir, copy_function=shutil.copyfile)
    rows = [
        vars(row)
        | ({column: label} if data.key(row) % 5 == 0 and vars(row)[column] else {})
        for row in data.rows(table)
    ]
    relabeled_table = pa.Table.from_pylist(rows, data.table(table).schema)
    pq.write_table(relabeled_table, target_dir / f"{table}.parquet")
    return str(target_dir)


def read_quality_metrics(spark, output_dir):
    return SnapshotTable(spark, f"{output_dir}/quality").read().first()


def test_span_tagger(spark, medium, tmp_path):
    spans = learned_span_tagger(
        spark, medium.folder, output_dir=str(tmp_path)
    ).collect()
    texts = {text.text_id: text for text in medium.rows("labeled_texts")}
    for text_id, text_spans in group_by(
        sorted(spans), lambda span: span.text_id
    ).items():
        assert all(
            0 <= s.start_pos < s.end_pos <= len(texts[text_id].body) for s in text_spans
        )
        assert all(a.end_pos <= b.start_pos for a, b in pairwise(text_spans))
        assert all(0 <= span.score <= 1 for span in text_spans)

    held_out_ids = {
        key for key, text in texts.items() if key % 5 == 0 and text.spans is not None
    }
    gold_spans = {
        (key, *s)
        for key in held_out_ids
        for s in get_labeled_spans(texts[key])
        if s[0] in ENTITY_TYPES
    }
    predictions = {(s.text_id, s.entity_type, s.start_pos, s.end_pos) for s in spans}
    predictions = {
        prediction for prediction in predictions if prediction[0] in held_out_ids
    }
    true_positives = len(predictions & gold_spans)
    assert 2 * true_positives / (len(predictions) + len(gold_spans)) >= 0.75
    assert read_quality_metrics(spark, tmp_path) == (
        len(gold_spans),
        true_positives / len(predictions),
        true_positives / len(gold_spans),
    )

    unlabeled_df = spark.read.parquet(f"{medium.folder}/labeled_texts.parquet").drop(
        "spans"
    )
    reloaded_spans_df = load_detector(spark, str(tmp_path)).extract(
        unlabeled_df, F.col("body")
    )
    assert_rows_equal(
        reloaded_spans_df.select(
            "text_id", "start_pos", "end_pos", "entity_type", "score"
        ),
        spans,
    )

    relabeled_dir = copy_with_held_out_label(
        medium, tmp_path / "data", "labeled_texts", "spans", []
    )
    assert_rows_equal(learned_span_tagger(spark, relabeled_dir), spans)


def test_learned_model_scan(spark, medium):
    report = learned_model_scan(spark, medium.folder).collect()
    top_by_column = {
        row.column_name: row for row in sorted(report, key=lambda row: row.score)
    }
    entity_types = [
        top_by_column[name].entity_type
        for name in ("full_name", "staff_name", "employer", "address")
    ]
    assert entity_types == ["PERSON", "PERSON", "ORGANIZATION", "LOCATION"]
    assert all(
        top_by_column[name].score <= 0.1
        for name in {"item_desc", "category_code"} & top_by_column.keys()
    )
    assert all(row.score <= row.max_score <= 1 for row in report)


def test_column_classifier(spark, medium, tmp_path):
    rows = learned_column_classifier(
        spark, medium.folder, output_dir=str(tmp_path)
    ).collect()
    non_empty_columns = {cell.column for cell in medium.cells()}
    columns = (
        column
        for column in medium.rows("catalog_columns")
        if four_names(column) in non_empty_columns
    )
    labels = {column.column_id: column.steward_label for column in columns}
    splits = {
        key: "unlabeled" if label is None else "train" if key % 5 else "test"
        for key, label in labels.items()
    }
    assert_rows_equal((row[:2] for row in rows), splits.items())
    train_labels = {labels[key] for key in labels if splits[key] == "train"}
    assert all(
        row.predicted_label in train_labels and 0 <= row.confidence <= 1 for row in rows
    )
    is_correct = [
        r.predicted_label == labels[r.column_id] for r in rows if r.data_split == "test"
    ]
    assert sum(is_correct) / len(is_correct) >= 0.7
    assert read_quality_metrics(spark, tmp_path) == (
        len(is_correct),
        pytest.approx(sum(is_correct) / len(is_correct)),
    )
    assert PipelineModel.load(ModelStore(spark, f"{tmp_path}/model").location).stages

    target_dir = tmp_path / "data"
    relabeled_dir = copy_with_held_out_label(
        medium, target_dir, "catalog_columns", "steward_label", "ODD"
    )
    assert_rows_equal(learned_column_classifier(spark, relabeled_dir), rows)


def test_hit_filter(spark, medium, tmp_path):
    rows = learned_hit_filter(spark, medium.folder, output_dir=str(tmp_path)).collect()
    assert_rows_equal((row[:4] for row in rows), iter_labeled_hits(medium))
    assert all(0 <= row.probability <= 1 for row in rows)
    held_out_by_label = group_by(
        (row for row in rows if row.text_id % 5 == 0), lambda row: row.is_marked
    )
    pairs = product(held_out_by_label[True], held_out_by_label[False])
    margins = (
        positive.probability - negative.probability for positive, negative in pairs
    )
    pair_scores = [(margin > 0) + (margin == 0) / 2 for margin in margins]
    assert sum(pair_scores) / len(pair_scores) >= 0.88
    reported_auc = read_quality_metrics(spark, tmp_path).area_under_roc
    assert reported_auc == pytest.approx(sum(pair_scores) / len(pair_scores), abs=0.01)
    assert PipelineModel.load(ModelStore(spark, f"{tmp_path}/model").location).stages

    relabeled_dir = copy_with_held_out_label(
        medium, tmp_path / "data", "labeled_texts", "spans", []
    )
    expected = [(*row[:3], row.probability) for row in rows]
    assert_rows_equal(
        learned_hit_filter(spark, relabeled_dir).drop("is_marked"), expected
    )


def test_hit_filter_with_incomplete_labels(spark, awkward):
    assert_rows_equal(
        learned_hit_filter(spark, awkward.folder).drop("probability"),
        iter_labeled_hits(awkward),
    )


def iter_labeled_hits(data):
    for text in data.rows("labeled_texts"):
        for hit in data.hits(text.body):
            span = hit.entity_type, hit.start, hit.end
            is_marked = (
                None
                if text.spans is None
                else overlaps_same_type(span, get_labeled_spans(text))
            )
            yield text.text_id, hit.source.recognizer_name, hit.start, is_marked


def test_suggested_rules_match_examples_and_meet_precision_threshold(spark, medium):
    rules = learned_rule_suggestions(spark, medium.folder).collect()
    assert rules
    labels = {
        four_names(column): column.steward_label
        for column in medium.rows("catalog_columns")
    }
    labeled_values = [(labels.get(cell.column), cell.text) for cell in medium.cells()]
    labeled_values = [
        (label, text)
        for label, text in labeled_values
        if label not in (None, "FREE_TEXT")
    ]
    for rule in rules:
        search = re.compile(rule.definition, re.ASCII).search
        assert all(map(search, rule.match_example)) and not any(
            map(search, rule.nomatch_example)
        )
        matched_labels = [label for label, text in labeled_values if search(text)]
        assert (
            rule.precision_rate
            == matched_labels.count(rule.entity_type) / len(matched_labels)
            >= 0.7
        )


@pytest.mark.parametrize("name", TRAINING_JOBS)
def test_training_handles_edge_case_and_empty_input(spark, awkward, empty, name):
    job = discover_jobs()[name]
    edge_case_df = job(spark, awkward.folder)
    empty_df = job(spark, empty.folder)
    assert edge_case_df.count() == edge_case_df.distinct().count()
    assert empty_df.dtypes == edge_case_df.dtypes
    assert empty_df.isEmpty()


def test_context_features_use_whole_words_regardless_of_distance(spark):
    padding, long_word = "." * 100, "w" * 100
    bodies = [
        "my card 123 now",
        f"my{padding}card{padding}123{padding}now",
        f"a{long_word} 123",
        f"b{long_word} 123",
    ]
    texts_df = spark.createDataFrame(
        list(enumerate(bodies)), "text_id long, body string"
    )
    features_df = extract_hit_features(
        texts_df, PatternDetector([Recognizer("code", "CODE", regex=r"\d+")])
    )
    unpadded, padded, prefix_a, prefix_b = (
        row.traits for row in features_df.orderBy("text_id").collect()
    )
    assert unpadded == padded and prefix_a != prefix_b
