"""Tests for name model inference and span-to-entity mapping. All names are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from colsieve import (
    Combined,
    NameDetector,
    NameModel,
    PatternDetector,
    Recognizer,
    scan_values,
)
from colsieve.models.onnx import OnnxTagger
from colsieve.plans.notes import model_language_routing
from colsieve.plans.schema_scans import pretrained_model_scan
from colsieve.sources.stored import SnapshotTable
from tests.brute_force.data import to_float32
from tests.helpers import assert_rows_equal, make_long_df, make_stub_model, make_text_df
from tests.tiny_onnx import CONFIDENCE, write_model


@pytest.fixture
def model_dir(tmp_path) -> str:
    write_model(
        tmp_path, {"Ann": "B-PER", "Lee": "I-PER", "Moss": "B-LOC", "##y": "B-MISC"}
    )
    return str(tmp_path)


def test_scores_are_rounded_by_binary_float_value(spark):
    df = make_text_df(spark, ["PER=0.675 PER=0.125 PER=0.375 PER=0.845"])
    spans = make_stub_model().tag(df, F.col("text")).first().spans
    assert [span.score for span in spans] == [
        to_float32(score) for score in (0.68, 0.12, 0.38, 0.84)
    ]


def test_model_errors_are_isolated_per_value_and_counted(spark, tmp_path):
    values_df = make_long_df(
        spark, ["PER=1", "boom PER=1", "boom PER=1", "plain", None]
    ).coalesce(1)
    scan = scan_values(values_df, NameDetector(make_stub_model()))
    report_df = scan.save(str(tmp_path))
    assert_rows_equal(
        report_df.select("entity_type", "value_count", "score"), [("PERSON", 1, 0.25)]
    )
    failures_df = SnapshotTable(spark, f"{tmp_path}/failures").read()
    assert_rows_equal(failures_df.select("column_name", "error_count"), [("c", 2)])


def test_failed_value_has_no_detections_and_is_omitted_from_error_message(spark):
    deny_list_detector = PatternDetector(
        [Recognizer("listed", "PERSON", deny_list=["Ann"])]
    )
    detector = Combined(NameDetector(make_stub_model()), deny_list_detector)
    result_df = detector.detect(make_text_df(spark, ["boom Ann", "Ann"]), F.col("text"))
    expected = [(0, [], "ValueError"), (1, [("PERSON", 1.0)], None)]
    assert_rows_equal(result_df.select("id", "detections", "error"), expected)


def test_model_load_error_fails_job(spark):
    model = NameModel("Missing", lambda: open("/no/such/weights"))
    with pytest.raises(PythonException, match="FileNotFoundError"):
        model.tag(make_text_df(spark, ["Ann"]), F.col("text")).collect()


@pytest.mark.parametrize(
    "requested, expected",
    [
        (None, ["LOCATION", "PER", "PERSON", "ORG"]),
        (["ORGANIZATION", "DATE_TIME", "PERSON"], ["ORG", "PER", "PERSON"]),
        (["MISC"], []),
    ],
)
def test_results_follow_requested_entity_type_order(spark, requested, expected):
    df = make_text_df(spark, ["ORG=1 PER=1 MISC=1 ORGANIZATION=1 LOCATION=1 PERSON=1"])
    results_df = NameDetector(make_stub_model()).explain(df, F.col("text"), requested)
    sorted_rows = results_df.orderBy("result_no").collect()
    explanations = [row.explanation.textual_explanation for row in sorted_rows]
    assert explanations == [f"Identified as {label} by Scripted" for label in expected]


def test_notes_without_language_model_are_quarantined_with_reason(
    spark, awkward, tmp_path
):
    models = {"de": make_stub_model()}
    routes_df = model_language_routing(
        spark, awkward.folder, models=models, output_dir=str(tmp_path)
    )
    assert [
        route.lang for route in routes_df.where("status = 'scanned'").collect()
    ] == ["de"]
    notes = (
        (n.note_id, "en" if n.lang is None else n.lang)
        for n in awkward.once("service_notes")
    )
    assert_rows_equal(
        SnapshotTable(spark, f"{tmp_path}/unread").read().select("note_id", "reason"),
        [
            (note_id, f"no model for language '{lang}'")
            for note_id, lang in notes
            if lang != "de"
        ],
    )


def test_onnx_tagger_merges_subwords_and_words_into_spans(model_dir):
    texts = ["😀 Ann Lee of Mossy, Ann Ann", "", "nobody"]
    spans = OnnxTagger(model_dir, window=16, batch_size=2)(texts)
    entities = [(texts[0][start:end], label) for start, end, label, _ in spans[0]]
    assert entities == [
        ("Ann Lee", "PER"),
        ("Mossy", "LOC"),
        ("Ann", "PER"),
        ("Ann", "PER"),
    ]
    assert [span[3] for span in spans[0]] == pytest.approx([CONFIDENCE] * 4)
    assert spans[1:] == [[], []]


def test_onnx_tagger_does_not_truncate_long_texts(model_dir):
    text = "Ann Lee went to Mossy and back. " * 300
    [windowed_spans] = OnnxTagger(model_dir, window=8, batch_size=5)([text])
    assert len(windowed_spans) == 600
    assert [windowed_spans] == OnnxTagger(model_dir, window=10_000, batch_size=1)(
        [text]
    )


def test_pretrained_model_scan_saves_report(spark, awkward, model_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    report_df = pretrained_model_scan(
        spark, awkward.folder, model_dir=model_dir, output_dir=output_dir
    )
    top_finding = (
        report_df.orderBy(F.desc("score"))
        .where("table_name = 'member_snapshots'")
        .first()
    )
    assert (top_finding.column_name, top_finding.entity_type) == ("full_name", "PERSON")
    assert top_finding.max_score == to_float32(round(CONFIDENCE, 2))
    assert_rows_equal(
        SnapshotTable(spark, f"{output_dir}/report").read().select(report_df.columns),
        report_df,
    )
