"""Detect and locate personal data in free-text service notes.

The input may contain duplicate notes. Deduplication runs after detection, on the narrow results,
so only the known-name search has to shuffle note bodies. Jobs that use a name model write the
notes it fails on to ``failures``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.base import DEFAULT_LANGUAGE
from colsieve.estate import DataEstate
from colsieve.failures import (
    FailureReportingDetector,
    quarantine_failures,
    write_failures,
)
from colsieve.models.tagger import NameModel
from colsieve.operators.intervals import merge_overlapping_hits
from colsieve.operators.joins import MaterializedLookup
from colsieve.operators.mentions import extract_candidate_mentions
from colsieve.operators.reshape import union_all, unnest
from colsieve.sources.shared import get_job_dir, materialize
from colsieve.sources.stored import SnapshotTable


def note_detection_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note with the list of entity types detected in it.

    ``detections`` has one entry per type with its highest score, sorted by type. It may be empty
    but is never null.
    """
    estate = DataEstate(spark, data_dir)
    detector = FailureReportingDetector(estate.patterns(), ["note_id"])
    scanned_df = detector.detect(estate.read_for_scan("service_notes"), F.col("body"))
    return scanned_df.select("note_id", "detections").distinct()


def recognizer_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span of every recognizer hit in each note.

    There is one row per hit, including overlapping hits from different recognizers. Positions are
    zero-based code point offsets, and ``end_pos`` is exclusive.
    """
    estate = DataEstate(spark, data_dir)
    notes_df = estate.read_for_scan("service_notes")
    hits_df = estate.patterns().locate(notes_df, F.col("body"), ["note_id"])
    return hits_df.select(
        "note_id",
        "recognizer_name",
        "start_pos",
        "end_pos",
        "entity_type",
        "score",
        "hit_text",
    )


def overlapping_span_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping hits from different recognizers into findings with one entity type each.

    Each finding spans ``hit_count`` transitively overlapping hits and takes its type and score
    from the top-ranked hit.
    """
    return merge_overlapping_hits(recognizer_spans(spark, data_dir), ["note_id"])


def model_raw_spans(
    spark: SparkSession,
    data_dir: str,
    *,
    model: NameModel | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the name model's spans for each note, with raw NER labels and confidence scores.

    The output is not filtered or rounded, so it can be used to inspect the model. ``span_no``
    numbers each note's spans from left to right.
    """
    estate = DataEstate(spark, data_dir)
    tagged_df = estate.names(model).model.tag(
        estate.read_for_scan("service_notes"), F.col("body")
    )
    span_fields = (
        "span_no",
        "start_pos",
        "end_pos",
        "span_text",
        "ner_label",
        "confidence",
    )
    spans_df = unnest(tagged_df, "spans", "span_no", keep_failed=True).select(
        "note_id", *span_fields, "error"
    )
    return quarantine_failures(spans_df.distinct(), ["note_id"], output_dir)


def model_span_results(
    spark: SparkSession,
    data_dir: str,
    *,
    entities: Sequence[str] = (),
    model: NameModel | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the name model's findings for each note, with entity types and explanations.

    ``result_no`` numbers each note's findings by entity type, in the order given by ``entities``.
    If ``entities`` is empty, it defaults to locations, persons and organizations.
    """
    estate = DataEstate(spark, data_dir)
    notes_df = estate.read_for_scan("service_notes")
    results_df = estate.names(model).explain(notes_df, F.col("body"), entities)
    results_df = results_df.select(
        "note_id",
        "result_no",
        "entity_type",
        "start_pos",
        "end_pos",
        "score",
        "explanation.original_score",
        "explanation.recognizer",
        "explanation.textual_explanation",
        "error",
    )
    return quarantine_failures(results_df.distinct(), ["note_id"], output_dir)


def model_language_routing(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Mapping[str, NameModel] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Route each note to the model for its language and return counts by language and status.

    Notes in unsupported languages are written to ``unread`` with the reason. Notes that fail
    inference are counted under the ``status`` 'failed'.
    """
    estate = DataEstate(spark, data_dir)
    if models is None:
        models = {DEFAULT_LANGUAGE: estate.names().model}
    notes_df = estate.read_for_scan("service_notes").fillna({"lang": DEFAULT_LANGUAGE})
    unsupported_df = notes_df.where(~F.col("lang").isin(list(models))).distinct()
    job_dir = get_job_dir(spark, "routing", output_dir)
    unsupported_df = SnapshotTable(spark, f"{job_dir}/unread").replace(
        unsupported_df.withColumn(
            "reason", F.format_string("no model for language '%s'", "lang")
        )
    )
    no_model_exprs = (
        "'no_model' AS status",
        "int(NULL) AS spans",
        "string(NULL) AS error",
    )
    result_exprs = (
        "IF(error IS NULL, 'scanned', 'failed') AS status",
        "IF(error IS NULL, size(hits), NULL) AS spans",
        "error",
    )
    result_dfs = [unsupported_df.selectExpr("lang", "note_id", *no_model_exprs)]
    for lang, model in models.items():
        tagged_df = estate.names(model).find(
            notes_df.where(F.col("lang") == lang), F.col("body")
        )
        result_dfs.append(
            tagged_df.selectExpr("lang", "note_id", *result_exprs).distinct()
        )
    routed_df = materialize(union_all(result_dfs))
    failed_df = routed_df.where("error IS NOT NULL")
    write_failures(
        failed_df.selectExpr("note_id", "error AS reason", "1L AS error_count"), job_dir
    )
    return routed_df.groupBy("lang", "status").agg(
        F.expr("count(*) AS note_count"),
        F.expr("sum(int(spans > 0)) AS detected_notes"),
        F.expr("sum(spans) AS span_count"),
    )


def known_name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members' full names in notes and flag those that belong to the note's own member.

    The name list grows with the number of members, so it is joined to the notes rather than
    compiled into a detector. Nested and overlapping names all match. ``member_count`` is the number
    of members who have had the name in any snapshot.
    """
    estate = DataEstate(spark, data_dir)
    member_lookup = MaterializedLookup(
        estate.read("member_snapshots")
        .selectExpr("trim(full_name) AS name", "member_id", "true AS own_name")
        .where("contains(name, ' ')")
        .distinct(),
        ["name", "member_id"],
    )
    name_lookup = MaterializedLookup(
        member_lookup.frame.groupBy("name").agg(F.expr("count(*) AS member_count")),
        ["name"],
    )
    notes_df = estate.read_for_scan("service_notes").select(
        "note_id", "member_id", "body"
    )
    mentions_df = name_lookup.attach(
        extract_candidate_mentions(notes_df, "note_id", "body", name_lookup.frame)
    )
    return member_lookup.attach(mentions_df, "left").selectExpr(
        "note_id", "name AS full_name", "member_count", "own_name IS TRUE AS own_name"
    )
