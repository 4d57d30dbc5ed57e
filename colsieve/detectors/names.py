"""Name detector that converts raw NER spans into typed detections and explained results."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsieve.detectors.base import DETECTION_TYPE, Detector
from colsieve.functions import sql
from colsieve.models.tagger import SPAN_TYPE, NameModel
from colsieve.operators.reshape import unnest

# Entity types requested from the NER model, in output order.
SUPPORTED_ENTITIES = ("LOCATION", "PERSON", "ORGANIZATION")

# Pairs of (entity types, model labels accepted for those types).
LABEL_GROUPS = (
    ({"LOCATION"}, {"LOC", "LOCATION"}),
    ({"PERSON"}, {"PER", "PERSON"}),
    ({"ORGANIZATION"}, {"ORG"}),
)

# Maps short model labels to entity types. Unmapped labels pass through unchanged.
LABEL_TO_ENTITY = {"PER": "PERSON", "LOC": "LOCATION", "ORG": "ORGANIZATION"}

LabelGroups = Sequence[tuple[Collection[str], Collection[str]]]


@dataclass(frozen=True)
class NameDetector(Detector):
    """Keeps the NER spans whose label maps to a supported entity and that meet the score threshold.

    Methods that return one row per span emit a single row with only ``error`` populated for each
    text the model failed on.
    """

    model: NameModel
    supported_entities: Sequence[str] = SUPPORTED_ENTITIES
    label_groups: LabelGroups = LABEL_GROUPS
    entity_of_label: Mapping[str, str] = field(default_factory=LABEL_TO_ENTITY.copy)
    threshold: float = 0.0

    @property
    def texts_per_task(self) -> int:
        return self.model.texts_per_task or super().texts_per_task

    def find(self, df: DataFrame, text: Column) -> DataFrame:
        hit = f"struct({self._entity_type('span.ner_label')} AS entity_type, span.score AS score)"
        hits = f"sort_array(transform({self._accepted(self.supported_entities)}, span -> {hit}))"
        hits_or_empty = F.expr(
            f"IF(size(spans) > 0, {hits}, {sql.empty(DETECTION_TYPE)})"
        )
        return self.model.tag(df, text).withColumn("hits", hits_or_empty).drop("spans")

    def locate(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``error`` and ``names``, the type, score and offsets of each accepted span."""
        entity_type = self._entity_type("s.ner_label")
        name = f"struct({entity_type} AS entity_type, s.score, s.start_pos, s.end_pos)"
        names = F.expr(
            f"transform({self._accepted(self.supported_entities)}, s -> {name})"
        )
        return self.model.tag(df, text).withColumn("names", names).drop("spans")

    def extract(self, df: DataFrame, text: Column) -> DataFrame:
        """Return one row per accepted span, with the span's fields and its ``entity_type``."""
        accepted_spans = F.expr(self._accepted(self.supported_entities))
        tagged_df = self.model.tag(df, text).withColumn("spans", accepted_spans)
        spans_df = unnest(tagged_df, "spans", keep_failed=True)
        return spans_df.withColumn(
            "entity_type", F.expr(self._entity_type("ner_label"))
        )

    def distinct_names(self, df: DataFrame, text: Column) -> DataFrame:
        """Return one row per distinct (``term``, ``entity_type``) in each text's accepted spans."""
        name = f"struct({self._entity_type('s.ner_label')} AS entity_type, s.span_text AS term)"
        names = f"array_distinct(transform({self._accepted(self.supported_entities)}, s -> {name}))"
        tagged_df = self.model.tag(df, text).withColumn("spans", F.expr(names))
        return unnest(tagged_df, "spans", keep_failed=True)

    def explain(
        self, df: DataFrame, text: Column, entities: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one row per result for the requested entity types, with an ``explanation``.

        ``result_no`` numbers each text's results by entity type in request order, then by position.
        """
        supported = self.supported_entities
        selected = [entity for entity in entities or supported if entity in supported]
        ordered = F.expr(
            sql.concat((self._accepted([entity]) for entity in selected), SPAN_TYPE)
        )
        tagged_df = self.model.tag(df, text).withColumn("spans", ordered)
        model_name = sql.string(self.model.name)
        return unnest(
            tagged_df, "spans", number="result_no", keep_failed=True
        ).selectExpr(
            "*",
            f"{self._entity_type('ner_label')} AS entity_type",
            f"""struct(
                {model_name} AS recognizer, score AS original_score,
                concat('Identified as ', ner_label, ' by ', {model_name}) AS textual_explanation
            ) AS explanation""",
        )

    def served(self, requested_col: str) -> Column:
        """Filter an array of requested types to the supported ones; null or empty selects all."""
        supported = f"array({', '.join(map(sql.string, self.supported_entities))})"
        filtered = (
            f"filter({requested_col}, entity -> array_contains({supported}, entity))"
        )
        return F.expr(f"IF(size({requested_col}) > 0, {filtered}, {supported})")

    def _accepted(self, entities: Sequence[str]) -> str:
        return f"filter(spans, span -> {self._accepts(entities, 'span.ner_label', 'span.score')})"

    def _accepts(self, entities: Sequence[str], label: str, score: str) -> str:
        groups = (
            labels for types, labels in self.label_groups if set(types) & set(entities)
        )
        has_label = sql.any_of(
            f"{label} = {sql.string(x)}" for x in sorted(set().union(*groups))
        )
        return f"{has_label} AND {score} >= {sql.float32(self.threshold)}"

    def _entity_type(self, label: str) -> str:
        when_clauses = " ".join(
            f"WHEN {sql.string(short_label)} THEN {sql.string(entity)}"
            for short_label, entity in self.entity_of_label.items()
        )
        return (
            f"CASE {label} {when_clauses} ELSE {label} END" if when_clauses else label
        )
