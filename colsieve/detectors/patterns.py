"""Pattern detector that compiles a set of recognizers into a single JVM projection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colsieve.detectors.base import DETECTION_TYPE, Detector, as_float32
from colsieve.detectors.recognizer import Recognizer
from colsieve.functions import sql
from colsieve.functions.matching import (
    TEXT_COL,
    search_error_sql,
    may_match,
    prefilter_text,
)
from colsieve.operators.reshape import unnest, filter_without_pushdown

CONTEXT_BOOST = 0.35
CONTEXT_WORD_COUNT = 5

_SOURCE_FIELDS = "recognizer_name: string, entity_type: string, score: float"

_SqlBuilder = Callable[[Recognizer], str]


class PatternDetector(Detector):
    """Detects entities with regexes and deny lists, evaluating each recognizer independently.

    Regexes that are safe at any input length run in the JVM, where they cannot fail on a value.
    The rest, such as unbounded quantifiers over ambiguous groups, run in Python, where a search
    can time out. ``detect`` and ``find`` report a timeout in the row's ``error`` column; the other
    methods have no such column and raise instead.
    """

    def __init__(self, recognizers: Iterable[Recognizer]):
        self.recognizers = [
            recognizer for recognizer in recognizers if recognizer.matcher
        ]
        self._matchers = [recognizer.matcher for recognizer in self.recognizers]
        self.can_fail = search_error_sql(self._matchers) is not None

    @property
    def entity_types(self) -> list[str]:
        return sorted({recognizer.entity_type for recognizer in self.recognizers})

    def where(self, predicate: Callable[[Recognizer], bool]) -> PatternDetector:
        """Return a detector with only the recognizers that satisfy ``predicate``."""
        return PatternDetector(filter(predicate, self.recognizers))

    def of_types(self, *entity_types: str) -> PatternDetector:
        return self.where(lambda recognizer: recognizer.entity_type in entity_types)

    def detect(
        self, df: DataFrame, text: Column, wanted: str | None = None
    ) -> DataFrame:
        """Add ``error`` and ``detections``, as in ``Detector.detect``.

        ``wanted`` optionally names an array column of the entity types to detect in each row. Each
        type's recognizers are evaluated in descending score order, stopping at the first hit.
        """
        arrays = []
        for entity_type, recognizers in self._by_type().items():
            type_filter = (
                [f"array_contains({wanted}, {sql.string(entity_type)})"]
                if wanted
                else []
            )
            cases = [
                (sql.all_of([*type_filter, r.fires()]), _detection_sql(r))
                for r in recognizers
            ]
            arrays.append(sql.first_matching_element(cases, DETECTION_TYPE))
        return self._add_or_fail(df, text, "detections", arrays)

    def find(self, df: DataFrame, text: Column) -> DataFrame:
        sorted_recognizers = sorted(
            self.recognizers, key=lambda r: (r.entity_type, r.score)
        )
        hit_arrays = (
            f"array_repeat({_detection_sql(r)}, IF({r.occurs()}, size({r.hits()}), 0))"
            for r in sorted_recognizers
        )
        return self._add_or_fail(df, text, "hits", hit_arrays)

    def detect_in_context(
        self,
        df: DataFrame,
        text: Column,
        boost: float = CONTEXT_BOOST,
        word_count: int = CONTEXT_WORD_COUNT,
    ) -> DataFrame:
        """Add ``detections``, boosting the score of hits that closely follow a context word.

        Each detection has a ``supported`` flag that is true if any hit of its type was boosted.
        """
        schema = "struct<entity_type: string, score: float, supported: boolean>"
        base_exprs, boosted_exprs, arrays = [], [], []
        for i, (entity_type, recognizers) in enumerate(self._by_type().items()):
            base, boosted = f"_plain{i}", f"_raised{i}"
            best_base = _first_score_sql((r.fires(), r.score) for r in recognizers)
            best_boosted = _first_score_sql(
                (r.fires_in_context(word_count), as_float32(min(1.0, r.score + boost)))
                for r in recognizers
            )
            detection = f"""struct(
                {sql.string(entity_type)} AS entity_type, greatest({base}, {boosted}) AS score,
                {boosted} IS NOT NULL AS supported)"""
            base_exprs.append(f"{best_base} AS {base}")
            boosted_exprs.append(
                f"IF({base} IS NULL, NULL, {best_boosted}) AS {boosted}"
            )
            arrays.append(
                sql.first_matching_element([(f"{base} IS NOT NULL", detection)], schema)
            )
        scored_df = prefilter_text(df, text, self._matchers).selectExpr(
            "*", *base_exprs
        )
        return scored_df.selectExpr("*", *boosted_exprs).selectExpr(
            *map(sql.name, df.columns), f"{self._gather(arrays, schema)} AS detections"
        )

    def flag(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``detected``, true if the text has any hit. Short-circuits on the first hit."""
        has_hit = sql.any_of(recognizer.fires() for recognizer in self.recognizers)
        return self._add(
            df, text, detected=f"({may_match(self._matchers)} AND {has_hit}) IS TRUE"
        )

    def attribute(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``fired``, the name, entity type and score of every recognizer with a hit."""
        return self._add(df, text, fired=self._describe(Recognizer.fires))

    def audit(self, df: DataFrame, text: Column) -> DataFrame:
        """Count matches (``candidates``) and hits (``passed``) per row and matching recognizer."""
        audits_sql = self._describe(
            Recognizer.occurs,
            candidates=("int", lambda r: f"size({r.matches()})"),
            passed=("int", lambda r: f"size({r.hits()})"),
        )
        return unnest(self._add(df, text, _audits=audits_sql), "_audits")

    def hit_lists(self, df: DataFrame, text: Column) -> DataFrame:
        """Return the rows that have a hit, with the text of every hit in ``hit_texts``."""
        arrays = (
            f"IF({r.occurs()}, {r.hits()}, {sql.empty('string')})"
            for r in self.recognizers
        )
        hits_df = self._add(df, text, hit_texts=self._gather(arrays, "string"))
        return filter_without_pushdown(hits_df, "size(hit_texts) > 0")

    def match_lists(
        self, df: DataFrame, text: Column, with_gaps: bool = False
    ) -> DataFrame:
        """Return one row per input row and matching recognizer, with unvalidated ``matches``."""
        fields = {"matches": ("array<string>", Recognizer.matches)}
        if with_gaps:
            fields["gaps"] = ("array<string>", lambda r: r.matcher.gaps(TEXT_COL))
        matches_sql = self._describe(Recognizer.occurs, **fields)
        return unnest(self._add(df, text, _lists=matches_sql), "_lists")

    def extract(self, df: DataFrame, text: Column) -> DataFrame:
        """Return one row per hit: ``recognizer_name``, ``entity_type``, ``score``, ``hit_text``."""
        matches_df = self.match_lists(df, text).withColumn(
            "hit_text", F.explode_outer("matches")
        )
        return matches_df.drop("matches").where(self._is_hit("hit_text"))

    def locate(self, df: DataFrame, text: Column, key_cols: Sequence[str]) -> DataFrame:
        """Like ``extract``, but add code point offsets and keep only ``key_cols`` from the input.

        Rows that share a key must be duplicates; they are deduplicated. Offsets are cumulative
        sums of gap and match lengths, which avoids shuffling the full texts.
        """
        segments_df = self.match_lists(df, text, with_gaps=True).selectExpr(
            *key_cols,
            "recognizer_name",
            "entity_type",
            "score",
            "posexplode(arrays_zip(gaps, matches)) AS (_number, _step)",
        )
        lengths_df = segments_df.selectExpr(
            "* EXCEPT (_step)",
            "_step.matches AS hit_text",
            "length(_step.gaps) + length(_step.matches) AS _advance",
        )
        cumulative_window = Window.partitionBy(*key_cols, "recognizer_name").orderBy(
            "_number"
        )
        return (
            lengths_df.distinct()
            .repartition(*key_cols)
            .withColumn(
                "end_pos", F.sum("_advance").over(cumulative_window).cast("int")
            )
            .withColumn("start_pos", F.expr("end_pos - length(hit_text)"))
            .where(self._is_hit("hit_text"))
            .drop("_number", "_advance")
        )

    def _is_hit(self, match: str) -> str:
        return sql.all_of(
            f"(recognizer_name != {sql.string(r.recognizer_name)} OR {r.accepts(match)})"
            for r in self.recognizers
            if r.is_checked
        )

    def _by_type(self) -> dict[str, list[Recognizer]]:
        ranked = sorted(self.recognizers, key=lambda recognizer: -recognizer.score)
        return {
            name: [r for r in ranked if r.entity_type == name]
            for name in self.entity_types
        }

    def _add(self, df: DataFrame, text: Column, **columns: str) -> DataFrame:
        """Add SQL expression columns over the text, evaluating and prefiltering it once per row."""
        passthrough_cols = (
            sql.name(name) for name in df.columns if name not in columns
        )
        new_cols = (f"{expression} AS {name}" for name, expression in columns.items())
        return prefilter_text(df, text, self._matchers).selectExpr(
            *passthrough_cols, *new_cols
        )

    def _add_or_fail(
        self, df: DataFrame, text: Column, output_col: str, arrays: Iterable[str]
    ) -> DataFrame:
        """Add ``error`` and ``output_col``, the concatenated detections (empty on error)."""
        detections = self._gather(arrays, DETECTION_TYPE)
        error = search_error_sql(self._matchers)
        if error:
            detections = (
                f"IF({error} IS NULL, {detections}, {sql.empty(DETECTION_TYPE)})"
            )
        return self._add(
            df, text, **{output_col: detections}, error=error or "string(NULL)"
        )

    def _gather(self, arrays: Iterable[str], element_type: str) -> str:
        """Return SQL that concatenates the arrays, skipping texts ruled out by the prefilter."""
        concat_sql = sql.concat(arrays, element_type)
        return (
            f"IF({may_match(self._matchers)}, {concat_sql}, {sql.empty(element_type)})"
        )

    def _describe(
        self, condition: _SqlBuilder, **fields: tuple[str, _SqlBuilder]
    ) -> str:
        """Return SQL for an array with one struct per recognizer that satisfies ``condition``.

        ``fields`` defines additional struct fields as (data type, SQL builder) pairs.
        """
        fields_ddl = "".join(
            f", {name}: {dtype}" for name, (dtype, _) in fields.items()
        )
        element_type = f"struct<{_SOURCE_FIELDS}{fields_ddl}>"
        arrays = []
        for r in self.recognizers:
            values = "".join(
                f", {build_sql(r)} AS {name}" for name, (_, build_sql) in fields.items()
            )
            case = condition(r), f"struct({_source_fields_sql(r)}{values})"
            arrays.append(sql.first_matching_element([case], element_type))
        return self._gather(arrays, element_type)


def _detection_sql(recognizer: Recognizer) -> str:
    entity_type = sql.string(recognizer.entity_type)
    score = sql.float32(recognizer.score)
    return f"struct({entity_type} AS entity_type, {score} AS score)"


def _source_fields_sql(recognizer: Recognizer) -> str:
    return f"""
        {sql.string(recognizer.recognizer_name)} AS recognizer_name,
        {sql.string(recognizer.entity_type)} AS entity_type,
        {sql.float32(recognizer.score)} AS score"""


def _first_score_sql(cases: Iterable[tuple[str, float]]) -> str:
    branches = (
        f"WHEN {condition} THEN {sql.float32(score)}" for condition, score in cases
    )
    return f"CASE {' '.join(branches)} END"
