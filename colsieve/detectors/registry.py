"""Recognizer registry, stored as a DataFrame and compiled into a pattern detector."""

from __future__ import annotations

from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colsieve.detectors.base import DEFAULT_LANGUAGE, DEFAULT_THRESHOLD, as_float32
from colsieve.detectors.patterns import PatternDetector
from colsieve.detectors.predefined import PREDEFINED_RECOGNIZERS
from colsieve.detectors.recognizer import Recognizer
from colsieve.functions import sql
from colsieve.limits import MAX_DENY_TERMS, MAX_RECOGNIZERS
from colsieve.sources.schemas import SCHEMAS
from colsieve.sources.settings import read_settings, create_settings_table


class Registry:
    """An immutable set of recognizers with unique names."""

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def of(cls, spark: SparkSession, *recognizers: Recognizer) -> Registry:
        rows = {
            recognizer.recognizer_name: asdict(recognizer) for recognizer in recognizers
        }
        return cls(
            create_settings_table(spark, list(rows.values()), SCHEMAS["recognizers"])
        )

    @classmethod
    def predefined(cls, spark: SparkSession) -> Registry:
        """Return a registry of the built-in recognizers."""
        return cls.of(spark, *PREDEFINED_RECOGNIZERS)

    def add(self, *recognizers: Recognizer) -> Registry:
        """Return a registry with the given recognizers upserted by name."""
        if not recognizers:
            return self
        added_df = Registry.of(self.table.sparkSession, *recognizers).table
        is_replaced = F.col("recognizer_name").isin(
            [r.recognizer_name for r in recognizers]
        )
        return Registry(self.table.where(~is_replaced).unionByName(added_df))

    def remove(self, *names: str) -> Registry:
        """Return a registry with the named recognizers disabled.

        Their rows are retained so that the lost detections can be measured.
        """
        is_removed = F.col("recognizer_name").isin(list(names))
        return Registry(
            self.table.withColumn("enabled", F.col("enabled") & ~is_removed)
        )

    @cached_property
    def recognizers(self) -> list[Recognizer]:
        rows = read_settings(self.table, MAX_RECOGNIZERS)
        max_term_count = max((len(row.deny_list or ()) for row in rows), default=0)
        MAX_DENY_TERMS.enforce(self.table.sparkSession, max_term_count)
        return [
            Recognizer(**row.asDict())
            for row in sorted(rows, key=lambda r: r.recognizer_name)
        ]

    def detector(
        self,
        threshold: float = DEFAULT_THRESHOLD,
        lang: str = DEFAULT_LANGUAGE,
        enabled: bool = True,
    ) -> PatternDetector:
        """Build a detector from the recognizers for ``lang`` that score at least ``threshold``.

        Pass ``enabled=False`` to use the disabled recognizers instead of the enabled ones.
        """
        cutoff = as_float32(threshold)
        return PatternDetector(
            r
            for r in self.recognizers
            if r.enabled == enabled
            and r.lang == lang
            and r.score is not None
            and r.score >= cutoff
        )

    def listing(
        self, threshold: float = DEFAULT_THRESHOLD, lang: str = DEFAULT_LANGUAGE
    ) -> DataFrame:
        """List each enabled recognizer for ``lang``, its kind and if it meets ``threshold``."""
        num_terms = "size(array_distinct(filter(coalesce(deny_list, array()), term -> term != '')))"
        return self.table.where(f"enabled AND lang = {sql.string(lang)}").selectExpr(
            "recognizer_name",
            "origin",
            "entity_type",
            f"""CASE WHEN regex IS NOT NULL THEN 'pattern' WHEN {num_terms} > 0 THEN 'deny_list'
                ELSE 'inert' END AS kind""",
            f"{num_terms} AS term_count",
            "score",
            f"(score >= {sql.float32(threshold)}) IS TRUE AS reaches_threshold",
        )
