"""Column rules: named regexes with examples, used to classify columns rather than detect PII."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from colsieve.functions import sql
from colsieve.functions.jvm_regex import InvalidRegex
from colsieve.functions.matching import (
    PREFILTERED_COL,
    SEARCH_RESULT_COL,
    TEXT_COL,
    Matcher,
    may_match,
    prefilter_text,
)
from colsieve.limits import MAX_RULES
from colsieve.sources.schemas import SCHEMAS
from colsieve.sources.settings import read_settings, create_settings_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """A named regex with examples that it should and should not match."""

    rule_name: str
    description: str | None
    definition: str
    match_example: Sequence[str | None] | None = ()
    nomatch_example: Sequence[str | None] | None = ()


# General-purpose formats that are useful to detect in any column.
DEFAULT_RULES = (
    Rule(
        "email",
        "Email address",
        r"[\w.%+-]@[\w-]+\.\w",
        ["kim@post.example"],
        ["kim at post"],
    ),
    Rule(
        "ip_v4",
        "IPv4 address",
        r"\b\d{1,3}(?:\.\d{1,3}){3}\b",
        ["192.0.2.7"],
        ["2.0.1"],
    ),
    Rule(
        "url",
        "Web address",
        r"\bhttps?://[\w-]+\.\w",
        ["https://shop.example"],
        ["shop"],
    ),
    Rule(
        "iso_date",
        "ISO 8601 date",
        r"\b\d{4}-[01]\d-[0-3]\d",
        ["2024-05-31"],
        ["31.05.2024"],
    ),
    Rule(
        "card_expiry",
        "Month and year",
        r"\b(?:0[1-9]|1[0-2])/\d\d\b",
        ["07/27"],
        ["13/27"],
    ),
    Rule(
        "integer", "Whole number as text", r"^-?\d+$", ["42", "-7"], ["4.2", "no. 42"]
    ),
    Rule(
        "decimal", "Decimal number as text", r"^-?\d+[.,]\d+$", ["4.20", "-0,5"], ["42"]
    ),
    Rule(
        "mac_address",
        "Hardware address",
        r"(?i)\b[\da-f]{2}(?::[\da-f]{2}){5}\b",
        ["00:00:5E:00:53:01"],
        ["12:30:45"],
    ),
)


class RuleSet:
    """An immutable table of rules. Names need not be unique; ``rule_id`` is registration order."""

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        *rules: Rule,
        origin: str = "custom",
        first_id: int = 1,
    ) -> RuleSet:
        numbered = enumerate(rules, first_id)
        rows = [
            {"rule_id": rule_id, "origin": origin, **asdict(rule)}
            for rule_id, rule in numbered
        ]
        return cls(create_settings_table(spark, rows, SCHEMAS["regex_rules"]))

    @classmethod
    def predefined(cls, spark: SparkSession) -> RuleSet:
        """Return the default rules that ship with the library."""
        return cls.of(spark, *DEFAULT_RULES, origin="default")

    def add(self, *rules: Rule) -> RuleSet:
        """Return a rule set with the custom rules appended. Existing rules are never replaced."""
        if not rules:
            return self
        first_id = max((rule.rule_id for rule in self._rules), default=0) + 1
        new_rules = RuleSet.of(self.table.sparkSession, *rules, first_id=first_id)
        return RuleSet(self.table.unionByName(new_rules.table))

    @property
    def invalid(self) -> dict[int, str]:
        """Error messages for rules whose definition is not a valid regex, keyed by ``rule_id``."""
        return self._compiled[1]

    def listing(self) -> DataFrame:
        """List all rules, ranking the default rules first and flagging duplicate names."""
        sorted_rules = sorted(
            self._rules, key=lambda rule: (rule.origin != "default", rule.rule_id)
        )
        rule_ids = ", ".join(str(rule.rule_id) for rule in sorted_rules)
        return self.table.select(
            "rule_id",
            F.expr(f"int(array_position(array({rule_ids}), rule_id)) AS list_position"),
            "rule_name",
            "origin",
            "description",
            "definition",
            (F.count("*").over(Window.partitionBy("rule_name")) > 1).alias(
                "name_repeated"
            ),
        )

    def self_check(self) -> DataFrame:
        """Validate each rule against its own examples, using the same expressions as a scan."""
        matchers = self._compiled[0]
        is_match = sql.any_of(
            f"(rule_id = {rule_id} AND {m.occurs(m.subject)})"
            for rule_id, m in matchers.items()
        )
        is_invalid = sql.any_of(f"rule_id = {rule_id}" for rule_id in self.invalid)
        unpivot = "stack(2, true, match_example, false, nomatch_example) AS (wanted, examples)"
        examples_df = self.table.selectExpr("rule_id", unpivot).select(
            "*", F.explode_outer("examples")
        )
        results_df = prefilter_text(
            examples_df, F.col("col"), matchers.values()
        ).selectExpr(
            "rule_id", "wanted", f"IF({TEXT_COL} IS NULL, NULL, {is_match}) AS matched"
        )
        counts_df = results_df.groupBy("rule_id").agg(
            F.expr("int(count(matched)) AS example_count"),
            F.expr(
                f"IF({is_invalid}, NULL, int(count_if(wanted > matched))) AS missed_count"
            ),
            F.expr(
                f"IF({is_invalid}, NULL, int(count_if(matched > wanted))) AS false_match_count"
            ),
        )
        status = """CASE
            WHEN missed_count IS NULL THEN 'invalid'
            WHEN example_count = 0 THEN 'untested'
            WHEN missed_count + false_match_count > 0 THEN 'failed'
            ELSE 'passed' END"""
        return counts_df.selectExpr(
            "rule_id", f"{status} AS status", "* EXCEPT (rule_id)"
        )

    def match(self, df: DataFrame, text_col: str = "string_value") -> DataFrame:
        """Add a ``rules`` column with the ID and name of each rule matching anywhere in the text."""
        matchers = self._compiled[0]
        names = {rule.rule_id: sql.string(rule.rule_name) for rule in self._rules}
        cases = (
            (
                m.occurs(m.subject),
                f"struct({rule_id}L AS rule_id, {names[rule_id]} AS rule_name)",
            )
            for rule_id, m in matchers.items()
        )
        element_type = "struct<rule_id: bigint, rule_name: string>"
        matched = sql.matching_elements(cases, element_type)
        rules = F.expr(
            f"IF({may_match(matchers.values())}, {matched}, {sql.empty(element_type)})"
        )
        prefiltered_df = prefilter_text(
            df, F.col(sql.name(text_col)), matchers.values()
        )
        return prefiltered_df.withColumn("rules", rules).drop(
            TEXT_COL, PREFILTERED_COL, SEARCH_RESULT_COL
        )

    @cached_property
    def _rules(self) -> list[Row]:
        definitions_df = self.table.select(
            "rule_id", "origin", "rule_name", "definition"
        )
        return read_settings(definitions_df, MAX_RULES)

    @cached_property
    def _compiled(self) -> tuple[dict[int, Matcher], dict[int, str]]:
        matchers, errors = {}, {}
        for rule in self._rules:
            try:
                matchers[rule.rule_id] = Matcher.of_regex(rule.definition)
            except InvalidRegex as error:
                _log.warning(
                    "rule %s (%s) is left out: %s", rule.rule_id, rule.rule_name, error
                )
                errors[rule.rule_id] = str(error)
        return matchers, errors
