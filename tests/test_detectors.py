"""Tests for the recognizer registry, rules and policies. All names and numbers are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from colsieve import (
    NATIONAL_RECOGNIZERS,
    Combined,
    DropRepeats,
    PatternDetector,
    Recognizer,
    RefuseLongTexts,
    Registry,
    Rule,
    RuleSet,
)
from colsieve.estate import DataEstate
from colsieve.functions.python_regex import TIMEOUT_CONFIG_KEY
from colsieve.limits import MAX_DENY_TERMS, MAX_RECOGNIZERS
from colsieve.plans.rule_scans import RETAIL_RULES
from tests.helpers import assert_rows_equal, plain, settings, make_text_df

CODE_RECOGNIZER = Recognizer("codes", "CODE", 0.5, regex=r"\b\d{3}\b")
HIGH_CONFIDENCE_CODE_RECOGNIZER = Recognizer("sure", "CODE", 1.0, deny_list=["470"])
NAME_RECOGNIZER = Recognizer("names", "PERSON", 0.75, deny_list=["Ann"])


def detect(spark, detector, texts: list) -> list:
    rows = (
        detector.detect(make_text_df(spark, texts), F.col("text"))
        .orderBy("id")
        .collect()
    )
    return [row.error or dict(plain(row.detections)) for row in rows]


def test_predefined_recognizers_detect_entity_types_without_false_positives(spark):
    expected_types = {
        "write to kim.ek@post.example.": {"EMAIL_ADDRESS"},
        "from 192.0.2.7": {"IP_ADDRESS"},
        "2001:db8:0:0:0:0:0:1": {"IP_ADDRESS"},
        "+1 (100) 555-0100": {"PHONE_NUMBER"},
        "100-555-0100": {"PHONE_NUMBER"},
        "https://shop.example/cart": {"URL"},
        "www.shop.example": {"URL"},
        "9999 5313 5726 6004": {"CREDIT_CARD"},
        "2024-01-31T10:00": {"DATE_TIME"},
        "31/1/2024": {"DATE_TIME"},
        "1" + "Ab" * 14: {"CRYPTO"},
        "ZB4660139": {"MEDICAL_LICENSE"},
        "9999 5313 5726 6005, ZB4660138, 999.0.2.7, kim@post": set(),
    }
    detector = Registry.predefined(spark).remove(*NATIONAL_RECOGNIZERS).detector()
    assert list(map(set, detect(spark, detector, expected_types))) == list(
        expected_types.values()
    )


def test_removed_recognizers_are_excluded_from_listing_and_detector(spark):
    iban_texts = ["ZZ45006507836929981461"]
    full_registry = Registry.predefined(spark)
    reduced_registry = full_registry.remove(*NATIONAL_RECOGNIZERS, "no such name")
    assert full_registry.listing().count() - reduced_registry.listing().count() == 12
    assert detect(spark, full_registry.detector(), iban_texts) == [{"IBAN_CODE": 1.0}]
    assert detect(spark, reduced_registry.detector(), iban_texts) == [{}]


def test_add_replaces_recognizer_with_same_name(spark):
    replacement = Recognizer("names", "PERSON", deny_list=["Bo", "Bo", ""])
    registry = Registry.of(spark, CODE_RECOGNIZER, NAME_RECOGNIZER).add(
        replacement, Recognizer("idle", "PERSON")
    )
    listing_df = registry.listing().select("recognizer_name", "kind", "term_count")
    assert_rows_equal(
        listing_df,
        [("codes", "pattern", 0), ("idle", "inert", 0), ("names", "deny_list", 1)],
    )
    assert detect(spark, registry.detector(), ["Ann", "Bo"]) == [{}, {"PERSON": 1.0}]


def test_score_threshold_is_inclusive(spark):
    registry = Registry.of(spark, Recognizer("weak", "CODE", 0.7, regex="x"))
    assert registry.detector(0.7).recognizers
    assert not registry.detector(0.71).recognizers
    assert not registry.detector(lang="es").recognizers


def test_keeps_max_score_per_entity_type(spark):
    texts = ["111 470 Ann", "111 222", "", None]
    expected = [{"CODE": 1.0, "PERSON": 0.75}, {"CODE": 0.5}, {}, {}]
    combined = Combined(
        PatternDetector([CODE_RECOGNIZER, NAME_RECOGNIZER]),
        PatternDetector([HIGH_CONFIDENCE_CODE_RECOGNIZER]),
    )
    assert (
        detect(
            spark,
            PatternDetector(
                [CODE_RECOGNIZER, NAME_RECOGNIZER, HIGH_CONFIDENCE_CODE_RECOGNIZER]
            ),
            texts,
        )
        == expected
    )
    assert detect(spark, combined, texts) == expected


def test_drop_repeats_discards_all_detections_when_entity_type_repeats(spark):
    detector = DropRepeats(
        PatternDetector(
            [CODE_RECOGNIZER, NAME_RECOGNIZER, HIGH_CONFIDENCE_CODE_RECOGNIZER]
        )
    )
    results = detect(spark, detector, ["111 Ann", "111 222 Ann", "470 Ann", None])
    assert results == [{"CODE": 0.5, "PERSON": 0.75}, {}, {}, {}]


def test_oversized_text_reports_error_without_affecting_other_rows(spark):
    results = detect(
        spark,
        RefuseLongTexts(PatternDetector([CODE_RECOGNIZER]), 4),
        ["111😀", "111 😀", None],
    )
    assert results == [{"CODE": 0.5}, "text is longer than 4 code points", {}]


def test_detector_without_recognizers_returns_no_detections(spark):
    assert detect(spark, PatternDetector([]), ["470"]) == [{}]


def test_invalid_utf8_does_not_prevent_detection(spark):
    # Deliberately malformed input: invalid UTF-8 bytes, a space and "470".
    malformed_df = spark.sql("SELECT string(X'FFC3E28220343730') AS text")
    detections_df = (
        PatternDetector([CODE_RECOGNIZER])
        .detect(malformed_df, F.col("text"))
        .select("detections")
    )
    assert plain(detections_df.first().detections) == (("CODE", 0.5),)


def test_builtin_rules_pass_self_check(spark):
    checks = RuleSet.predefined(spark).add(*RETAIL_RULES).self_check().collect()
    assert {check.status for check in checks} == {"passed"}


def test_custom_rules_are_appended_without_overriding_defaults(spark):
    rules = RuleSet.predefined(spark).add(Rule("email", "Draft", "(@"))
    same_name_rules = (
        rules.listing().where("name_repeated").orderBy("list_position").collect()
    )
    assert [rule.origin for rule in same_name_rules] == ["default", "custom"]
    assert list(rules.invalid) == [same_name_rules[1].rule_id]


@pytest.mark.parametrize("limit", [MAX_RECOGNIZERS, MAX_DENY_TERMS])
def test_registry_limits_are_enforced_and_configurable_per_session(spark, limit):
    recognizers = [
        CODE_RECOGNIZER,
        NAME_RECOGNIZER,
        Recognizer("more", "PERSON", deny_list=["a", "b", "c"]),
    ]
    with settings(spark, {limit.setting: "2"}), pytest.raises(
        ValueError, match=limit.setting
    ):
        Registry.of(spark, *recognizers).detector()
    with settings(spark, {limit.setting: "3"}):
        assert len(Registry.of(spark, *recognizers).detector().recognizers) == 3


def test_standard_recognizers_run_in_jvm(spark, small):
    for registry in (
        Registry.predefined(spark),
        DataEstate(spark, small.folder).registry,
    ):
        assert not PatternDetector(registry.recognizers).can_fail


def test_regex_timeout_fails_only_the_affected_value(spark):
    detector = PatternDetector(
        [CODE_RECOGNIZER, Recognizer("nested", "RUN", regex="(?:a+)+b")]
    )
    texts = ["b 111 " + "a" * 60, "111 aab"]
    with settings(spark, {TIMEOUT_CONFIG_KEY: "0.2"}):
        assert detect(spark, detector, texts) == [
            "TimeoutError",
            {"CODE": 0.5, "RUN": 1.0},
        ]
        with pytest.raises(PySparkException, match="TimeoutError"):
            detector.extract(make_text_df(spark, texts), F.col("text")).collect()


def test_self_check_supports_jvm_unsafe_rules(spark):
    rule = Rule("dashes", None, r"A(?:\d*-?)+;", ["A" + "1-" * 20_000 + ";"], ["B;"])
    assert RuleSet.of(spark, rule).self_check().first().status == "passed"
