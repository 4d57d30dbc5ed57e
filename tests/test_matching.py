"""Tests that Spark regex and deny-list matching agrees with Python's ``re`` and a naive search."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from colsieve import PatternDetector, Recognizer
from colsieve.functions import checksums
from colsieve.functions.jvm_regex import InvalidRegex
from colsieve.functions.matching import PREFILTERED_COL, Matcher, prefilter_text
from colsieve.operators.reshape import unnest
from tests.brute_force.data import find_recognizer_hits, passes
from tests.helpers import assert_rows_equal, make_text_df

CHARACTERS = [*"aab1120AB_  .-@:\n", "é", "號", "😀", "３", "\N{NO-BREAK SPACE}"]
REGEX_ATOMS = [
    *"ab12A_ @é😀.",
    r"\.",
    r"\d",
    r"\s",
    r"\w",
    r"\D",
    "[a-c]",
    "[^a ]",
    "[1 -]",
    "[A-Z1]",
]
ZERO_WIDTH_ASSERTIONS = [
    r"\b",
    r"\b",
    r"\b",
    r"\B",
    "^",
    "$",
    r"(?<!\w)",
    "(?<=a )",
    "(?!1)",
    "(?= )",
]
QUANTIFIERS = ["", "", "", "", "?", "+", "*", "{2}", "{1,3}", "+?"]


def generate_random_regex(rng: random.Random, depth: int = 1) -> str:
    def generate_term() -> str:
        random_value = rng.random()
        if random_value < 0.2:
            return rng.choice(ZERO_WIDTH_ASSERTIONS)
        if random_value < 0.4 and depth:
            alternatives = (
                rng.choice(REGEX_ATOMS) + generate_random_regex(rng, 0)
                for _ in range(rng.randint(1, 2))
            )
            return f"({'|'.join(alternatives)}){rng.choice(QUANTIFIERS)}"
        return rng.choice(REGEX_ATOMS) + rng.choice(QUANTIFIERS)

    flags = "(?i)" if depth and rng.random() < 0.1 else ""
    return flags + "".join(generate_term() for _ in range(rng.randint(1, 4)))


def generate_random_texts(rng: random.Random, count: int, max_length: int) -> list[str]:
    return [
        "".join(rng.choices(CHARACTERS, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def assert_same_hits(spark, recognizers: list[Recognizer], texts: list[str]) -> None:
    detector = PatternDetector(recognizers)
    df = make_text_df(spark, texts)
    expected = [
        (row_id, recognizer.recognizer_name, hit.start, hit.end, hit.text)
        for recognizer in recognizers
        for row_id, text in enumerate(texts)
        for hit in find_recognizer_hits(recognizer, text)
    ]
    hits_df = detector.locate(df, F.col("text"), ["id"])
    actual_df = hits_df.select(
        "id", "recognizer_name", "start_pos", "end_pos", "hit_text"
    )
    assert_rows_equal(actual_df, expected)
    attributed_df = detector.attribute(df, F.col("text"))
    recognizer_names_df = unnest(attributed_df, "fired").select("id", "recognizer_name")
    assert_rows_equal(recognizer_names_df, {hit[:2] for hit in expected})


@pytest.mark.parametrize(
    "seed, count", list(enumerate([60, 60, 30, 3, 3, 3, 3, 3, 3], 1))
)
def test_random_regexes(spark, seed, count):
    rng = random.Random(seed)
    regexes = sorted({generate_random_regex(rng) for _ in range(count)})
    recognizers = [Recognizer(regex, "ANY", regex=regex) for regex in regexes]
    assert_same_hits(spark, recognizers, generate_random_texts(rng, 300, 24))


def test_random_deny_lists(spark):
    rng = random.Random(0)
    sizes = (1, 7, 40, 3_000)
    recognizers = [
        Recognizer(f"{size}", "ANY", deny_list=generate_random_texts(rng, size, 4))
        for size in sizes
    ]
    assert_same_hits(spark, recognizers, generate_random_texts(rng, 300, 24))


def test_backreferences_and_named_groups(spark):
    regexes = [
        r"(\d)-\1",
        r"(?P<letter>[ab])(?P=letter)",
        r"(?P<letter>\d)a",
        r"(?m)^b+$",
    ]
    recognizers = [Recognizer(regex, "ANY", regex=regex) for regex in regexes]
    assert_same_hits(spark, recognizers, ["1-1 1-2", "x aa ab", "1a", "a\nbb\r\nb"])


def test_required_repetition_can_follow_zero_width_repetition(spark):
    assert_same_hits(
        spark, [Recognizer("pair", "ANY", regex=r"(?:\b|-){2}")], ["_-", "a--b"]
    )


def test_unbounded_group_repetition(spark):
    recognizer = Recognizer("host", "URL", regex=r"\ba(?:\.[a-z]+)*\.example\b")
    texts = [
        "a" + ".b" * repetitions + ".example" for repetitions in (0, 63, 64, 99_999)
    ]
    assert_same_hits(spark, [recognizer], texts)


def test_ambiguous_group_backtracks_into_earlier_repetitions(spark):
    recognizer = Recognizer("id", "ANY", regex=r"ID(?:-\d|-\d\d)+;")
    assert_same_hits(
        spark,
        [recognizer],
        [f"ID{'-12' * repetitions};" for repetitions in (1, 65, 66, 5_000)],
    )


def test_long_values_do_not_cause_stack_overflow(spark):
    regexes = [
        r"A(?:\d*-?)+",
        r"A(?:1|-)+?;",
        r"A(\d-){2,30000}",
        r"(A)(?:1|-|\1)*",
        r"A(?:\d-?)+1-;",
    ]
    recognizers = [
        Recognizer(regex, "ANY", regex=regex) for regex in [*regexes, "A.{0,50000}"]
    ]
    assert_same_hits(spark, recognizers, [f"A{'1-' * 20_000};", "A" + "a😀" * 20_000])


def test_jvm_safe_groups_match_reference_over_many_repetitions(spark):
    rng = random.Random(0)
    quantified_atoms = [
        atom + quantifier
        for atom in ("a", "b", "-", "[ab]")
        for quantifier in ("", "", "?", "+", "{1,2}")
    ]
    group_bodies = {
        "".join(rng.choices(quantified_atoms, k=rng.randint(2, 3))) for _ in range(150)
    }
    regexes = (
        f"x(?:{body})+{rng.choice(quantified_atoms)};" for body in sorted(group_bodies)
    )
    recognizers = [Recognizer(regex, "ANY", regex=regex) for regex in regexes]
    safe_recognizers = [
        recognizer for recognizer in recognizers if recognizer.matcher.regex.is_safe
    ]
    repeat_units = {
        "".join(rng.choices("ab-", k=rng.randint(1, 4))) for _ in range(150)
    }
    assert 30 < len(safe_recognizers) < len(recognizers)
    assert_same_hits(
        spark,
        safe_recognizers,
        [
            f"x{unit * 130}{suffix};"
            for unit in repeat_units
            for suffix in ("", "a", "-")
        ],
    )


@pytest.mark.parametrize("regex", ["(", "[z-a]", "a{2,1}", "*", r"\p{L}", "(?<=a+)b"])
def test_invalid_regexes_are_rejected(regex):
    with pytest.raises(InvalidRegex):
        Matcher.of_regex(regex)


def test_prefilter_drops_only_whole_words_before_first_candidate_match(spark):
    matchers = [Matcher.of_regex(r"\b[a-z]+@[a-z]+"), Matcher.of_terms(["Port Moss"])]
    expected = {
        "nothing @ all": "",
        "write to kim@post now": "kim@post now",
        "in Port Moss, kim@post": "Port Moss, kim@post",
        "😀😀 é a@b": "😀😀 é a@b",
        None: "",
    }
    prefiltered_df = prefilter_text(
        make_text_df(spark, expected), F.col("text"), matchers
    )
    assert dict(prefiltered_df.select("text", PREFILTERED_COL).collect()) == expected


@pytest.mark.parametrize("kind", ["luhn", "licence", "mod97", "unknown", None])
def test_checksum_validation(spark, kind):
    rng = random.Random(0)
    char_lists = (
        rng.choices("0123456789" * 9 + "AZ -z", k=rng.randint(1, 24))
        for _ in range(2_000)
    )
    texts = ["".join(chars) for chars in char_lists]
    validated_df = make_text_df(spark, texts).selectExpr(
        "text", checksums.passes_checksum(kind, "text")
    )
    assert_rows_equal(validated_df, [(text, passes(kind, text)) for text in texts])
