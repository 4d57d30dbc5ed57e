"""Small test corpora. All texts and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = ["ba", "ko", "mi", "ren", "tha", "ul", "zé", "sch", "ño", "ie", "or", "st"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two  words ",
    "it's they'll I'M 'd''s a'b",
    "tab\tbreak\r\nno-break space  em \u3000wide\x85next \x1c\x00",
    "é İstanbul ΣΟΦΟΣ 號碼 😀😀 ３４ 12345.678,9 \ufeffmark",
    "a  <|endoftext|> b<|endoftext|><|startoftext|>.<|endoftext",
    "new\U00010940letters\U00016ff4 \u088f",
    "trailing spaces   \n\n\n",
    "o" * 3_001,
    "ab " * 700,
]

# All edge-case texts, plus a row with a null id and a duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, -2),
    (None, "a row without an id"),
    (1, "one"),
]


def prose(rng: random.Random, words: int) -> str:
    """Generate random pseudo-words with punctuation and line breaks."""
    tokens = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=words)
    return "".join(map(str.__add__, tokens, separators)).strip().capitalize()


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text by corrupting prose with symbols, all caps or repetition."""
    tokens = prose(rng, words).split()
    corrupted_variants = [
        [word + rng.choice("#$%&") * 3 for word in tokens],
        [word.upper() + "!!" for word in tokens],
        [tokens[i // 25] for i in range(words)],
    ]
    return " ".join(rng.choice(corrupted_variants))


def make_near_duplicate(rng: random.Random, text: str, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with random words replaced or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [prose(rng, 1)] * rng.randint(0, 1)
    return " ".join(words)


def make_labeled_corpus(size: int, noise: float = 0.0) -> list[tuple[int, str, int]]:
    """Generate (id, text, quality) rows, 20% low quality, flipping labels at rate ``noise``."""
    rng = random.Random(size)
    rows = []
    for doc_id in range(size):
        is_clean = doc_id % 5 != 2
        text = (prose if is_clean else junk)(rng, rng.randint(60, 200))
        rows.append((doc_id, text, int(is_clean != (rng.random() < noise))))
    return rows


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding ``extra_cols`` to test column name collisions."""
    df = spark.createDataFrame(
        [row[:2] for row in rows], "doc_id long, text string"
    ).coalesce(2)
    return (
        df.withColumns({name: F.lit("extra") for name in extra_cols})
        if extra_cols
        else df
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        [(row[0], row[-1]) for row in rows], "doc_id long, label int"
    )
