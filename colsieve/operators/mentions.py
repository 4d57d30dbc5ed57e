"""Search texts for names from a list that is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colsieve.operators.intervals import assign_interval_clusters
from colsieve.operators.joins import MaterializedLookup

# Captures one anchor per space: the space plus the word characters directly before and after it.
_ANCHOR_REGEX = r"r'(?<!\w)(?=(\w*+ \w*+))'"

# A term with no adjacent word characters is always a sequence of whole tokens.
_TOKEN_REGEX = r"r'(?s)\w++|.'"


def extract_candidate_mentions(
    texts: DataFrame, key_col: str, text_col: str, names: DataFrame
) -> DataFrame:
    """Extract each text's distinct substrings that could match ``names``, as column ``name``.

    Each name must contain a space and have no leading or trailing spaces. The candidates include
    every occurrence of a name with no adjacent word characters, so an equi-join on ``name``
    completes the search. Other columns of ``texts`` are kept; rows with the same ``key_col`` must
    be exact duplicates.

    A name can only occur where the text contains the anchor of the name's first space. Many names
    may share an anchor, so to limit join fan-out, texts are joined to the names' few distinct
    *layouts*: the length of the first word, the number of spaces and the length of the last word.
    """
    layout = "struct(length(words[0]) AS head, size(words) - 1 AS spaces, length(last) AS tail)"
    layouts = (
        names.selectExpr(
            f"regexp_extract(name, {_ANCHOR_REGEX}, 1) AS anchor",
            "split(name, ' ') AS words",
            "substring_index(name, ' ', -1) AS last",
        )
        .selectExpr("xxhash64(anchor) AS anchor", f"{layout} AS layout")
        .distinct()
    )
    anchors = texts.selectExpr(
        key_col,
        f"posexplode(regexp_extract_all({text_col}, {_ANCHOR_REGEX}, 1)) AS (space_no, anchor)",
    ).withColumn("anchor", F.xxhash64("anchor"))
    positions = (
        MaterializedLookup(layouts, ["anchor"])
        .attach(anchors)
        .groupBy(key_col)
        .agg(F.expr("collect_set(struct(space_no, layout.*)) AS _places"))
    )
    first_word = "_words[p.space_no]"
    last_word = "get(_words, p.space_no + p.spaces)"
    has_word_boundaries = rf"""
        length({first_word}) >= p.head AND length({last_word}) >= p.tail
        AND NOT left(right(concat(' ', {first_word}), p.head + 1), 1) RLIKE r'\w'
        AND NOT substr({last_word}, p.tail + 1, 1) RLIKE r'\w'"""
    middle_words = "slice(_words, p.space_no + 2, p.spaces - 1)"
    candidate = f"concat_ws(' ', right({first_word}, p.head), {middle_words}, left({last_word}, p.tail))"
    candidates = f"array_distinct(transform(filter(_places, p -> {has_word_boundaries}), p -> {candidate}))"
    return (
        texts.dropDuplicates([key_col])
        .join(positions, key_col)
        .withColumn("_words", F.split(text_col, " "))
        .withColumn("name", F.explode(F.expr(candidates)))
        .drop(text_col, "_words", "_places")
    )


def find_term_matches(
    texts: DataFrame, key_col: str, text_col: str, terms: DataFrame
) -> DataFrame:
    """Return each key whose text contains any ``term``, with the positions in ``matches``.

    Matching is equivalent to a deny list of all terms: leftmost-longest, with no word character
    directly before or after a match. Rows with the same key must be exact duplicates.

    Each token is joined to the lengths of the terms that start with it, then the spans of those
    lengths are joined to the terms themselves. The texts are read twice and shuffled once. They are
    tokenized after that shuffle, since a token array is several times larger than its text.
    """
    terms = MaterializedLookup(
        terms.where("term != ''").select("term").distinct(), ["term"]
    )
    tokenized_terms = terms.frame.selectExpr(
        f"regexp_extract_all(term, {_TOKEN_REGEX}, 0) AS tokens"
    )
    prefixes = tokenized_terms.selectExpr("tokens[0] AS token", "size(tokens) AS size")
    prefix_lookup = MaterializedLookup(prefixes.distinct(), ["token"])
    tokens = f"regexp_extract_all({text_col}, {_TOKEN_REGEX}, 0)"
    prefix_matches = prefix_lookup.attach(
        texts.selectExpr(key_col, f"posexplode({tokens}) AS (at, token)")
    )
    positions = prefix_matches.groupBy(key_col).agg(
        F.expr("sort_array(collect_set(struct(at, size))) AS places")
    )
    # Use a sort-merge join: both sides scale with the texts and are already partitioned by key.
    joined = (
        texts.select(key_col, text_col)
        .dropDuplicates([key_col])
        .join(positions.hint("merge"), key_col)
    )
    candidates = _extract_term_spans(
        joined.selectExpr(key_col, "places", f"{tokens} AS tokens"), key_col
    )

    by_start = terms.attach(candidates, "semi").groupBy(key_col, "start_pos")
    return _select_leftmost_matches(
        by_start.agg(F.expr("start_pos + max(length(term)) AS end_pos")), key_col
    )


def _extract_term_spans(texts: DataFrame, key_col: str) -> DataFrame:
    """Return ``term`` and ``start_pos`` for the ``places`` with no adjacent word characters.

    ``places`` is a sorted array of ranges within ``tokens``. Start positions are computed as a
    running sum of the character distances between consecutive ranges.
    """
    adjacent_tokens = "concat_ws('', get(tokens, p.at - 1), get(tokens, p.at + p.size))"
    has_word_boundaries = (
        rf"p.at + p.size <= size(tokens) AND NOT {adjacent_tokens} RLIKE r'\w'"
    )
    term = f"IF({has_word_boundaries}, {_concat_tokens_sql('p.at', 'p.at + p.size')}, NULL)"
    gap = _concat_tokens_sql("coalesce(get(places, i - 1).at, 0)", "p.at")
    candidate = f"struct(p.at, length({gap}) AS advance, {term} AS term)"
    candidates = texts.selectExpr(
        key_col, f"inline(transform(places, (p, i) -> {candidate}))"
    )
    start_pos = F.sum("advance").over(Window.partitionBy(key_col).orderBy("at"))
    return candidates.select(key_col, "term", start_pos.alias("start_pos")).where(
        "term IS NOT NULL"
    )


def _concat_tokens_sql(start: str, end: str) -> str:
    """Build SQL that concatenates ``tokens`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    tokens = f"transform(sequence({start}, {end} - 1), n -> tokens[n])"
    return f"IF({start} < {end}, concat_ws('', {tokens}), '')"


def _select_leftmost_matches(spans: DataFrame, key_col: str) -> DataFrame:
    """Collect each key's ``matches``, skipping spans that start inside an earlier match.

    Only transitively overlapping spans affect each other, so each cluster is resolved separately.
    """
    clustered = assign_interval_clusters(
        spans, [key_col], "start_pos", "end_pos", "start_pos < reach"
    )
    sorted_spans = F.expr(
        "sort_array(collect_list(struct(start_pos, end_pos))) AS spans"
    )
    fold_step = "IF(span.start_pos < element_at(kept, -1).end_pos, kept, concat(kept, array(span)))"
    non_overlapping = (
        f"aggregate(spans, slice(spans, 1, 1), (kept, span) -> {fold_step})"
    )
    by_key = clustered.groupBy(key_col, "cluster_no").agg(sorted_spans).groupBy(key_col)
    return by_key.agg(
        F.expr(f"sort_array(flatten(collect_list({non_overlapping}))) AS matches")
    )
