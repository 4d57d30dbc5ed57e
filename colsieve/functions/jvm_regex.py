r"""Translate Python regexes for the JVM engine behind Spark's regex functions.

Recognizers and rules use Python syntax with ASCII character classes and cannot be passed to Spark
unchanged: the JVM's ``\b`` treats accented and Chinese letters as word characters, and a group
that repeats a few thousand times overflows the executor's stack. The translation tracks the
worst-case stack depth, so unsafe regexes can fall back to Python, and the literals that every
match must contain, so a scan can skip most texts cheaply.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import groupby
from re import _constants as op
from re import _parser as parser

WORD_START = r"(?<![\w])"
WORD_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"

_WORD_CHARS = frozenset(string.ascii_letters + string.digits + "_")
_CATEGORIES = {
    op.CATEGORY_DIGIT: (r"\d", frozenset(string.digits)),
    op.CATEGORY_NOT_DIGIT: (r"\D", None),
    op.CATEGORY_SPACE: (r"\s", frozenset(string.whitespace)),
    op.CATEGORY_NOT_SPACE: (r"\S", None),
    op.CATEGORY_WORD: (r"\w", _WORD_CHARS),
    op.CATEGORY_NOT_WORD: (r"\W", None),
}
_ANCHORS = {
    op.AT_BEGINNING: "^",
    op.AT_BEGINNING_STRING: r"\A",
    op.AT_END: "$",
    op.AT_END_STRING: r"\z",
    op.AT_BOUNDARY: WORD_BOUNDARY,
    op.AT_NON_BOUNDARY: r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
}
_REPEAT_MODES = {op.MAX_REPEAT: "", op.MIN_REPEAT: "?", op.POSSESSIVE_REPEAT: "+"}
_FLAGS = {"i": re.IGNORECASE, "m": re.MULTILINE, "s": re.DOTALL}
_MAX_ENUMERATED_RANGE = 256
_MAX_BMP_CODE_POINT = 0xFFFF
_SINGLE_CHAR_OPS = (op.LITERAL, op.NOT_LITERAL, op.IN, op.ANY)
_FRAMES_PER_GROUP = 3
_MAX_SAFE_FRAMES = 2_000


class InvalidRegex(ValueError):
    """Raised when a regex is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class RegexFragment:
    """A regex fragment in JVM syntax, with statically derived properties of its matches.

    Attributes:
        source: The fragment's pattern in JVM syntax.
        shortest: The minimum match length.
        first: The characters a non-empty match can start with, or ``None`` if unknown.
        literals: The substrings every match contains, with their occurrence counts.
        spaced: Whether a match may contain a space.
        looks_back: Whether a match depends on preceding context other than a word boundary.
        frames: An upper bound on the JVM stack frames needed for a match.
    """

    source: str
    shortest: int = 0
    first: frozenset[str] | None = frozenset()
    literals: Counter[str] = field(default_factory=Counter)
    spaced: bool = False
    looks_back: bool = False
    frames: float = 1

    @property
    def is_safe(self) -> bool:
        """Whether the JVM can match text of any length exactly, without a stack overflow."""
        return self.frames <= _MAX_SAFE_FRAMES


def translate(regex: str) -> tuple[RegexFragment, list[RegexFragment]]:
    """Return ``regex`` in JVM syntax, limited to non-empty matches, and its prefilter suffixes.

    Every match of the regex ends with a match of each suffix, and that suffix match starts no
    later than the first space in the full match.
    """
    try:
        re.compile(regex, re.ASCII)
        tree = parser.parse(regex, re.ASCII)
    except (re.error, ValueError, OverflowError, RecursionError) as error:
        raise InvalidRegex(str(error)) from error
    has_backrefs = re.search(r"\\[1-9]|\(\?P=", regex) is not None
    fragments = _translate_nodes(tree, has_backrefs)
    pattern = _with_flags(_concat_fragments(fragments), tree.state.flags)
    if pattern.shortest == 0:
        return (
            replace(
                pattern, source=rf"(?=(?<rest>(?s:.*+))){pattern.source}(?!\k<rest>)"
            ),
            [],
        )
    return pattern, (
        []
        if has_backrefs or pattern.looks_back
        else list(_iter_suffixes(fragments, tree.state.flags))
    )


def escape(text: str) -> str:
    """Escape ``text`` so that it matches literally, inside or outside a character class."""
    return "".join(
        char if char in _WORD_CHARS else rf"\x{{{ord(char):x}}}" for char in text
    )


def _iter_suffixes(
    fragments: list[RegexFragment], flags: int
) -> Iterator[RegexFragment]:
    for i, fragment in enumerate(fragments):
        suffix = _with_flags(_concat_fragments(fragments[i:]), flags)
        if (
            suffix.shortest
            and suffix.first
            and ord(max(suffix.first)) <= _MAX_BMP_CODE_POINT
        ):
            yield suffix
        if fragment.spaced:
            return


def _translate_nodes(nodes, has_backrefs: bool) -> list[RegexFragment]:
    fragments = []
    for is_literal, group in groupby(nodes, key=lambda node: node[0] is op.LITERAL):
        if is_literal:
            text = "".join(chr(code) for _, code in group)
            first = frozenset(text[0])
            fragments.append(
                RegexFragment(
                    escape(text), len(text), first, Counter([text]), " " in text
                )
            )
        else:
            fragments.extend(
                _translate_node(opcode, value, has_backrefs) for opcode, value in group
            )
    return fragments


def _concat_fragments(fragments: list[RegexFragment]) -> RegexFragment:
    empty = RegexFragment("", frames=0)
    return reduce(
        lambda tail, head: _concat_pair(head, tail), reversed(fragments), empty
    )


def _translate_sequence(nodes, has_backrefs: bool) -> RegexFragment:
    return _concat_fragments(_translate_nodes(nodes, has_backrefs))


def _concat_pair(head: RegexFragment, tail: RegexFragment) -> RegexFragment:
    tail_starts_word = (
        tail.shortest > 0 and tail.first is not None and tail.first <= _WORD_CHARS
    )
    if head.source == WORD_BOUNDARY and tail_starts_word:
        head = RegexFragment(WORD_START)
    return RegexFragment(
        head.source + tail.source,
        head.shortest + tail.shortest,
        head.first if head.shortest else _union_char_sets(head.first, tail.first),
        head.literals + tail.literals,
        head.spaced or tail.spaced,
        head.looks_back or tail.looks_back,
        head.frames + tail.frames,
    )


def _translate_node(opcode, value, has_backrefs: bool) -> RegexFragment:
    match opcode:
        case op.AT:
            is_start_anchor = value in (op.AT_BEGINNING, op.AT_BEGINNING_STRING)
            return RegexFragment(_ANCHORS[value], looks_back=is_start_anchor)
        case op.ANY:
            return RegexFragment(".", 1, first=None, spaced=True)
        case op.IN:
            return _translate_character_class(value)
        case op.NOT_LITERAL:
            return _translate_character_class([(op.NEGATE, None), (op.LITERAL, value)])
        case op.BRANCH:
            return _build_alternation(
                [_translate_sequence(nodes, has_backrefs) for nodes in value[1]]
            )
        case op.MAX_REPEAT | op.MIN_REPEAT | op.POSSESSIVE_REPEAT:
            return _translate_repeat(opcode, *value, has_backrefs)
        case op.SUBPATTERN:
            group_number, flags_on, flags_off, nodes = value
            body = _with_flags(
                _translate_sequence(nodes, has_backrefs), flags_on, flags_off
            )
            prefix = f"(?<g{group_number}>" if has_backrefs and group_number else "(?:"
            frames = body.frames + _FRAMES_PER_GROUP
            return replace(body, source=f"{prefix}{body.source})", frames=frames)
        case op.ATOMIC_GROUP:
            body = _translate_sequence(value, has_backrefs)
            return replace(body, source=f"(?>{body.source})")
        case op.ASSERT | op.ASSERT_NOT:
            is_lookbehind = value[0] < 0
            body = _translate_sequence(value[1], has_backrefs)
            source = f"(?{'<' if is_lookbehind else ''}{'=' if opcode is op.ASSERT else '!'}{body.source})"
            looks_back = body.looks_back or (is_lookbehind and source != WORD_START)
            return RegexFragment(
                source, looks_back=looks_back, frames=body.frames + _FRAMES_PER_GROUP
            )
        case op.GROUPREF:
            return RegexFragment(rf"\k<g{value}>", first=None, spaced=True)
    raise InvalidRegex(f"unsupported construct: {opcode}")


def _translate_character_class(members) -> RegexFragment:
    source, chars = "", frozenset()
    for opcode, value in members:
        if opcode is op.NEGATE:
            member_source, member_chars = "^", None
        elif opcode is op.CATEGORY:
            member_source, member_chars = _CATEGORIES[value]
        else:
            low, high = value if opcode is op.RANGE else (value, value)
            member_source = escape(chr(low)) + (
                "" if low == high else "-" + escape(chr(high))
            )
            is_enumerable = high - low < _MAX_ENUMERATED_RANGE
            member_chars = (
                frozenset(map(chr, range(low, high + 1))) if is_enumerable else None
            )
        source = source + member_source
        chars = _union_char_sets(chars, member_chars)
    return RegexFragment(
        f"[{source}]", 1, first=chars, spaced=chars is None or " " in chars
    )


def _build_alternation(branches: list[RegexFragment]) -> RegexFragment:
    return RegexFragment(
        "(?:" + "|".join(branch.source for branch in branches) + ")",
        min(branch.shortest for branch in branches),
        reduce(_union_char_sets, (branch.first for branch in branches)),
        reduce(operator.and_, (branch.literals for branch in branches)),
        any(branch.spaced for branch in branches),
        any(branch.looks_back for branch in branches),
        max(branch.frames for branch in branches) + _FRAMES_PER_GROUP,
    )


def _translate_repeat(
    opcode, low: int, high: int, nodes, has_backrefs: bool
) -> RegexFragment:
    body = _translate_sequence(nodes, has_backrefs)
    is_single_char = len(nodes) == 1 and nodes[0][0] in _SINGLE_CHAR_OPS
    atom = body.source if is_single_char else f"(?:{body.source})"
    is_unbounded = high is op.MAXREPEAT
    can_batch = (
        is_unbounded
        and opcode is op.MAX_REPEAT
        and not (is_single_char or has_backrefs)
    )
    if can_batch and body.shortest and _is_unambiguous(nodes):
        # The JVM keeps stack frames for every iteration of a group. Batching the iterations leaves
        # one set of frames per batch. Only the last iteration can end early, and it is not batched.
        atomic_body = f"(?>{body.source})"
        iterations = low + 128
        source = f"{atom}{{{low}}}" if low else ""
        source += f"(?:{atomic_body}{{262144}})*(?:{atomic_body}{{4096}}){{0,63}}(?:{atomic_body}{{64}}){{0,63}}"
        source += f"{atom}{{0,64}}"
    else:
        # The JVM exits a repeat after an empty iteration, even if more iterations are required.
        unrolled = 0 if body.shortest or has_backrefs else low
        upper_bound = "" if is_unbounded else high - unrolled
        source = (
            atom * unrolled
            + f"{atom}{{{low - unrolled},{upper_bound}}}{_REPEAT_MODES[opcode]}"
        )
        iterations = high if not is_unbounded else 1 if is_single_char else math.inf
    literals = +Counter({text: low * count for text, count in body.literals.items()})
    frames = max(iterations, 1) * (
        body.frames + (0 if is_single_char else _FRAMES_PER_GROUP)
    )
    return replace(
        body,
        source=source,
        shortest=low * body.shortest,
        literals=literals,
        frames=frames,
    )


def _is_unambiguous(nodes) -> bool:
    """Return whether non-final iterations of a repeated group never need backtracking.

    This holds if the group is fixed-width, or if it is a sequence of greedy character runs where
    no variable-length run shares a character with a run that can directly follow it.
    """
    min_width, max_width = nodes.getwidth()
    if min_width == max_width:
        return True
    if len(nodes) == 1 and nodes[0][0] is op.SUBPATTERN:
        return _is_unambiguous(nodes[0][1][-1])
    runs = []
    for opcode, value in nodes:
        low, high, inner = (
            value if opcode is op.MAX_REPEAT else (1, 1, [(opcode, value)])
        )
        chars = (
            len(inner) == 1
            and inner[0][0] in _SINGLE_CHAR_OPS
            and _translate_sequence(inner, False).first
        )
        if not chars:
            return False
        runs.append((low, high, {char.lower() for char in chars}))
    for i, (low, high, chars) in enumerate(runs):
        for next_low, _, next_chars in (runs[i + 1 :] + runs) if low < high else ():
            if chars & next_chars:
                return False
            if next_low:
                break
    return True


def _with_flags(
    fragment: RegexFragment, flags_on: int, flags_off: int = 0
) -> RegexFragment:
    on, off = (
        "".join(k for k, v in _FLAGS.items() if v & bits)
        for bits in (flags_on, flags_off)
    )
    if "i" in on:
        first = fragment.first and fragment.first | {
            c.swapcase() for c in fragment.first if c.isascii()
        }
        fragment = replace(fragment, first=first, literals=Counter())
    return (
        replace(fragment, source=f"(?{on}-{off}:{fragment.source})")
        if on or off
        else fragment
    )


def _union_char_sets(
    left: frozenset[str] | None, right: frozenset[str] | None
) -> frozenset[str] | None:
    return None if left is None or right is None else left | right
