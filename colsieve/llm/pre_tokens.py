"""Split text into pre-tokens, the spans within which byte-level BPE merges are applied."""

from __future__ import annotations

import regex

# The split pattern that the GPT-2 family of vocabularies was trained with.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers added after Unicode 16. The regex module recognizes them, but tiktoken and
# tokenizers still treat them as symbols when splitting.
_RECENT_UNICODE_CHARS = regex.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96"
    "\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
_FIRST_RECENT_CHAR = "\u0558"


class PreTokenizer:
    """Split text with a regex pattern and return the matches as UTF-8 bytes."""

    def __init__(self, pattern: str = BYTE_LEVEL_PATTERN):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("a split pattern must not have capturing groups")

    def __call__(self, text: str) -> list[bytes]:
        if text.isascii() or max(text) < _FIRST_RECENT_CHAR:
            return [match.encode() for match in self._pattern.findall(text)]
        matches = self._pattern.finditer(_RECENT_UNICODE_CHARS.sub("\ufffd", text))
        return [text[match.start() : match.end()].encode() for match in matches]
