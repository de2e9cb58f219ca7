"""Regex text splitting that uses Arrow's Unicode tables to classify letters and digits.

The ``regex`` module adopts each Unicode release long before tokenizer libraries, which treat the
new letters as unassigned and split them like punctuation. Arrow has the same tables as
``tiktoken`` (Unicode 16), so it is the source of truth for character classes here.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_LETTER_CLASS_PATTERN = r"\\p\{[LN]\w?\}"


class RegexSplitter:
    """Finds all matches of a pattern that has no capturing group."""

    def __init__(self, pattern: str):
        self._unknown = _letters_unknown_to_arrow()
        self._plain = regex.compile(pattern)
        # Equivalent to the original on texts with no letters unknown to Arrow, but much slower.
        narrowed = regex.sub(
            _LETTER_CLASS_PATTERN,
            lambda match: f"[{match[0]}--{self._unknown}]",
            pattern,
        )
        self._narrowed = regex.compile(narrowed, regex.VERSION1)

    def __call__(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the list of matches for each text. Null is treated as empty."""
        unknown_mask = pc.match_substring_regex(texts, self._unknown).to_pylist()
        for text, has_unknown in zip(texts, unknown_mask):
            pattern = self._narrowed if has_unknown else self._plain
            yield pattern.findall(text.as_py() or "", concurrent=False)


@cache
def _letters_unknown_to_arrow() -> str:
    """Build a character class of the letters and digits known to ``regex`` but not to Arrow."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    letters = pa.array(
        regex.findall(r"[\p{L}\p{N}]", all_code_points.decode("utf-32-le", "ignore"))
    )
    unknown = letters.filter(pc.invert(pc.utf8_is_alnum(letters))).to_pylist()
    # The last code point is never a letter, and keeps the class from being empty.
    code_points = np.array([*map(ord, unknown), sys.maxunicode])
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"
