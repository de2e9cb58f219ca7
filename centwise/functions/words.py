"""Word tokenizers shared by batch and streaming jobs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    trim,
)

# The ASCII tokenizer removes everything but letters, digits and spaces. Java matches an enumerated
# character class by table lookup, several times faster than the equivalent [^a-zA-Z0-9 ].
_NON_ASCII_WORD_PATTERN = f"[^{string.ascii_letters}{string.digits} ]"
# The Unicode tokenizer removes everything but letters, marks, decimal digits and spaces.
_NON_UNICODE_WORD_PATTERN = r"[^\p{L}\p{M}\p{Nd} ]"


def ascii_words(line: Column | str) -> Column:
    """Tokenize a line into an array of lowercase ASCII words, preserving their order.

    Only spaces delimit words. Any other character that is not an ASCII letter or digit is removed,
    which concatenates the text on either side of it.
    """
    return _split_at_spaces(lower(regexp_replace(line, _NON_ASCII_WORD_PATTERN, "")))


def document_words(text: Column | str) -> Column:
    """Tokenize multiline text like :func:`ascii_words`, also splitting on line breaks."""
    return ascii_words(regexp_replace(text, r"[\r\n]", " "))


def unicode_words(line: Column | str) -> Column:
    """Tokenize a line in any script into lowercase words, splitting on Unicode whitespace."""
    normalized = regexp_replace(line, r"\p{IsWhite_Space}", " ")
    cleaned = regexp_replace(normalized, _NON_UNICODE_WORD_PATTERN, "")
    # Under the UNICODE collation, lower() is independent of the system locale.
    lowercased = collate(lower(collate(cleaned, "UNICODE")), "UTF8_BINARY")
    return _split_at_spaces(lowercased).cast("array<string>")


def deleted_characters(line: Column | str) -> Column:
    """Return the code points that :func:`ascii_words` removes from a line, as a string array."""
    return regexp_extract_all(line, lit(_NON_ASCII_WORD_PATTERN), 0)


def normalize_name(name: Column | str) -> Column:
    """Trim surrounding spaces from ``name`` and lowercase its ASCII letters."""
    return translate(trim(name), string.ascii_uppercase, string.ascii_lowercase)


def _split_at_spaces(text: Column) -> Column:
    return array_remove(split(text, " "), "")
