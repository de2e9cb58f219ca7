"""Column expressions that separate quoted text from a message's original content.

A line's quote level is its number of leading ``>`` markers. Lines in a fenced code block are
never quotes, and an attribution line such as "Ada wrote:" belongs to the quote that follows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    concat,
    flatten,
    get,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from centwise.llm.text import bind, null_to_empty

_QUOTE_MARKS = " \t>"
_ATTRIBUTION_PATTERN = r"(?md)^.*:(?<=\bwrote:|\bwrites:)[ \t]*\n(?=\s*>)"
_SENTENCE_END_PATTERN = r"[.!?]\s|[。！？]"


def strip_quoted_text(text: Column | str) -> Column:
    """Remove quoted lines and leading and trailing blank lines. Null is treated as empty."""
    unquoted_lines = F.filter(_split_lines(text), lambda line: line["level"] == 0)
    return btrim(array_join(unquoted_lines["text"], "\n"), lit("\n"))


def split_paragraphs(text: Column | str) -> Column:
    """Split a message into paragraphs, as structs of quote ``level`` and unwrapped ``text``."""

    def unwrap_lines(lines: Column) -> Column:
        def prefix_line(line: Column, index: Column) -> Column:
            prev = get(lines, index - 1)
            is_continuation = (prev["level"] == line["level"]) & prev["text"].rlike(
                r"[^\s>]"
            )
            prefix = when(is_continuation, "").otherwise(
                concat(lit("\n"), line["level"])
            )
            return concat(prefix, lit(" "), ltrim(line["text"], lit(_QUOTE_MARKS)))

        return array_remove(
            split(array_join(transform(lines, prefix_line), ""), "\n"), ""
        )

    def parse_paragraph(paragraph: Column) -> Column:
        level = substring_index(paragraph, " ", 1)
        body = substr(paragraph, length(level) + 2)
        return struct(level.cast("int").alias("level"), body.alias("text"))

    return transform(bind(_split_lines(text), unwrap_lines), parse_paragraph)


def normalised_sentences(text: Column | str) -> Column:
    """Split text into sentences of only lower-case letters and digits, ignoring line wrapping."""

    def normalise(sentence: Column) -> Column:
        # Most removed characters are spaces, and a literal replace is much cheaper than a regex.
        return regexp_replace(replace(sentence, lit(" ")), r"[^\p{L}\p{N}]+", "")

    return array_remove(
        transform(split(lower(text), _SENTENCE_END_PATTERN), normalise), ""
    )


def hashed_sentences(text: Column | str) -> Column:
    """Return the quote ``level``, ``hash`` and ``length`` of each normalised sentence."""

    def hash_paragraph_sentences(paragraph: Column) -> Column:
        def hash_sentence(sentence: Column) -> Column:
            level = paragraph["level"].alias("level")
            return struct(
                level,
                xxhash64(sentence).alias("hash"),
                length(sentence).alias("length"),
            )

        return transform(normalised_sentences(paragraph["text"]), hash_sentence)

    return flatten(transform(split_paragraphs(text), hash_paragraph_sentences))


def _split_lines(text: Column | str) -> Column:
    cleaned = null_to_empty(text)
    for line_ending in ("\r\n", "\r"):
        cleaned = replace(cleaned, lit(line_ending), lit("\n"))
    cleaned = regexp_replace(cleaned, _ATTRIBUTION_PATTERN, "")

    def split_segment(segment: Column, index: Column) -> Column:
        def add_quote_level(line: Column) -> Column:
            depth = regexp_count(
                regexp_extract(line, rf"\A[{_QUOTE_MARKS}]*", 0), lit(">")
            )
            level = when((index % 2 == 0) & line.contains(">"), depth).otherwise(0)
            return struct(level.alias("level"), line.alias("text"))

        return transform(split(segment, "\n"), add_quote_level)

    # After splitting on code fences, the odd-indexed segments are code blocks.
    segments = split(concat(lit("\n"), cleaned), "\n(?=```)")
    return flatten(transform(segments, split_segment))
