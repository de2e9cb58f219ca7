"""Column expressions for normalising and tokenizing text."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
)

# Matches a run of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    # Fast path: on ASCII text, lower is equivalent to translate and many times faster.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def extract_words(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Extract all matches of ``pattern`` in order. Null is treated as empty."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def shifted_slices(items: Column, window_size: int) -> list[Column]:
    """Slice an array at successive offsets. Zipping the slices produces its sliding windows."""
    return [F.slice(items, offset + 1, size(items)) for offset in range(window_size)]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a lambda for every element, and may inline it there
    from an earlier ``select``. On long texts this takes quadratic time.
    Spark cannot plan a Python UDF whose argument has such nested lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]
