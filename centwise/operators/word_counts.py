"""Word count operators. Functions that do not sort accept both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    concat,
    count_if,
    desc,
    explode,
    posexplode,
    posexplode_outer,
    size,
)

from centwise.functions.utc import utc_date
from centwise.functions.words import ascii_words, deleted_characters, document_words
from centwise.operators.ordering import add_row_numbers, get_top_n_rows

WordTokenizer = Callable[[str], Column]


def report_order() -> list[Column]:
    """Return the sort order for word count reports: most frequent first, then alphabetical."""
    return [desc("count"), asc("word")]


def explode_words(
    lines: DataFrame, *passthrough_cols: Column | str, rule: WordTokenizer = ascii_words
) -> DataFrame:
    """Tokenize ``value`` into one row per ``word`` occurrence, retaining ``passthrough_cols``."""
    return lines.select(*passthrough_cols, explode(rule("value")).alias("word"))


def explode_words_with_position(lines: DataFrame) -> DataFrame:
    """Return one row per word, with its ``line_no`` and 1-based ``position`` in that line."""
    indexed = lines.select(
        "line_no", posexplode(ascii_words("value")).alias("index", "word")
    )
    return indexed.selectExpr("line_no", "index + 1 AS position", "word")


def count_words(lines: DataFrame, rule: WordTokenizer = ascii_words) -> DataFrame:
    """Return each distinct ``word`` with its ``count``."""
    return explode_words(lines, rule=rule).groupBy("word").count()


def rank_words(counts: DataFrame) -> DataFrame:
    """Sort word counts into report order and add their ``position``."""
    return add_row_numbers(counts, report_order())


def top_words_by_day(lines: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent words for each UTC date of ``sent_at``."""
    dated_words = explode_words(
        lines.where("sent_at IS NOT NULL"), utc_date("sent_at").alias("sent_date")
    )
    top_words = get_top_n_rows(
        dated_words.groupBy("sent_date", "word").count(),
        report_order(),
        n,
        ["sent_date"],
    )
    return top_words.select("sent_date", "position", "word", "count")


def count_document_words(documents: DataFrame) -> DataFrame:
    """Return each word in the ``text`` column with its ``count`` and document frequency."""
    return _count_array_items(documents, document_words("text")).toDF(
        "word", "count", "n_documents"
    )


def count_deleted_characters(lines: DataFrame) -> DataFrame:
    """Return occurrence and line counts for each code point the ASCII tokenizer strips."""
    return _count_array_items(lines, deleted_characters("value")).selectExpr(
        "ascii(item) AS code_point", "n_occurrences", "n_rows AS n_lines"
    )


def _count_array_items(df: DataFrame, array_col: Column) -> DataFrame:
    """Count the occurrences of each array item and the rows that contain it.

    Each array is concatenated with its distinct items, so both counts come from one partial
    aggregate without shuffling (row, item) pairs.
    """
    concatenated = df.select(array_col.alias("items")).select(
        size("items").alias("n_items"),
        concat("items", array_distinct("items")).alias("both"),
    )
    # posexplode_outer stops Spark from evaluating the array a second time to check if it is empty.
    exploded = concatenated.select(
        "n_items", posexplode_outer("both").alias("index", "item")
    )
    is_occurrence = col("index") < col("n_items")
    return (
        exploded.where("item IS NOT NULL")
        .groupBy("item")
        .agg(
            count_if(is_occurrence).alias("n_occurrences"),
            count_if(~is_occurrence).alias("n_rows"),
        )
    )
