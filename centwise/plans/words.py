"""Batch word count queries over the stored lines and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centwise.functions.words import unicode_words
from centwise.jobs.word_count import count_text_files
from centwise.operators import word_counts
from centwise.sources.catalog import load_text_table
from centwise.sources.scratch import create_scratch_folder


def word_count_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored lines to text files and return ranked word counts for those files."""
    folder = create_scratch_folder(spark, "word-count")
    load_text_table(spark, data_dir, "text_lines").select("value").write.text(
        f"{folder}/archive"
    )
    return count_text_files(spark, f"{folder}/archive", f"{folder}/counts")


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total count and document frequency of each word."""
    return word_counts.count_document_words(
        load_text_table(spark, data_dir, "documents")
    )


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the stored lines using Unicode-aware tokenization."""
    return word_counts.count_words(
        load_text_table(spark, data_dir, "text_lines"), unicode_words
    )


def top_words_per_day(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent words per ``sent_at`` date."""
    return word_counts.top_words_by_day(
        load_text_table(spark, data_dir, "text_lines"), n
    )


def word_cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each character that ASCII tokenization strips from the lines."""
    return word_counts.count_deleted_characters(
        load_text_table(spark, data_dir, "text_lines")
    )
