"""Word count over a directory of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centwise.functions.words import ascii_words
from centwise.operators.word_counts import WordTokenizer, count_words, rank_words
from centwise.sources import storage
from centwise.sources.parquet_files import write_parquet


def count_text_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tokenizer: WordTokenizer = ascii_words,
) -> DataFrame:
    """Write the count and rank of each word in the UTF-8 files under ``input_dir``, in rank order."""
    storage.require_paths_absent(spark, output_dir)
    lines = spark.read.text(input_dir, recursiveFileLookup=True)
    return write_parquet(rank_words(count_words(lines, tokenizer)), output_dir)
