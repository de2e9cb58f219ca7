"""Load the input tables and vocabularies for the queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from centwise.errors import StorageError
from centwise.llm.byte_bpe import ByteBpe, read_ranks
from centwise.llm.tokenizer import TextTokenizer
from centwise.operators.skew import spread_over_cores
from centwise.sources.catalog import load_table

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def load_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Load a text table, repartitioning it if needed for expensive per-row processing."""
    return repartition_for_parallelism(load_table(spark, data_dir, name))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a medium-sized table across all cores if it has under one file per two cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return spread_over_cores(df) if len(df.inputFiles()) < n_cores / 2 else df


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise StorageError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)


def load_word_tokenizer(tokenizer_dir: str | None = None) -> TextTokenizer:
    """Load the word-level BPE tokenizer (49,408 token ids), which discards whitespace."""
    return TextTokenizer(vocabulary_path(WORD_VOCABULARY, tokenizer_dir), by_word=True)


def load_byte_bpe(spark: SparkSession, tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the byte-level BPE vocabulary (50,256 token ids)."""
    return ByteBpe(spark, read_ranks(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)))
