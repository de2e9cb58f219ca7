"""Byte-level BPE tokenizer that uses a ranks file and produces the same token IDs as ``tiktoken``.

Texts are pre-tokenized into words, and merges are applied to all distinct words in a batch at once
(see :mod:`~centwise.llm.merge_replay`). A word's token IDs depend only on the word itself, so each
executor tokenizes its own partitions without a shuffle.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from centwise.llm.batches import (
    WordEncoder,
    to_list_array,
    batch_udf,
    list_lengths,
    prepare_workers,
)
from centwise.llm.merge_replay import MergeTable, replay_merges
from centwise.llm.splitting import RegexSplitter

# The published pre-tokenization regex for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Column functions that encode and decode using a vocabulary that is broadcast once.

    They operate per row, so duplicate rows, empty tables and extra columns need no special handling.

    Args:
        ranks: each token's rank, which is also its ID. All 256 single bytes must be tokens.
        pattern: the pre-tokenization regex, without capturing groups. Matches are encoded separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode text to token IDs without truncation; null or empty text yields an empty array."""
        vocabulary = self._vocabulary

        def encode_batch(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts)

        # Mark nondeterministic so Spark does not rerun the UDF for every expression that uses the IDs.
        return batch_udf(encode_batch, "array<int>").asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes; return null if the array is null or any ID is null or unknown."""
        vocabulary = self._vocabulary

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return batch_udf(decode_batch, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's token ``ids`` and the bytes ``decoded`` from them.

        This uses one Python worker per task, versus two for :meth:`encode` plus :meth:`decode`.
        """
        vocabulary = self._vocabulary

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            fields = [ids, vocabulary.value.decode(ids)]
            return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        round_trip_udf = batch_udf(round_trip_batch, "ids array<int>, decoded binary")
        return round_trip_udf.asNondeterministic()(text)


class Vocabulary:
    """Encodes and decodes individual Arrow batches for :class:`ByteBpe`."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self._merges = MergeTable(ranks)
        self._split = RegexSplitter(pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to a list of token IDs."""
        index_by_word = defaultdict(count().__next__)
        indices, counts = array("i"), []
        for words in self._split(texts):
            indices.extend(map(index_by_word.__getitem__, words))
            counts.append(len(words))
        distinct_words = pa.array(list(index_by_word), pa.string())
        all_words = pa.DictionaryArray.from_arrays(np.asarray(indices), distinct_words)
        return self._word_encoder(all_words, np.array(counts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        ids = id_lists.flatten()
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        token_lists = to_list_array(
            self._tokens.take(pc.if_else(is_in_range, ids, None)),
            list_lengths(id_lists),
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)

    @cached_property
    def _word_encoder(self) -> WordEncoder:
        return WordEncoder(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. An in-vocabulary word maps to one token, even if no merges produce it."""
        words = words.cast(pa.binary())
        token_ids = pc.index_in(words, self._tokens)
        merged_ids = replay_merges(
            pc.if_else(token_ids.is_valid(), b"", words).to_pylist(), self._merges
        )
        return pc.if_else(
            token_ids.is_valid(),
            to_list_array(token_ids, np.ones(len(words), int)),
            merged_ids,
        )
