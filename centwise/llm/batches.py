"""Utilities for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from centwise.workers import ship_library

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers, and set the Arrow batch size to ``BATCH_BYTES`` if unset.

    A worker needs about 20x the size of a text batch in memory. Batch size does not affect results.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. Idle workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batch_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that releases unused worker memory after each batch."""

    @wraps(func)
    def wrapper(*columns: pa.Array) -> pa.Array:
        result = func(*columns)
        release_memory()
        return result

    return arrow_udf(wrapper, return_type)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``min_bytes``; only the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= min_bytes:
            combined, buffer = pa.concat_batches(buffer), []
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_single_row_batch(arrays: Mapping[str, pa.Array | np.ndarray]) -> pa.RecordBatch:
    """Pack arrays of arbitrary lengths into a single row of list columns for Arrow serialization."""
    return pa.record_batch(
        {name: to_list_array(array, [len(array)]) for name, array in arrays.items()}
    )


def to_numpy_views(lists: pa.ListArray) -> list[np.ndarray]:
    """Return a NumPy view of each numeric list."""
    return np.split(lists.flatten().to_numpy(), np.cumsum(list_lengths(lists)))[:-1]


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace; return the dictionary-encoded words and the word count per text."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    counts = np.diff(
        lengths_to_offsets(is_word)[lengths_to_offsets(list_lengths(token_lists))]
    )
    return tokens.filter(is_word).dictionary_encode(), counts


class WordEncoder:
    """Encodes texts word by word, encoding each distinct word only once.

    An LRU cache of up to ``capacity`` words persists across batches, so it adapts as the language
    or source changes within a corpus.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 1_000_000
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, words: pa.DictionaryArray, counts: np.ndarray) -> pa.ListArray:
        """Return each text's token IDs, given the flattened ``words`` and per-text word ``counts``."""
        distinct_words = words.dictionary.cast(pa.string())
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids = pa.concat_arrays([self._ids, self._encode(new_words)]).take(cache_indices)
        self._words = pa.concat_arrays(
            [distinct_words, self._words.filter(batch_indices < 0)]
        )[: self._capacity]
        self._ids = pa.concat_arrays([ids, self._ids.filter(batch_indices < 0)])[
            : self._capacity
        ]
        ids_per_word = ids.take(words.indices)
        release_memory()
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(lengths_to_offsets(counts)), ids_per_word.values
        )
