"""Count how often each document's n-grams occur in the training text of the whole corpus.

One row per token would be many times larger than the text, and frequent n-grams would cause skew.
Instead, documents are packed into size-bounded blocks, and n-grams into arrays of 64-bit hashes:

1. Each block pre-aggregates its n-gram counts and sends each to the bucket that owns its hash.
2. Each bucket sums the counts and returns the totals to every block, in request order.
3. Each block is cogrouped with its responses, which align with its sorted n-grams.

A block sends each n-gram once, regardless of frequency. Nothing is pruned or broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from centwise.llm.batches import (
    to_list_array,
    to_single_row_batch,
    list_lengths,
    coalesce_batches,
    lengths_to_offsets,
    prepare_workers,
    split_words,
)
from centwise.llm.tables import PARTITION_SHIFT
from centwise.operators.skew import get_shuffle_partitions
from centwise.sources.scratch import materialize

BLOCK_BYTES = 8_000_000
TOKENS_PER_BUCKET = 1_500_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Words never contain spaces, so they cannot be confused with the document start and end markers.
_START = xxh64_intdigest(b"<text start>")
_END = xxh64_intdigest(b"<text end>")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PRIME_STRIDE = 7919


class TokenBlock:
    """Documents as one flat token sequence: each one's ASCII-lowercased words and an end marker.

    Attributes:
        doc_ids, training: each document's id and whether it is in the training set.
        lengths, starts: each document's token count and start offset.
        is_training: per-token mask of whether the token's document is in the training set.
    """

    def __init__(self, stored: pa.Buffer):
        row = pa.ipc.open_stream(stored).read_next_batch()
        self.doc_ids, *arrays = (column.values for column in row.columns)
        self.training, self.lengths, self._vocabulary, byte_planes = map(
            np.asarray, arrays
        )
        self._word_numbers = byte_planes.reshape(4, -1).T.copy().view(np.int32).ravel()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.is_training = np.repeat(self.training, self.lengths)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        lagged = np.roll(values, 1)
        lagged[self.starts] = fill_value
        return lagged

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if n == 1:
            distinct, inverse = _unique_with_inverse(self._vocabulary)
            return distinct, inverse[self._word_numbers]
        hashes = self._vocabulary[self._word_numbers]
        for _ in range(n - 1):
            hashes = self.previous(hashes, _START)
            hashes ^= hashes >> 32
            hashes *= _HASH_MULTIPLIER
            hashes += self._vocabulary[self._word_numbers]
        return _unique_with_inverse(hashes)


# Maps a block and the training counts of its distinct n-grams (one array per n) to result rows.
BlockFunction = Callable[[TokenBlock, list[np.ndarray]], pa.Table]


class NgramCounts:
    """The documents of a corpus with the training counts of all their n-grams up to ``order``.

    Attributes:
        n_documents, n_tokens, n_distinct_tokens: totals for the training set.
    """

    def __init__(self, docs: DataFrame, is_training: Column, order: int):
        spark = docs.sparkSession
        prepare_workers(spark)
        self.order = order
        self._tasks = get_shuffle_partitions(spark)
        training = coalesce(is_training, lit(False)).alias("training")
        texts = docs.select(col("doc_id").cast("bigint"), "text", training)
        schema = "stored binary, size bigint, documents bigint, tokens bigint"
        blocks = texts.mapInArrow(
            partial(_pack_token_blocks, block_bytes=BLOCK_BYTES), schema
        )
        blocks = materialize(
            blocks.withColumn("block", monotonically_increasing_id()), "blocks"
        )
        sums = [zeroifnull(F.sum(name)) for name in ("size", "documents", "tokens")]
        total_tokens, self.n_documents, self.n_tokens = blocks.agg(*sums).first()

        self._blocks = blocks.select("block", "stored")
        self._buckets = self._tasks * (
            1 + total_tokens // (TOKENS_PER_BUCKET * self._tasks)
        )
        responses = [self._count(n) for n in range(1, order + 1)]
        (self.n_distinct_tokens,) = (
            responses[0].agg(zeroifnull(F.sum("n_distinct"))).first()
        )
        self._answers = reduce(DataFrame.unionByName, responses).drop("n_distinct")

    def map_blocks(self, func: BlockFunction, schema: str) -> DataFrame:
        """Apply ``func`` to every block and its counts."""
        order = self.order

        def process_block(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            by_order = (
                responses.filter(pc.field("n") == n) for n in range(1, order + 1)
            )
            counts = [
                _flatten_to_numpy(table.sort_by("bucket")["counts"])
                for table in by_order
            ]
            block = TokenBlock(blocks["stored"][0].as_buffer())
            pa.default_memory_pool().release_unused()
            return func(block, counts)

        cogrouped = self._by_block(self._blocks).cogroup(self._by_block(self._answers))
        return cogrouped.applyInArrow(process_block, schema)

    def _by_block(self, df: DataFrame) -> GroupedData:
        """Group by block, partitioning round-robin since hashing a few large blocks causes skew."""
        partition = shiftright("block", PARTITION_SHIFT)
        slot = partition + col("block") % 2**PARTITION_SHIFT * _PRIME_STRIDE
        assigned = df.withColumn("task", (slot % self._tasks).cast("int"))
        return assigned.repartitionById(self._tasks, "task").groupBy("task", "block")

    def _count(self, n: int) -> DataFrame:
        emit = partial(_emit_count_requests, n=n, n_buckets=self._buckets)
        schema = "block bigint, bucket int, ngrams array<bigint>, counts array<int>"
        requests = self._blocks.mapInArrow(emit, schema).repartitionById(
            self._tasks, "bucket"
        )
        responses = requests.groupBy("bucket").applyInArrow(
            _resolve_count_requests,
            "block bigint, bucket int, counts array<bigint>, n_distinct bigint",
        )
        return materialize_and_clean(responses, "ngram-counts").withColumn("n", lit(n))


def materialize_and_clean(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, purpose)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def _pack_token_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, block_bytes):
        words, counts = split_words(pc.ascii_lower(batch["text"]))
        vocabulary = words.dictionary.cast(pa.binary()).to_pylist()
        hashes = np.array([*map(xxh64_intdigest, vocabulary), _END], np.uint64)
        ids = np.insert(words.indices.to_numpy(), np.cumsum(counts), len(vocabulary))
        arrays = {
            "doc_ids": batch["doc_id"],
            "training": batch["training"],
            "lengths": counts + 1,
            "vocabulary": hashes,
            # Split into byte planes (all first bytes, then all second, etc.) to compress better.
            "word_numbers": ids.view(np.uint8).reshape(-1, 4).T.ravel(),
        }
        block = to_single_row_batch(arrays)
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        train_lens = (counts + 1)[batch["training"].to_numpy(zero_copy_only=False)]
        stats = {
            "size": len(ids),
            "documents": len(train_lens),
            "tokens": int(train_lens.sum()),
        }
        yield pa.RecordBatch.from_pylist(
            [{"stored": sink.getvalue().to_pybytes(), **stats}]
        )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], n: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, serialized in zip(batch["block"], batch["stored"]):
            block = TokenBlock(serialized.as_buffer())
            distinct, inverse = block.ngrams(n)
            counts = np.bincount(inverse[block.is_training], minlength=len(distinct))
            # Buckets are hash ranges, so each bucket's n-grams are contiguous in sorted order.
            buckets, lengths = np.unique(
                (distinct >> 32) * n_buckets >> 32, return_counts=True
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(buckets)),
                    "bucket": buckets.astype(np.int32),
                    "ngrams": to_list_array(distinct.view(np.int64), lengths),
                    "counts": to_list_array(counts.astype(np.int32), lengths),
                }
            )


def _resolve_count_requests(asked: pa.Table) -> pa.Table:
    _, inverse = np.unique(_flatten_to_numpy(asked["ngrams"]), return_inverse=True)
    totals = np.bincount(inverse, weights=_flatten_to_numpy(asked["counts"])).astype(
        np.int64
    )
    n_distinct = np.zeros(len(asked), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    counts = to_list_array(totals[inverse], list_lengths(asked["ngrams"]))
    responses = asked.select(["block", "bucket"]).append_column("counts", counts)
    return responses.append_column("n_distinct", pa.array(n_distinct))


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(hashes, return_inverse=True)`` using half the memory."""
    order = hashes.argsort().astype(np.int32)
    sorted_hashes = hashes[order]
    is_first = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    inverse = np.empty_like(order)
    inverse[order] = is_first.cumsum(dtype=np.int32) - 1
    return sorted_hashes[is_first], inverse
