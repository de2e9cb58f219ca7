"""Sharded file storage for a tokenized corpus, with random access to tokens.

A folder holds shards and a Parquet table ``manifest`` that lists them in order. A shard is an
uncompressed Arrow IPC file with one row: the document ids, their end offsets, and
the levels of :mod:`~centwise.llm.addressable_codes`. It can be memory-mapped and read in place.

Each task attempt writes unique file names, and the manifest is written last. Readers therefore
never see a partial corpus or the shards of a failed attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright, xxhash64

from centwise import jvm
from centwise.errors import TableNotReadyError
from centwise.llm import addressable_codes
from centwise.llm.addressable_codes import Level
from centwise.llm.batches import (
    to_list_array,
    to_single_row_batch,
    list_lengths,
    coalesce_batches,
    prepare_workers,
)
from centwise.operators.ordering import add_row_numbers, range_partition_and_sort
from centwise.operators.skew import skew_aware_join, get_shuffle_partitions
from centwise.sources import storage
from centwise.sources.scratch import materialize

Tokenize = Callable[[pa.Array], pa.ListArray]

MANIFEST = "manifest"
SHARD_TEXT_BYTES = 8_000_000

_SHARD_FIELDS = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
# Positions are matched to shards by an equi-join on buckets of 2**_STRETCH_BITS tokens.
_STRETCH_BITS = 22


class TokenShard:
    """Shard reader for Spark tasks and training programs. Local files are memory-mapped.

    Attributes:
        doc_ids: the ids of the shard's documents.
        ends: each document's exclusive end offset within the shard, in tokens.
    """

    def __init__(self, uri: str):
        file_system, path = _file_system(uri)
        with file_system.open_input_file(path) as source:
            row = pa.ipc.open_file(source).get_batch(0)
        self.doc_ids = row["doc_ids"].values
        self.ends = row["ends"].values.to_numpy()
        self._levels = [
            Level(
                width,
                *(
                    row[f"{name}_{index}"].values.to_numpy()
                    for name in Level._fields[1:]
                ),
            )
            for index, width in enumerate(row["widths"].values.to_pylist())
        ]

    def __len__(self) -> int:
        return int(self.ends[-1])

    def tokens_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the token ids at the given offsets from the start of the shard."""
        offsets = np.asarray(offsets, np.int64)
        if len(offsets) and not 0 <= offsets.min() <= offsets.max() < len(self):
            raise IndexError(f"the shard has {len(self)} tokens")
        return addressable_codes.read(self._levels, offsets).astype(np.int32)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenize: Tokenize,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize documents, write them to a new folder in ``doc_id`` order, and return the manifest.

    Each row is a document terminated by ``end_id``, so a null or empty text has only that token.
    Null ids sort first, ties are broken by a hash of the text, and duplicate rows are preserved.
    Empty input produces an empty manifest. Documents are never truncated or split across shards.

    Args:
        folder: on storage that Arrow can reach from the executors: a shared mount, HDFS, S3 or GCS.
        tokenize: a callable that maps a batch of texts to lists of token ids, such as a
            :class:`~centwise.llm.tokenizer.TextTokenizer`.
        shard_text_bytes: approximate bytes of input text per shard.
    """
    spark = docs.sparkSession
    storage.require_paths_absent(spark, folder)
    prepare_workers(spark)
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    # Sort before tokenizing, since range partitioning makes an extra pass to sample its input.
    ordered = range_partition_and_sort(texts, ["doc_id", xxhash64("text")])
    uri = _resolve_uri(spark, folder)
    tokenize_bc = spark.sparkContext.broadcast(_PicklableFunction(tokenize))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shards(
            coalesce_batches(batches, shard_text_bytes), uri, tokenize_bc, end_id
        )

    written = ordered.mapInArrow(
        write_partition, f"{_SHARD_FIELDS}, task bigint, batch bigint"
    )
    shards = materialize(written, "shards")
    totals = add_row_numbers(shards, ["task", "batch"], running={"end": "n_tokens"})
    start = (col("end") - col("n_tokens")).alias("start")
    manifest = totals.select("file", "n_documents", "n_tokens", "n_bytes", start).hint(
        "rebalance"
    )
    manifest.write.options(**storage.SUCCESS_FILE_OPTIONS).parquet(
        f"{folder}/{MANIFEST}"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's ``file``, sizes and ``start`` token offset in the corpus."""
    if not storage.exists(spark, f"{folder}/{MANIFEST}/{storage.SUCCESS_FILE}"):
        raise TableNotReadyError(f"{folder} holds no finished token files")
    return spark.read.schema(f"{_SHARD_FIELDS}, start bigint").parquet(
        f"{folder}/{MANIFEST}"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus and token ``ids``."""
    prepare_workers(spark)
    shards = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark), "file"
    )
    read_partition = partial(_read_documents, uri=_resolve_uri(spark, folder))
    return shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids array<int>"
    )


def look_up_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Look up the ``token`` at each corpus ``position``, dropping null and out-of-range ones."""
    spark = positions.sparkSession
    position = col("position")
    start = col("start")
    last = start + col("n_tokens") - 1
    buckets = sequence(
        shiftright(start, _STRETCH_BITS), shiftright(last, _STRETCH_BITS)
    )
    shards = read_manifest(spark, folder).withColumn("stretch", explode(buckets))
    requested = positions.select(position.cast("bigint"))
    requested = requested.withColumn("stretch", shiftright(position, _STRETCH_BITS))
    matched = skew_aware_join(requested, shards, ["stretch"]).where(
        position.between(start, last)
    )
    ordered = range_partition_and_sort(
        matched.select(position, "file", start), [position]
    )
    read_partition = partial(_read_positions, uri=_resolve_uri(spark, folder))
    return ordered.mapInArrow(read_partition, "position bigint, token int")


class _PicklableFunction:
    """Unpickles as the wrapped function, so lambdas and local functions can be broadcast."""

    def __init__(self, function: Tokenize):
        self._function = function

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._function),)


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, tokenize_bc: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _file_system(uri)
    file_system.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    for index, batch in enumerate(batches):
        ids = tokenize_bc.value(batch["text"])
        lengths = list_lengths(ids)
        tokens = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
        row = _serialize_shard(
            batch["doc_id"], np.cumsum(lengths + 1), addressable_codes.encode(tokens)
        )
        name = storage.unique_name(f"shard-{partition_id:05d}-{index:05d}") + ".arrow"
        with file_system.open_output_stream(f"{folder}/{name}") as sink:
            with pa.ipc.new_file(sink, row.schema) as writer:
                writer.write_batch(row)
            sizes = {
                "n_documents": len(batch),
                "n_tokens": len(tokens),
                "n_bytes": sink.tell(),
            }
        yield pa.RecordBatch.from_pylist(
            [{"file": name, **sizes, "task": partition_id, "batch": index}]
        )


def _serialize_shard(
    doc_ids: pa.Array, ends: np.ndarray, levels: list[Level]
) -> pa.RecordBatch:
    arrays = {
        "doc_ids": doc_ids,
        "ends": ends,
        "widths": [level.width for level in levels],
    }
    for index, level in enumerate(levels):
        arrays |= {
            f"{name}_{index}": getattr(level, name) for name in Level._fields[1:]
        }
    return to_single_row_batch(arrays)


def _read_documents(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
        shard = TokenShard(f"{uri}/{manifest_entry['file']}")
        # Decode in small chunks to keep the intermediate arrays in the CPU cache.
        bounds = [*range(0, len(shard), 2**15), len(shard)]
        tokens = np.concatenate(
            [shard.tokens_at(np.arange(*span)) for span in zip(bounds, bounds[1:])]
        )
        lengths = np.diff(shard.ends, prepend=0)
        starts = manifest_entry["start"] + shard.ends - lengths
        ids = to_list_array(tokens, lengths)
        yield pa.record_batch({"doc_id": shard.doc_ids, "start": starts, "ids": ids})


def _read_positions(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    current_file = shard = None
    for batch in batches:
        positions = batch["position"].to_numpy()
        starts = batch["start"].to_numpy()
        boundaries = np.flatnonzero(np.diff(starts, prepend=-1))
        for first_row, shard_positions in zip(
            boundaries, np.split(positions, boundaries[1:])
        ):
            if (file := batch["file"][first_row].as_py()) != current_file:
                current_file = file
                shard = TokenShard(f"{uri}/{file}")
            tokens = shard.tokens_at(shard_positions - starts[first_row])
            yield pa.record_batch({"position": shard_positions, "token": tokens})


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI, so executors resolve the same location as the driver."""
    file_system, hadoop_path = jvm.resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return (
        fs.LocalFileSystem(use_mmap=True)
        if file_system.type_name == "local"
        else file_system
    ), path
