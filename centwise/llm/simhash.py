"""Near-duplicate document detection using SimHash fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnull,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from centwise.llm.batches import batch_udf, list_lengths, prepare_workers
from centwise.llm.components import find_component_roots
from centwise.llm.gray_index import find_near_duplicate_edges
from centwise.llm.tables import KEY, pack_rows, row_key
from centwise.llm.text import lower_ascii, shifted_slices, extract_words
from centwise.operators.skew import skew_aware_join
from centwise.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's key and ``fingerprint``, the bits set in over half of its shingle hashes.

    Shingles are word n-grams, ASCII lower-cased, joined by a space and hashed by XXH64 with
    seed 42; duplicates are counted. A text with too few words forms a single shingle. A text that
    is null or has no words gets fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    prepare_workers(docs.sparkSession)

    def hash_shingle(shingle: Column) -> Column:
        return xxhash64(
            concat_ws(" ", *[shingle[str(i)] for i in range(shingle_words)])
        )

    tokenized = docs.select(
        row_key(), extract_words(lower_ascii("text")).alias("words")
    )
    n_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    shingles = F.slice(
        arrays_zip(*shifted_slices(col("words"), shingle_words)), 1, n_shingles
    )
    fingerprint = batch_udf(_majority_bits, "bigint")(transform(shingles, hash_shingle))
    return tokenized.select(KEY, fingerprint.alias("fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Documents are linked if the Hamming distance of their fingerprints is at most ``max_distance``.
    The search is exact. ``component_id`` is the smallest id in the connected component.

    Null and empty texts share fingerprint zero and are linked like any other. Duplicate rows are
    preserved. Null ids are included, but ``component_id`` is null only if every id in the component
    is null. Empty input returns an empty result.
    """
    members, groups = _build_duplicate_groups(docs, shingle_words, max_distance)
    return skew_aware_join(members, groups, ["root"], "left").select(
        col(KEY)["id"].alias("doc_id"),
        "fingerprint",
        coalesce("first", KEY)["id"].alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each group of :func:`near_duplicate_groups` to one row with the smallest id.

    Only the keys of duplicate rows are joined to the documents, which avoids shuffling the corpus
    as long as those keys fit the session's broadcast threshold.
    """
    members, groups = _build_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = (
        skew_aware_join(members, groups, ["root"]).groupBy(KEY, "first").count()
    )
    flagged = key_counts.select(
        KEY, "count", (col(KEY) == col("first")).alias("is_first")
    )
    duplicates = materialize(
        flagged.where("count > 1 OR NOT is_first").drop("count"), "surplus"
    )
    keyed_docs = pack_rows(
        docs, row_key().cast(duplicates.schema[KEY].dataType).alias(KEY)
    )
    deduplicated = skew_aware_join(keyed_docs, duplicates, [KEY], "anti")
    if not (tied_keys := duplicates.where("is_first")).isEmpty():
        tied_docs = skew_aware_join(
            keyed_docs, materialize(tied_keys, "repeated"), [KEY], "semi"
        )
        deduplicated = deduplicated.unionByName(tied_docs.dropDuplicates([KEY]))
    return deduplicated.select("row.*")


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return all members and the group representatives, omitting the many singleton groups."""
    members = materialize(
        _assign_components(docs, shingle_words, max_distance), "members"
    )
    return members, materialize(
        _select_representatives(members).where("component_size > 1"), "groups"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and the ``root`` fingerprint of its component."""
    if max_distance < 0:
        raise ValueError(f"the distance cannot be negative, unlike {max_distance}")
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    roots = find_component_roots(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    members = skew_aware_join(fingerprints, roots, ["fingerprint"], "left")
    return members.withColumn("root", coalesce("root", "fingerprint"))


def _select_representatives(members: DataFrame) -> DataFrame:
    nulls_last = struct(isnull(col(KEY)["id"]), col(KEY))
    return members.groupBy("root").agg(
        F.min(nulls_last)[KEY].alias("first"), count("*").alias("component_size")
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Compute the bitwise majority of each text's hashes from histograms of their byte values."""
    lengths = list_lengths(hashes)
    hash_bytes = hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    bin_offsets = np.repeat(256 * np.arange(len(lengths)), lengths)
    result = np.empty((len(lengths), 8), np.uint8)
    for byte_index in range(8):
        counts = np.bincount(
            bin_offsets + hash_bytes[:, byte_index], minlength=256 * len(lengths)
        )
        is_set = 2 * (counts.reshape(-1, 256) @ _BITS_OF_BYTE) > lengths[:, None]
        result[:, byte_index] = np.packbits(is_set, bitorder="little")
    return pa.array(result.view(np.int64).ravel())
