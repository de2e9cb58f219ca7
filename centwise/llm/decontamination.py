"""Detect test items in training documents using size-partitioned MinHash containment search.

An item is leaked if a document contains most of its shingles. Their Jaccard similarity decreases
as the document grows, so no single signature length suits all documents. Documents are partitioned
by size in powers of two, and each partition's upper bound determines its signature length
(Zhu et al., 2016). Signatures use one-permutation MinHash: the hash range is split into bins and
each bin keeps its minimum, so the cost is independent of the number of bins.

A document and an item form a candidate pair if enough of their bins match. Every candidate is
verified against the actual shingles, so there are no false positives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    lower,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from centwise.llm.batches import (
    to_list_array,
    batch_udf,
    to_numpy_views,
    list_lengths,
    prepare_workers,
)
from centwise.llm.tables import KEY, join_lookup, pack_rows, row_key
from centwise.llm.text import extract_words
from centwise.operators.skew import skew_aware_join
from centwise.sources.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ContaminationDetector:
    """Detect leaked test items. Words are runs of letters and digits, matched case-insensitively.

    A text shorter than one shingle is treated as a single shingle, so such an item only matches a
    document with exactly those words. Texts that are null or have no words never match. Texts are
    not truncated. Ids may be null or duplicated, and no leaks are found if either table is empty.

    Attributes:
        min_containment: minimum fraction of an item's distinct shingles a document must contain.
        miss_rate: acceptable false negative rate for a leak right at that threshold. The rate is
            much lower for higher containment and longer items.
    """

    shingle_words: int = 5
    min_containment: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not (
            0 < self.min_containment <= 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                f"a shingle needs a word, and shares lie between 0 and 1: {self}"
            )

    def find_leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``item_id`` and exact ``containment`` of each leak.

        Duplicate rows in either table are reported once.

        Args:
            items: test items, with ``item_id`` and ``text`` columns.
        """
        candidates, items_by_doc = self._questions(docs, items)
        candidate_docs = docs.select(row_key(), "text").join(candidates, KEY, "semi")
        candidate_docs = candidate_docs.dropDuplicates([KEY])
        containments = self._containments(_words(), col("asked.words")).alias(
            "containment"
        )
        verified = candidate_docs.join(items_by_doc, KEY).select(
            KEY, col("asked.id").alias("item_id"), containments
        )
        pairs = verified.select(KEY, inline(arrays_zip("item_id", "containment")))
        leaks = pairs.where(col("containment") >= self.min_containment)
        return leaks.select(col(KEY)["id"].alias("doc_id"), "item_id", "containment")

    def drop_leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the rows that contain no test item, preserving all columns.

        If the candidates are too large to broadcast, they share one shuffle with the other rows.
        """
        candidates, items_by_doc = self._questions(docs, items)
        rows = pack_rows(docs, row_key())
        candidate_docs = rows.join(candidates, KEY, "semi").join(items_by_doc, KEY)
        containments = self._containments(_words("row.text"), col("asked.words"))
        false_positives = candidate_docs.where(
            array_max(containments) < self.min_containment
        )
        return (
            rows.join(candidates, KEY, "anti")
            .select("row.*")
            .union(false_positives.select("row.*"))
        )

    def _questions(
        self, docs: DataFrame, items: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the candidate pairs and each candidate document's items to verify (``asked``)."""
        prepare_workers(docs.sparkSession)
        items = items.select(row_key("item_id").alias("item"), "text").dropDuplicates(
            ["item"]
        )
        items = materialize(
            items.withColumn("minima", self._item_minima()), "test-items"
        )
        items = items.withColumn("size", size("minima")).where("size > 0")
        candidates = materialize(self._candidates(docs, items), "leak-candidates")

        items_by_doc = join_lookup(
            candidates, items.select("item", _words().alias("words")), "item"
        )
        items_by_doc = items_by_doc.groupBy(KEY).agg(
            collect_list(struct("item.id", "words")).alias("asked")
        )
        return candidates, items_by_doc

    def _candidates(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        (min_item_size,) = items.agg(coalesce(F.min("size"), lit(1))).first()
        extra_bits, match_prob = self._tuned(min_item_size)
        signatures = docs.select(
            row_key(), self._signature(extra_bits).alias("signature")
        )
        min_hash = explode("signature.minima").alias("hash")
        doc_hashes = signatures.select(KEY, "signature.size_bits", min_hash)
        matches = join_lookup(doc_hashes, self._index(items, match_prob), "hash").where(
            (col("bin_bits") <= greatest(col("size_bits") + extra_bits, lit(0)))
            & (col("least_shared") <= F.pow(2, "size_bits"))
        )
        match_counts = matches.groupBy(KEY, "item", "least_votes").count()
        return match_counts.where("count >= least_votes").select(KEY, "item")

    def _tuned(self, min_item_size: int) -> tuple[int, float]:
        """Return log2 of the bins per shingle at a partition's bound, and the match probability.

        A shared shingle produces a bin match if it has the smallest hash in its bin, which happens
        with probability at least 1 / (1 + mean number of other shingles in the bin). This bound is
        returned. It must be high enough for at least one shared shingle to match in the shortest
        item, which has ``min_item_size`` shingles.
        """
        max_miss_prob = self.miss_rate ** (
            1 / max(1, math.floor(self.min_containment * min_item_size))
        )
        max_bin_load = max_miss_prob / (1 - max_miss_prob)
        extra_bits = math.ceil(-math.log2(max_bin_load * self.min_containment))
        return extra_bits, 1 / (1 + 0.5**extra_bits / self.min_containment)

    def _index(self, items: DataFrame, match_prob: float) -> DataFrame:
        """Index each item's hashes with the minimum match count for a leak (Hoeffding's bound).

        Where that threshold allows, the hashes shared by the most items are pruned and the
        threshold is lowered accordingly. This keeps a common phrase from joining every document
        that contains it to every item that contains it.
        """
        min_shared = floor(self.min_containment * col("size"))
        min_matches = floor(
            match_prob * min_shared - sqrt(-math.log(self.miss_rate) / 2 * min_shared)
        )
        entries = items.select(
            "item",
            min_shared.alias("least_shared"),
            greatest(min_matches, lit(1)).alias("votes"),
            inline("minima"),
        )
        entries = skew_aware_join(entries, entries.groupBy("hash").count(), ["hash"])
        item_window = Window.partitionBy("item")
        frequency_rank = row_number().over(item_window.orderBy(desc("count"), "hash"))
        flagged = entries.withColumn(
            "spared", (col("count") > 1) & (frequency_rank < col("votes"))
        )
        flagged = flagged.withColumn(
            "least_votes", col("votes") - count_if("spared").over(item_window)
        )
        return flagged.where("NOT spared").drop("count", "votes", "spared")

    def _signature(self, extra_bits: int) -> Column:
        """Return a document's size partition (``size_bits``) and the minima of its non-empty bins."""

        def compute_signatures(word_hashes: pa.Array) -> pa.Array:
            size_bits, minima = [], []
            for doc_word_hashes in to_numpy_views(word_hashes):
                hashes, bin_bits = _ordered_shingles(
                    doc_word_hashes, self.shingle_words
                )
                size_bits.append(max(len(hashes) - 1, 0).bit_length())
                minima.append(hashes[bin_bits <= max(size_bits[-1] + extra_bits, 0)])
            fields = [
                pa.array(size_bits, pa.int32()),
                pa.array(minima, pa.list_(pa.int64())),
            ]
            return pa.StructArray.from_arrays(fields, ["size_bits", "minima"])

        # Mark as nondeterministic so Spark does not rerun the UDF for the join's inferred null check.
        signature_udf = batch_udf(
            compute_signatures, "size_bits int, minima array<bigint>"
        ).asNondeterministic()
        return signature_udf(_word_hashes())

    def _item_minima(self) -> Column:
        """Return one item signature for all partitions, since bins nest (see _ordered_shingles)."""

        def compute_minima(word_hashes: pa.Array) -> pa.Array:
            item_shingles = [
                _ordered_shingles(item, self.shingle_words)
                for item in to_numpy_views(word_hashes)
            ]
            fields = [np.concatenate(field) for field in zip(*item_shingles)]
            entries = pa.StructArray.from_arrays(fields, ["hash", "bin_bits"])
            return to_list_array(entries, [len(hashes) for hashes, _ in item_shingles])

        return batch_udf(compute_minima, "array<struct<hash: bigint, bin_bits: int>>")(
            _word_hashes()
        )

    def _containments(self, document_words: Column, item_words: Column) -> Column:
        """Return the fraction of each item's distinct shingles found verbatim in the document."""

        def iter_shingles(words: Sequence[str]) -> zip:
            return zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )

        def compute_containments(
            documents: pa.Array, items_by_doc: pa.Array
        ) -> pa.Array:
            containments = []
            for document, items in zip(documents, items_by_doc):
                item_shingles = [set(iter_shingles(words)) for words in items.as_py()]
                doc_shingles = iter_shingles(
                    document.values.to_numpy(zero_copy_only=False)
                )
                matched = set().union(*item_shingles).intersection(doc_shingles)
                containments += [
                    len(shingles & matched) / len(shingles)
                    for shingles in item_shingles
                ]
            return to_list_array(np.array(containments), list_lengths(items_by_doc))

        return batch_udf(compute_containments, "array<double>")(
            document_words, item_words
        )


def _words(text_col: str = "text") -> Column:
    return extract_words(lower(text_col), _WORD_PATTERN)


def _word_hashes() -> Column:
    return transform(_words(), lambda word: xxhash64(word))


def _ordered_shingles(
    word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct shingle hashes and the smallest ``bin_bits`` making each a bin minimum.

    A hash's bin is given by its leading ``bin_bits`` bits. It becomes the bin's minimum once that
    prefix distinguishes it from the next smaller hash, and remains the minimum in all finer bins.
    """
    word_hashes, width = word_hashes.view(np.uint64), min(width, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for start in range(1, width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[start : start + len(hashes)]
    hashes = np.sort(hashes)
    bin_bits = np.zeros(len(hashes), np.int32)
    bin_bits[1:] = 65 - np.frexp(hashes[1:] ^ hashes[:-1])[1]
    is_first_occurrence = bin_bits <= 64
    return hashes[is_first_occurrence].view(np.int64), bin_bits[is_first_occurrence]
