"""Hamming-distance self-join using a hierarchical index of 64-bit fingerprints in Gray order.

Adjacent fingerprints in Gray order share their leading bits. Each index node covers a contiguous
range and stores its common bits as two masks: ``ones`` for bits set in every fingerprint and
``zeros`` for bits clear in every fingerprint. A child's masks include its parent's, so the
distance between two nodes never decreases with depth. Once it exceeds the threshold, all
descendant pairs are pruned (Tang et al., 2015).

Two fingerprints within Hamming distance ``d`` differ by at most ``d // 2`` bits in one of their
halves. The index is therefore built twice, once with each half leading, and also prunes on that
tighter bound.

The upper levels are DataFrames traversed with joins. The lower levels are held in pages, which are
ranges of bounded size, and are traversed inside tasks for the remaining candidate page pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from centwise.llm.batches import to_numpy_views
from centwise.llm.tables import PARTITION_SHIFT
from centwise.operators.skew import get_shuffle_partitions
from centwise.sources.scratch import materialize

PAGE_BITS = 15

_HIGH_HALF, _LOW_HALF = -(2**32), 2**32 - 1
_FAN_OUT_BITS = 8
_PAIRS_PER_BATCH = 2**14


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, page_bits: int = PAGE_BITS
) -> DataFrame:
    """Return (``node``, ``lower``) edges connecting all fingerprints within ``max_distance`` bits.

    Each page pair emits a spanning forest of its matches, so a dense cluster yields roughly one
    edge per member, with the same connected components as the full set of matching pairs.

    Args:
        fingerprints: DataFrame with a bigint ``fingerprint`` column; duplicates are indexed once.
        page_bits: log2 of the maximum number of fingerprints per page.
    """
    pages = materialize(_build_pages(fingerprints, page_bits), "index-pages")
    pairs = _find_candidate_page_pairs(pages, max_distance, page_bits)
    for side in ("left", "right"):
        page_id = shiftright("place", page_bits).alias(side)
        page_members = pages.select(
            "lead", page_id, col("members").alias(f"{side}_members")
        )
        pairs = pairs.join(page_members, ["lead", side])
    link_pages = partial(_link_pages, max_distance=max_distance)
    return pairs.mapInArrow(link_pages, "node bigint, lower bigint")


def _explode_lead_masks() -> Column:
    return explode(array(lit(_HIGH_HALF), lit(_LOW_HALF))).alias("lead")


def _build_pages(fingerprints: DataFrame, page_bits: int) -> DataFrame:
    """Group fingerprints into pages in Gray order. Range partitioning splits dense clusters too."""
    fingerprint = col("fingerprint")
    swapped = shiftleft(fingerprint, 32).bitwiseOR(shiftrightunsigned(fingerprint, 32))
    ranked = (
        fingerprints.select(fingerprint)
        .distinct()
        .select(fingerprint, _explode_lead_masks())
    )
    ranked = ranked.withColumn(
        "rank", when(col("lead") == _HIGH_HALF, fingerprint).otherwise(swapped)
    )
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        ranked = ranked.withColumn("rank", prefix_xor)
    # Ranks sort as signed integers, which only rotates the cyclic Gray sequence by half.
    indexed = (
        ranked.repartitionByRange("lead", "rank")
        .sortWithinPartitions("lead", "rank")
        .withColumn("place", monotonically_increasing_id())
    )
    return indexed.groupBy("lead", shiftright("place", page_bits).alias("page")).agg(
        F.min("place").alias("place"),
        bit_and(fingerprint).alias("ones"),
        bit_and(bitwise_not(fingerprint)).alias("zeros"),
        sort_array(collect_list(struct("rank", fingerprint)))["fingerprint"].alias(
            "members"
        ),
    )


def _find_candidate_page_pairs(
    pages: DataFrame, max_distance: int, page_bits: int
) -> DataFrame:
    """Find candidate page pairs by traversing from both roots through the sorted partitions."""
    spark = pages.sparkSession
    root_shift = PARTITION_SHIFT + (get_shuffle_partitions(spark) - 1).bit_length()
    shifts = [
        root_shift,
        *range(PARTITION_SHIFT, root_shift, _FAN_OUT_BITS)[::-1],
        page_bits,
    ]
    diff_bits = expr("left_ones & right_zeros | left_zeros & right_ones")
    is_candidate = (
        (col("left") <= col("right"))
        & (bit_count(diff_bits) <= max_distance)
        & (bit_count(diff_bits.bitwiseAND(col("lead"))) <= max_distance // 2)
    )
    pairs = spark.sql("SELECT 0L AS `left`, 0L AS `right`").select(
        _explode_lead_masks(), "left", "right"
    )
    for parent_shift, shift in zip(shifts, shifts[1:]):
        nodes = pages.groupBy(
            "lead", shiftright("place", parent_shift), shiftright("place", shift)
        ).agg(bit_and("ones"), bit_and("zeros"))
        for side in ("left", "right"):
            children = nodes.toDF(
                "lead", "parent", side, f"{side}_ones", f"{side}_zeros"
            )
            pairs = pairs.withColumnRenamed(side, "parent").join(
                children, ["lead", "parent"]
            )
            pairs = pairs.drop("parent")
        pairs = pairs.where(is_candidate).select("lead", "left", "right")
    return pairs


def _link_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lead_masks = batch["lead"].to_numpy().view(np.uint64)
        left_pages = to_numpy_views(batch["left_members"])
        right_pages = to_numpy_views(batch["right_members"])
        for lead_mask, left, right in zip(lead_masks, left_pages, right_pages):
            nodes, node_indices = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for left_idx, right_idx in _find_matching_indices(
                left, right, lead_mask, max_distance
            ):
                _union_sets(
                    roots, node_indices[left_idx], node_indices[len(left) + right_idx]
                )
            has_parent = nodes[roots] != nodes
            yield pa.record_batch(
                {"node": nodes[has_parent], "lower": nodes[roots[has_parent]]}
            )


def _find_matching_indices(
    left: np.ndarray, right: np.ndarray, lead_mask: np.uint64, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two pages' trees together, depth first, and yield the indices of matching members."""
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _levels(left, height)
    right_levels = _levels(right, height)
    stack = [(height, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        (left_ones, left_zeros), (right_ones, right_zeros) = (
            left_levels[level],
            right_levels[level],
        )
        diff_bits = (
            left_ones[left_idx] & right_zeros[right_idx]
            | left_zeros[left_idx] & right_ones[right_idx]
        )
        is_candidate = np.bitwise_count(diff_bits) <= max_distance
        is_candidate &= np.bitwise_count(diff_bits & lead_mask) <= max_distance // 2
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if level == 0:
            yield left_idx, right_idx
            continue
        for start in range(0, len(left_idx), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            left_children = 2 * left_idx[batch, None] + [0, 0, 1, 1]
            right_children = 2 * right_idx[batch, None] + [0, 1, 0, 1]
            stack.append((level - 1, left_children.ravel(), right_children.ravel()))


def _levels(members: np.ndarray, height: int) -> list[np.ndarray]:
    """Return the ones and zeros masks per level of a binary tree over ``members``, leaves first."""
    # Padding leaves have all bits set in both masks, so they never match or affect parent masks.
    leaves = np.full((2, 2**height), -1, np.int64)
    leaves[:, : len(members)] = members, ~members
    levels = [leaves.view(np.uint64)]
    for _ in range(height):
        levels.append(levels[-1][:, 0::2] & levels[-1][:, 1::2])
    return levels


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a`` and ``b`` pairwise; ``roots`` maps each node to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
