"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    shiftright,
    spark_partition_id,
)

from centwise.functions.words import ascii_words
from centwise.schemas import WEIGHT

# Partial sketches are first merged into this many shards, so no single task merges them all.
_SHARDS = 64
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# Doubles represent all integers exactly up to this limit, and even integers up to twice the limit.
_MAX_EXACT_FLOAT_INT = 2**53

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_frequency_sketches(
    df: DataFrame, item_col: str, tolerance: float
) -> DataFrame:
    """Build at most 64 frequency sketches over the non-null values of ``item_col``.

    The combined error in any item's count is at most ``tolerance`` times the row count, regardless
    of input order. Also supports streaming, where the sketches are the only state.
    """
    # A sketch that tracks m items has a maximum error of 2.7 / m times the row count.
    max_items_tracked = math.ceil(4 / tolerance)
    shard = spark_partition_id() % _SHARDS
    sharded_df = df.where(isnotnull(item_col)).select(
        col(item_col).alias("item"), shard.alias("shard")
    )
    return sharded_df.groupBy("shard").agg(
        expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
        count("*").alias("n_rows"),
    )


def find_frequent_items(sketches_df: DataFrame, min_support: float) -> DataFrame:
    """Return each ``item`` whose ``estimate`` is at least ``min_support`` of the exact ``n_rows``."""
    max_items = math.ceil(2 / min_support)
    # Without a grouping key, Spark 4.1 fails to combine sketches if a partition is empty.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        expr("approx_top_k_combine(sketch)").alias("sketch"),
        F.sum("n_rows").alias("n_rows"),
    )
    candidates_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_items})) AS (item, estimate)",
        "n_rows",
    )
    return candidates_df.where(col("estimate") >= col("n_rows") * min_support)


def find_heavy_hitter_groups(
    events_df: DataFrame, min_support: float = 0.006, tolerance: float = 0.002
) -> DataFrame:
    """Return groups whose fraction of all events is at least ``min_support``, within ``tolerance``."""
    heavy_hitters_df = find_frequent_items(
        build_frequency_sketches(events_df, "group_no", tolerance), min_support
    )
    return heavy_hitters_df.toDF("group_no", "estimated_events", "n_events")


def estimate_vocabulary_growth(lines_df: DataFrame) -> DataFrame:
    """Return each batch's word count with approximate per-batch and cumulative distinct counts."""
    words_df = lines_df.select(
        "batch_no", explode_outer(ascii_words("value")).alias("word")
    )
    batches_df = words_df.groupBy("batch_no").agg(
        count("word").alias("n_words"),
        hll_sketch_agg("word", _HLL_BITS).alias("sketch"),
    )
    # This unpartitioned window reads only one sketch per batch, regardless of the line count.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("batch_no"))
    return batches_df.select(
        "batch_no",
        "n_words",
        hll_sketch_estimate("sketch").alias("distinct_in_batch"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def estimate_weight_quantiles(
    events_df: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return the count, approximate ``quantiles`` and maximum of each group's weights.

    Each estimate is an actual weight in the group, with relative rank error at most ``tolerance``.
    """
    weighted_df = events_df.dropna(subset=["group_no", "weight"])
    encoded_quantiles = percentile_approx(
        _encode_weight(col("weight")),
        list(quantiles.values()),
        math.ceil(2 / tolerance),
    )
    group_stats_df = weighted_df.groupBy("group_no").agg(
        count("*").alias("n_weights"),
        encoded_quantiles.alias("codes"),
        F.max("weight").alias("max_weight"),
    )
    estimates = [
        _decode_weight(col("codes")[index]).alias(name)
        for index, name in enumerate(quantiles)
    ]
    return group_stats_df.select("group_no", "n_weights", *estimates, "max_weight")


def _encode_weight(weight: Column) -> Column:
    """Encode ``weight`` as an order-preserving integer that is exact as a double in the sketch."""
    units = (weight * 10_000).cast("long")
    return units + _excess_over_float_limit(units)


def _decode_weight(encoded: Column) -> Column:
    units = encoded - shiftright(_excess_over_float_limit(encoded), 1)
    return (units * Decimal("0.0001")).cast(WEIGHT)


def _excess_over_float_limit(value: Column) -> Column:
    return value - greatest(
        least(value, lit(_MAX_EXACT_FLOAT_INT)), lit(-_MAX_EXACT_FLOAT_INT)
    )
