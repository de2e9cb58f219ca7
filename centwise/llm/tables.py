"""Row keys and helpers for joining results and lookup tables to documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnull, struct, xxhash64

from centwise import jvm
from centwise.operators.skew import skew_aware_join
from centwise.sources.scratch import materialize

KEY = "key"
# monotonically_increasing_id stores the row number in this many low bits, the partition id above.
PARTITION_SHIFT = 33

# Maximum materialized size for broadcasting a lookup table of rules, templates or test items.
MAX_LOOKUP_BYTES = 16 * 2**20


def row_key(
    id_column: str = "doc_id", content_columns: Sequence[str] = ("text",)
) -> Column:
    """Build a join key from a row's ``id`` and content hash, allowing null or duplicate ids."""
    hash_inputs = [
        expr for name in content_columns for expr in (col(name), isnull(name))
    ]
    return struct(
        col(id_column).alias("id"), xxhash64(*hash_inputs).alias("content")
    ).alias(KEY)


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and pack all columns into a ``row`` struct to avoid name collisions."""
    return df.select(key, struct("*").alias("row"))


def exclude_keys(df: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the keys in ``rejected``, preserving all columns.

    The keys are materialized first, so that Spark knows their size and avoids shuffling ``df``
    whenever the keys fit its broadcast threshold.
    """
    keys = materialize(rejected.select(KEY).distinct(), "rejected")
    return pack_rows(df, key).join(keys, KEY, "anti").select("row.*")


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table whose size is independent of the corpus.

    The lookup is materialized, and broadcast if it fits ``MAX_LOOKUP_BYTES``. If it is larger, or
    the session has disabled broadcasts, a skew-aware shuffle join is used instead.
    """
    materialized = materialize(lookup.hint("rebalance"), "lookup")
    broadcast_enabled = jvm.broadcast_threshold(df.sparkSession) >= 0
    if broadcast_enabled and jvm.estimated_bytes(materialized) <= MAX_LOOKUP_BYTES:
        return df.join(broadcast(materialized), key, how)
    return skew_aware_join(df, materialized, [key], how)
