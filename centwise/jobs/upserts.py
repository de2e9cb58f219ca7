"""Inserts and upserts for keyed tables. Only the affected buckets are read and written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from centwise.operators.skew import skew_aware_join, bitmap_anti_join
from centwise.sources.versioned import VersionedTable

MAX_FOLDERS_PER_BUCKET = 32
# Up to this many buckets, writing one file per task per bucket is cheaper than a shuffle.
_FEW_BUCKETS_THRESHOLD = 32


def get_affected_buckets(keys: DataFrame, *tables: VersionedTable) -> list[list[int]]:
    """Return the buckets of ``keys`` in each of ``tables``, computed once per bucketing scheme."""
    table_by_bucketing = {table.bucketing: table for table in tables}
    buckets_by_bucketing = {
        bucketing: table.buckets_of(keys)
        for bucketing, table in table_by_bucketing.items()
    }
    return [buckets_by_bucketing[table.bucketing] for table in tables]


def insert(table: VersionedTable, rows: DataFrame, label: str = "") -> None:
    """Append ``rows``, keeping any existing rows with the same keys.

    Existing rows are only rewritten to compact a bucket that has reached ``MAX_FOLDERS_PER_BUCKET``.
    """
    folder_counts = table.folders_per_bucket
    buckets_to_compact = [
        bucket
        for bucket in folder_counts
        if folder_counts[bucket] >= MAX_FOLDERS_PER_BUCKET
    ]
    output_df = table.read(buckets_to_compact).unionByName(rows)
    skip_shuffle = (
        not buckets_to_compact and 0 < table.n_buckets <= _FEW_BUCKETS_THRESHOLD
    )
    table.replace(
        output_df,
        label,
        buckets=buckets_to_compact,
        extend_others=True,
        is_laid_out=skip_shuffle,
    )


def upsert(table: VersionedTable, rows: DataFrame, label: str = "") -> None:
    """Upsert ``rows`` into ``table``; both must have at most one row per key."""
    buckets = table.buckets_of(rows)
    unchanged_df = table.read(buckets).join(rows, table.keys, "anti")
    table.replace(unchanged_df.unionByName(rows), label, buckets=buckets)


def replace_rows_by_key(
    table: VersionedTable,
    keys: DataFrame,
    rows: DataFrame,
    label: str = "",
    *,
    buckets: Sequence[int] | None = None,
    is_laid_out: bool = False,
) -> None:
    """Delete all existing rows that match the distinct ``keys``, and insert ``rows``.

    Every new row must have one of these keys. A key without new rows is deleted.

    Args:
        buckets: the precomputed buckets of ``keys`` in the table, if available.
        is_laid_out: whether each partition of ``rows`` spans only a few buckets. If so, neither
            ``rows`` nor the bulk of the existing rows are shuffled.
    """
    if buckets is None:
        buckets = table.buckets_of(keys)
    existing_df = table.read(buckets)
    keys_to_replace = keys.select(*table.keys)
    if is_laid_out:
        unchanged_df = bitmap_anti_join(existing_df, keys_to_replace, table.keys)
    else:
        unchanged_df = skew_aware_join(existing_df, keys_to_replace, table.keys, "anti")
    table.replace(
        unchanged_df.unionByName(rows), label, buckets=buckets, is_laid_out=is_laid_out
    )
