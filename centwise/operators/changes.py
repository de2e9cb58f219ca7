"""Rows that come more than once: redelivered events, corrections and revised totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from centwise.operators.grouped import GroupedRows
from centwise.operators.reconcile import differences
from centwise.operators.skew import join_per_key
from centwise.operators.validation import require_empty

EVENT_KEY = ["group_no", "id"]


def keep_greatest(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """One row per key: the greatest in the columns ``by``, then in all others; null is lowest.

    Each keyword adds an aggregate of all the key's rows.
    """
    others = [name for name in rows.columns if name not in (*keys, *by)]
    named = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    winners = rows.groupBy(*keys).agg(
        F.max(struct(*by, *others)).alias("_winner"), *named
    )
    return winners.select(*keys, "_winner.*", *aggregates).select(
        *rows.columns, *aggregates
    )


def latest_versions(events: DataFrame) -> DataFrame:
    """Of each event's ``n_rows``, the one from the latest delivery, then with the latest time."""
    lateness = ["batch_no", "event_time", "weight"]
    return keep_greatest(events, EVENT_KEY, lateness, n_rows=count("*"))


def repeated_events(events: DataFrame, *, strict: bool = False) -> DataFrame:
    """The events with several rows; ``n_versions`` is 1 if these are plain copies.

    With ``strict``, raises :class:`~centwise.errors.CheckFailed` if there are any.
    """
    repeated = GroupedRows.of(events, "id").finish(_count_versions).where("n_rows > 1")
    if strict:
        require_empty(repeated, "events were delivered more than once")
    return repeated


def _count_versions(events: DataFrame) -> DataFrame:
    versions = events.groupBy(*EVENT_KEY, "event_time", "weight").agg(
        count("*").alias("n_rows"),
        F.min("batch_no").alias("first_batch_no"),
        F.max("batch_no").alias("last_batch_no"),
    )
    return versions.groupBy(*EVENT_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_versions"),
        F.min("first_batch_no").alias("first_batch_no"),
        F.max("last_batch_no").alias("last_batch_no"),
    )


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """The change with the highest ``change_no`` for each key."""
    return keep_greatest(changes, [key], by=["change_no"])


def apply_changes(rows: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """``rows`` after each row of ``latest`` has replaced all rows with its key, or was added."""
    unchanged = join_per_key(rows, latest.select(key), [key], "anti")
    return unchanged.unionByName(latest.select(*rows.columns))


def effect_of_changes(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The distinct rows whose number of copies ``changes`` alter, from ``n_before`` to ``n_after``.

    Rows with an unchanged key are the same on both sides, so they are never compared.
    """
    latest = latest_changes(changes, key).select(*rows.columns)
    return differences(join_per_key(rows, latest.select(key), [key], "semi"), latest)
