"""Incremental updates to stored events, totals and allocations. Each table update is atomic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    when,
)

from centwise.errors import SchemaMismatchError
from centwise.jobs.outcome import JobResult
from centwise.jobs.upserts import replace_rows_by_key, get_affected_buckets
from centwise.operators.allocation import allocate, filter_to_groups
from centwise.operators.changes import upsert_changes, get_latest_changes
from centwise.operators.skew import is_broadcastable, skew_aware_join
from centwise.sources import storage
from centwise.sources.scratch import materialize, scratch_scope
from centwise.sources.versioned import VersionedTable


def with_change_no(df: DataFrame) -> DataFrame:
    """Add a null ``change_no`` column for the initial load of a merge target."""
    return df.withColumn("change_no", lit(None).cast("long"))


def merge_changes(table: VersionedTable, changes: DataFrame) -> JobResult:
    """Upsert the latest change for each key, replacing all existing rows with that key.

    A change that is no newer than the stored one is ignored, so the merge is idempotent and
    changes may arrive out of order.
    """
    if "change_no" not in table.schema.names or len(table.keys) != 1:
        raise SchemaMismatchError(
            f"{table.path} needs one key column and a change_no to take changes"
        )
    with scratch_scope():
        merge_plan = _plan_merge_actions(table, changes, table.keys[0])
        replace_rows_by_key(table, _due(merge_plan), _due(merge_plan))
        actions = ("replaced", "inserted", "ignored")
        counts = [
            count_if(col("action") == name).alias(f"n_{name}") for name in actions
        ]
        return JobResult.logged(
            "merge", table.read(), **merge_plan.agg(*counts).first().asDict()
        )


def merge_revisions(totals: VersionedTable, revisions: DataFrame) -> JobResult:
    """Merge revised totals and return each group's ``outcome``: inserted, updated or unchanged."""
    old_totals = totals.read().selectExpr(
        "group_no", "total_value AS old_value", "true AS was_stored"
    )
    merge_result = merge_changes(totals, revisions)
    outcome = (
        when(isnull("was_stored"), "inserted")
        .when(equal_null("total_value", "old_value"), "unchanged")
        .otherwise("updated")
    )
    outcomes_df = merge_result.rows.join(old_totals, "group_no", "left").select(
        "group_no", "total_value", outcome.alias("outcome"), "change_no"
    )
    return JobResult(outcomes_df, merge_result.report)


def reallocate_groups(
    allocation: VersionedTable,
    events: DataFrame,
    totals: DataFrame,
    groups: DataFrame,
    label: str = "",
    *,
    buckets: Sequence[int] | None = None,
) -> None:
    """Reallocate and overwrite ``groups``, a materialized table of distinct ``group_no`` values.

    Args:
        buckets: the precomputed buckets of ``groups`` in ``allocation``, if available.
    """
    allocated_df = allocate(
        *filter_to_groups(events, totals, groups), n_buckets=allocation.n_buckets
    )
    replace_rows_by_key(
        allocation, groups, allocated_df, label, buckets=buckets, is_laid_out=True
    )


class Ledger:
    """A stored ``allocation`` and the ``events`` and ``totals`` it is derived from.

    The three tables share one directory and are bucketed by ``group_no``. The ledger persists the
    changes it receives, so applying a new batch never loses the changes from an earlier one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.events, self.totals, self.allocation = (
            VersionedTable(spark, f"{folder}/{name}")
            for name in ("events", "totals", "allocation")
        )

    @classmethod
    def create(cls, events: DataFrame, totals: DataFrame, folder: str) -> Ledger:
        """Compute the allocation and write it, along with its inputs, to a new directory."""
        storage.require_paths_absent(events.sparkSession, folder)
        events_table = VersionedTable.create(
            with_change_no(events), f"{folder}/events", ["group_no"]
        )
        VersionedTable.create(with_change_no(totals), f"{folder}/totals", ["group_no"])
        # The stored events are sorted by group, so a scan for hot keys can skip the other groups.
        allocation = allocate(events_table.read().drop("change_no"), totals)
        VersionedTable.create(allocation, f"{folder}/allocation", ["group_no"])
        return cls(events.sparkSession, folder)

    @scratch_scope()
    def apply(self, corrections: DataFrame, revisions: DataFrame) -> None:
        """Merge corrected events and revised totals, and reallocate the affected groups.

        A group is affected if an event moves into or out of it, or its total is revised. Apart from
        a scan of the stored IDs, only affected buckets are read. The operation is idempotent and
        changes may arrive out of order. After a failure, retry with the same changes.
        """
        pending_corrections = _due(
            _plan_merge_actions(self.events, corrections, "id", changed_rows_only=True)
        )
        pending_revisions = _due(
            _plan_merge_actions(
                self.totals, revisions, "group_no", changed_rows_only=True
            )
        )
        corrected_ids = pending_corrections.select("id")
        old_events = skew_aware_join(self.events.read(), corrected_ids, ["id"], "semi")
        old_groups = old_events.select("group_no")
        new_groups = pending_corrections.select("group_no")
        affected_groups = old_groups.union(new_groups).union(
            pending_revisions.select("group_no")
        )
        affected_groups = materialize(affected_groups.distinct(), "touched-groups")

        event_buckets, total_buckets, allocation_buckets = get_affected_buckets(
            affected_groups, self.events, self.totals, self.allocation
        )
        events = upsert_changes(
            self.events.read(event_buckets), pending_corrections, "id"
        )
        totals = upsert_changes(
            self.totals.read(total_buckets), pending_revisions, "group_no"
        )
        if not is_broadcastable(corrected_ids):
            # Allocation reads the events more than once; materialize to avoid repeating the shuffle.
            events = materialize(events, "current-events")
        # Commit the input tables last, so that a retry still sees the same changes as pending.
        reallocate_groups(
            self.allocation,
            events.drop("change_no"),
            totals,
            affected_groups,
            buckets=allocation_buckets,
        )
        self.events.replace(events, buckets=event_buckets)
        self.totals.replace(totals, buckets=total_buckets)


def _plan_merge_actions(
    table: VersionedTable,
    changes: DataFrame,
    key: str,
    *,
    changed_rows_only: bool = False,
) -> DataFrame:
    """Return the latest change for each key, tagged with its merge ``action``.

    Args:
        changed_rows_only: skip stored rows that were never changed. They cannot supersede a change,
            so the same changes are applied, but one that replaces such rows counts as inserted.
    """
    latest_changes = materialize(get_latest_changes(changes, key), "latest-changes")
    target_df = table.read(
        table.buckets_of(latest_changes) if table.keys == [key] else None
    )
    if changed_rows_only:
        target_df = target_df.where(isnotnull("change_no"))
    stored_versions = (
        skew_aware_join(target_df, latest_changes.select(key), [key], "semi")
        .groupBy(key)
        .agg(F.max("change_no").alias("stored_change_no"), lit(True).alias("is_stored"))
    )
    action = (
        when(isnull("is_stored"), "inserted")
        .when(col("change_no") <= col("stored_change_no"), "ignored")
        .otherwise("replaced")
    )
    merge_plan = latest_changes.join(stored_versions, key, "left").select(
        *latest_changes.columns, action.alias("action")
    )
    return materialize(merge_plan, "planned-changes")


def _due(merge_plan: DataFrame) -> DataFrame:
    return merge_plan.where("action != 'ignored'").drop("action")
