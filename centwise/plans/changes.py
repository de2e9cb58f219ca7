"""Queries for duplicate events, event corrections and revisions to group totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centwise.jobs import maintenance
from centwise.operators.changes import compute_change_diff, find_duplicate_events
from centwise.sources.catalog import load_events, load_events_and_totals, load_table
from centwise.sources.scratch import create_scratch_folder, create_scratch_path
from centwise.sources.versioned import VersionedTable


def repeated_event_ids(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return duplicate events; with ``strict``, fail if any are found."""
    return find_duplicate_events(
        load_table(spark, data_dir, "weighted_events"), strict=strict
    )


def reconcile_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event rows that the corrections remove, add or deduplicate."""
    corrections = load_table(spark, data_dir, "event_corrections")
    return compute_change_diff(load_events(spark, data_dir), corrections, "id")


def events_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into a copy of the events table and return the result."""
    events = maintenance.with_change_no(load_events(spark, data_dir))
    table = VersionedTable.create(
        events, create_scratch_folder(spark, "events"), ["id"]
    )
    return maintenance.merge_changes(
        table, load_table(spark, data_dir, "event_corrections")
    ).rows


def group_totals_upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions into a copy of the totals table and return it with each group's outcome."""
    totals = maintenance.with_change_no(load_table(spark, data_dir, "group_totals"))
    table = VersionedTable.create(
        totals, create_scratch_folder(spark, "totals"), ["group_no"]
    )
    return maintenance.merge_revisions(
        table, load_table(spark, data_dir, "group_revisions")
    ).rows


def reallocate_changed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stored allocation after incrementally reallocating the changed groups."""
    events, totals = load_events_and_totals(spark, data_dir)
    ledger = maintenance.Ledger.create(
        events, totals, create_scratch_path(spark, "ledger")
    )
    corrections = load_table(spark, data_dir, "event_corrections")
    ledger.apply(corrections, load_table(spark, data_dir, "group_revisions"))
    return ledger.allocation.read()
