"""Queries that parse, validate and allocate the stored CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centwise.jobs import ingest
from centwise.jobs.allocation import run_allocation
from centwise.operators import text_fields
from centwise.operators.reconcile import union_tables
from centwise.schemas import EVENTS, GROUP_TOTALS
from centwise.sources.catalog import load_table, load_text_table
from centwise.sources.deliveries import read_delivery, write_delivery
from centwise.sources.scratch import create_scratch_folder, create_scratch_path
from centwise.sources.versioned import VersionedTable


def allocation_job_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the allocation job on the CSV deliveries and return the verified rows in input order."""
    events_csv = _restore_csv_files(spark, data_dir, "event_csv_rows")
    groups_csv = _restore_csv_files(spark, data_dir, "group_csv_rows")
    return run_allocation(
        spark, events_csv, groups_csv, create_scratch_folder(spark, "allocation")
    ).rows


def events_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every row of the events delivery to its schema, using null for unparseable values."""
    delivery = read_delivery(
        spark, _restore_csv_files(spark, data_dir, "event_csv_rows"), EVENTS
    )
    return ingest.write_typed_events(delivery, create_scratch_path(spark, "events"))


def groups_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the groups delivery to its schema and deduplicate, keeping each group's first row."""
    delivery = read_delivery(
        spark, _restore_csv_files(spark, data_dir, "group_csv_rows"), GROUP_TOTALS
    )
    return ingest.write_typed_groups(
        delivery, create_scratch_folder(spark, "typed")
    ).rows


def events_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field that caused a row of the events delivery to be quarantined."""
    delivery = load_table(spark, data_dir, "event_csv_rows")
    return ingest.quarantine_events(
        delivery, create_scratch_folder(spark, "validated")
    ).rows


def csv_typing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values lost or rounded by casting, for each column of both deliveries."""
    event_losses = text_fields.count_cast_losses(
        load_table(spark, data_dir, "event_csv_rows"), EVENTS
    )
    group_losses = text_fields.count_cast_losses(
        load_table(spark, data_dir, "group_csv_rows"), GROUP_TOTALS
    )
    return union_tables({"events": event_losses, "groups": group_losses}, "source")


def groups_csv_repeated_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return duplicate group keys in the delivery; with ``strict``, fail if any are found."""
    delivery = load_table(spark, data_dir, "group_csv_rows")
    return text_fields.find_duplicate_groups(delivery, strict=strict)


def events_append_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the events delivery to a copy of the events table and return the result."""
    events = load_table(spark, data_dir, "weighted_events")
    table = VersionedTable.create(events, create_scratch_folder(spark, "events"))
    return ingest.append_delivery(
        table, load_table(spark, data_dir, "event_csv_rows")
    ).rows


def _restore_csv_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Restore an archived delivery to its original CSV files and return their directory."""
    csv_dir = create_scratch_path(spark, table)
    write_delivery(load_text_table(spark, data_dir, table), csv_dir)
    return csv_dir
