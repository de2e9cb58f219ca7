"""Subcommands that maintain versioned tables of events, totals and allocations."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from centwise import schemas
from centwise.cli.arguments import Argument, command, input_table_arg, read_input
from centwise.jobs import ingest, maintenance
from centwise.sources.deliveries import read_by_header
from centwise.sources.versioned import VersionedTable

_TABLE_ARG = Argument("table", "the folder of a versioned table")


@command(
    Argument("rows", "a Parquet file or folder"),
    _TABLE_ARG,
    Argument("--key", "the column by which rows will be replaced"),
    Argument(
        "--mergeable", "add the change_no that 'merge' goes by", action="store_true"
    ),
)
def create_table(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create a versioned table from Parquet data."""
    df = spark.read.parquet(options.rows)
    if options.mergeable:
        df = maintenance.with_change_no(df)
    return VersionedTable.create(
        df, options.table, [options.key] if options.key else []
    ).read()


@command(
    input_table_arg("events", schemas.EVENTS),
    input_table_arg("totals", schemas.GROUP_TOTALS),
    Argument(
        "ledger", "a new folder for the tables 'events', 'totals' and 'allocation'"
    ),
)
def create_allocation(spark: SparkSession, options: Namespace) -> DataFrame:
    """Store an allocation with its inputs so that 'reallocate' can update it."""
    events_df = read_input(spark, options.events, schemas.EVENTS)
    totals_df = read_input(spark, options.totals, schemas.GROUP_TOTALS)
    return maintenance.Ledger.create(
        events_df, totals_df, options.ledger
    ).allocation.read()


@command(
    Argument("delivery", "CSV with id, event_time, group_no and weight"), _TABLE_ARG
)
def append_delivery(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append a CSV delivery to an events table unless it has already been loaded."""
    delivery_df = read_by_header(spark, options.delivery, schemas.EVENTS)
    return ingest.append_delivery(
        VersionedTable(spark, options.table), delivery_df
    ).rows


@command(
    Argument("changes", "whole rows of the table, each with its change_no"), _TABLE_ARG
)
def merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert corrected events or revised totals into a table, keeping the latest change per key."""
    table = VersionedTable(spark, options.table)
    return maintenance.merge_changes(
        table, read_input(spark, options.changes, table.schema)
    ).rows


@command(
    input_table_arg("corrections", schemas.EVENT_CORRECTIONS),
    input_table_arg("revisions", schemas.GROUP_REVISIONS),
    Argument("ledger", "a folder from 'create-allocation'"),
)
def reallocate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge corrections and revisions into a ledger and reallocate the affected groups."""
    ledger = maintenance.Ledger(spark, options.ledger)
    ledger.apply(
        read_input(spark, options.corrections, schemas.EVENT_CORRECTIONS),
        read_input(spark, options.revisions, schemas.GROUP_REVISIONS),
    )
    return ledger.allocation.read()


@command(_TABLE_ARG, rows_shown=20)
def show_table(spark: SparkSession, options: Namespace) -> DataFrame:
    """Print the schema and the first rows of a table."""
    return VersionedTable(spark, options.table).read()


COMMANDS = [
    create_table,
    append_delivery,
    merge,
    create_allocation,
    reallocate,
    show_table,
]
