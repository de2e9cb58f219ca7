"""Streaming subcommands that run until stopped or until all available input is processed."""

from __future__ import annotations

from argparse import Namespace
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from centwise import schemas
from centwise.cli.arguments import (
    NUMBERED_ARG,
    Argument,
    command,
    input_table_arg,
    positive,
    read_input,
)
from centwise.operators.word_counts import report_order
from centwise.sources.scratch import create_scratch_folder
from centwise.sources.versioned import VersionedTable
from centwise.streaming import inputs
from centwise.streaming.events import start_allocation, start_event_ingest
from centwise.streaming.runner import RETAINED_VERSIONS, StreamRun
from centwise.streaming.word_counts import start_word_count

_STREAM_ARGS = (
    Argument("--drain", "stop when the input is used up", action="store_true"),
    Argument("--interval", "the least time between micro-batches", default="1 second"),
    Argument(
        "--files-per-batch", "the most files that a micro-batch takes", type=positive
    ),
    Argument(
        "--keep-versions",
        "old versions to keep",
        type=positive,
        default=RETAINED_VERSIONS,
    ),
)


@command(
    Argument("source", "a folder to watch for text files, or socket://HOST:PORT"),
    Argument(
        "--output",
        "gets the table 'counts' and a checkpoint; without it, print the counts",
    ),
    *_STREAM_ARGS,
)
def stream_words(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Maintain running word counts over a stream of lines."""
    lines_df = read_line_stream(spark, options.source, options.files_per_batch)
    table_path = options.output and f"{options.output}/counts"
    start_word_count(
        lines_df, table_path, _build_stream_run(spark, options)
    ).awaitTermination()
    return (
        VersionedTable(spark, table_path).read().orderBy(*report_order())
        if table_path
        else None
    )


@command(
    Argument("folder", "watched for CSV with the header id,event_time,group_no,weight"),
    Argument("output", "gets the tables 'accepted' and 'quarantine', and a checkpoint"),
    NUMBERED_ARG,
    *_STREAM_ARGS,
)
def stream_ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Parse event files as they arrive and quarantine invalid rows."""
    accepted_path = f"{options.output}/accepted"
    quarantine_path = f"{options.output}/quarantine"
    delivery_df = inputs.read_csv_delivery_stream(
        spark,
        options.folder,
        schemas.EVENTS,
        options.files_per_batch,
        numbered=options.numbered,
    )
    start_event_ingest(
        delivery_df, accepted_path, quarantine_path, _build_stream_run(spark, options)
    ).awaitTermination()
    return VersionedTable(spark, accepted_path).read()


@command(
    Argument("folder", "watched for Parquet files of events"),
    input_table_arg("totals", schemas.GROUP_TOTALS),
    Argument("output", "gets the tables 'events' and 'allocation', and a checkpoint"),
    *_STREAM_ARGS,
)
def stream_allocate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update an allocation as events arrive, keeping it balanced against the group totals."""
    events_path = f"{options.output}/events"
    allocation_path = f"{options.output}/allocation"
    events_df = inputs.read_parquet_stream(
        spark, options.folder, schemas.EVENTS, options.files_per_batch
    )
    totals_df = read_input(spark, options.totals, schemas.GROUP_TOTALS)
    start_allocation(
        events_df,
        totals_df,
        events_path,
        allocation_path,
        _build_stream_run(spark, options),
    ).awaitTermination()
    return VersionedTable(spark, allocation_path).read()


def read_line_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a stream of lines from a ``socket://`` address or a folder."""
    address = urlsplit(source)
    if address.scheme == "socket":
        return inputs.read_socket_stream(spark, address.hostname, address.port)
    return inputs.text_file_lines(spark, source, files_per_batch)


def _build_stream_run(spark: SparkSession, options: Namespace) -> StreamRun:
    base_path = options.output or create_scratch_folder(spark, "stream")
    return StreamRun(
        f"{base_path}/checkpoint",
        options.drain,
        options.interval,
        options.keep_versions,
    )


COMMANDS = [stream_words, stream_ingest, stream_allocate]
