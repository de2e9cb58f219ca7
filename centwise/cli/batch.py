"""Batch subcommands that read their input and write to new output folders."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from centwise import schemas
from centwise.cli.arguments import (
    MULTILINE_ARG,
    NUMBERED_ARG,
    Argument,
    command,
    input_table_arg,
    positive,
    read_input,
)
from centwise.functions.words import ascii_words, unicode_words
from centwise.jobs import ingest
from centwise.jobs.allocation import VALIDATION_METHODS, run_allocation
from centwise.jobs.bonuses import run_bonuses
from centwise.jobs.exports import export_allocation_csv
from centwise.jobs.languages import store_as_files, store_as_table
from centwise.jobs.publish import publish_allocation, read_published
from centwise.jobs.word_count import count_text_files
from centwise.operators.bonuses import SIGNIFICANT_DIGITS
from centwise.plans.registry import discover_queries
from centwise.sources import lakehouse, storage
from centwise.sources.csv_files import write_csv
from centwise.sources.deliveries import count_data_lines, read_delivery
from centwise.sources.parquet_files import write_parquet
from centwise.sources.synthetic import (
    generate_synthetic_events,
    generate_synthetic_totals,
)

_PARQUET_OUTPUT_ARG = Argument("output", "a new Parquet folder")


def _delivery_arg(schema: StructType) -> Argument:
    return Argument("delivery", f"CSV with the header {','.join(schema.names)}")


def _read_delivery(
    spark: SparkSession, options: Namespace, schema: StructType
) -> DataFrame:
    read_options = {"numbered": options.numbered, "multiline": options.multiline}
    return read_delivery(spark, options.delivery, schema, **read_options)


@command(
    Argument("output", "gets the CSV folders 'groups' and 'events'"),
    Argument("--groups", "how many groups to make", type=positive, default=10),
    Argument(
        "--events-per-group", "how many events each gets", type=positive, default=100
    ),
    Argument("--seed", "the same seed gives the same rows", type=int, default=0),
)
def generate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Generate synthetic groups and weighted events as CSV input for the allocation."""
    groups_path = f"{options.output}/groups"
    events_path = f"{options.output}/events"
    storage.require_paths_absent(spark, groups_path, events_path)
    totals_df = generate_synthetic_totals(spark, options.groups, options.seed)
    events_df = generate_synthetic_events(
        totals_df, options.events_per_group, options.seed
    )
    write_csv(totals_df, groups_path)
    write_csv(events_df, events_path)
    return events_df


@command(
    Argument("events", "CSV with id, event_time, group_no and weight"),
    Argument("groups", "CSV with group_no and total_value"),
    Argument(
        "output", "gets 'allocation', 'rounding_errors', 'damaged_lines' and a report"
    ),
    Argument(
        "--check-by", "the second method", choices=VALIDATION_METHODS, default="joins"
    ),
    MULTILINE_ARG,
)
def allocate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Allocate each group's total to its events by weight and validate the result."""
    paths = options.events, options.groups, options.output
    multiline = options.multiline
    return run_allocation(
        spark, *paths, check_by=options.check_by, multiline=multiline
    ).rows


@command(
    input_table_arg("events", schemas.EVENTS),
    input_table_arg("totals", schemas.GROUP_TOTALS),
    Argument("output", "gets a Parquet folder for each day"),
)
def publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write an allocation partitioned by day, or resume an interrupted write."""
    events_df = read_input(spark, options.events, schemas.EVENTS)
    totals_df = read_input(spark, options.totals, schemas.GROUP_TOTALS)
    publish_allocation(events_df, totals_df, options.output)
    return read_published(spark, options.output)


@command(
    input_table_arg("allocation", schemas.ALLOCATION),
    Argument("output", "a new CSV folder"),
    Argument("--files", "the number of files; by default Spark chooses", type=positive),
)
def export_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export an allocation as sorted CSV for downstream systems."""
    allocation_df = read_input(spark, options.allocation, schemas.ALLOCATION)
    return export_allocation_csv(allocation_df, options.output, options.files)


@command(
    _delivery_arg(schemas.EVENTS), _PARQUET_OUTPUT_ARG, NUMBERED_ARG, MULTILINE_ARG
)
def load_events(spark: SparkSession, options: Namespace) -> DataFrame:
    """Cast an events delivery to its schema; unparseable fields become null."""
    delivery_df = _read_delivery(spark, options, schemas.EVENTS)
    return ingest.write_typed_events(delivery_df, options.output)


@command(
    _delivery_arg(schemas.GROUP_TOTALS),
    Argument("output", "gets the Parquet folders 'groups' and 'set_aside'"),
    NUMBERED_ARG,
    MULTILINE_ARG,
)
def load_groups(spark: SparkSession, options: Namespace) -> DataFrame:
    """Cast and deduplicate a groups delivery, keeping the first record for each group."""
    delivery_df = _read_delivery(spark, options, schemas.GROUP_TOTALS)
    return ingest.write_typed_groups(delivery_df, options.output).rows


@command(
    _delivery_arg(schemas.EVENTS),
    Argument("output", "gets the Parquet folders 'accepted' and 'quarantine'"),
    NUMBERED_ARG,
    MULTILINE_ARG,
)
def quarantine(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the valid rows of an events delivery, quarantine the rest and report failed fields."""
    delivery_df = _read_delivery(spark, options, schemas.EVENTS)
    n_lines = None if options.multiline else count_data_lines(spark, options.delivery)
    return ingest.quarantine_events(delivery_df, options.output, n_lines).rows


@command(
    Argument(
        "delivery",
        "CSV with id, event_time, group_no and weight, and perhaps row_no first",
    ),
    Argument("output", "gets the Parquet folders 'events' and 'quarantine'"),
)
def load_raw_events(spark: SparkSession, options: Namespace) -> DataFrame:
    """Parse an events delivery, quarantine malformed lines and reconcile row counts."""
    return ingest.load_raw_events(spark, options.delivery, options.output).rows


@command(
    input_table_arg("employees", schemas.EMPLOYEES),
    input_table_arg("rates", schemas.BONUS_RATES),
    _PARQUET_OUTPUT_ARG,
    Argument(
        "--to-cent", "do not round to two significant digits", action="store_true"
    ),
    MULTILINE_ARG,
)
def bonuses(spark: SparkSession, options: Namespace) -> DataFrame:
    """Calculate each employee's bonus from their pay and their department's rate."""
    employees_df = read_input(
        spark, options.employees, schemas.EMPLOYEES, options.multiline
    )
    rates_df = read_input(spark, options.rates, schemas.BONUS_RATES)
    result = run_bonuses(
        employees_df, rates_df, None if options.to_cent else SIGNIFICANT_DIGITS
    )
    return write_parquet(result.rows, options.output)


@command(
    input_table_arg("languages", schemas.LANGUAGES),
    Argument("output", "gets the folders 'parquet' and 'csv'"),
    Argument("--files", "the number of files per folder", type=positive, default=1),
    MULTILINE_ARG,
)
def store_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Sort the languages, write them as Parquet and CSV, and read both back."""
    languages_df = read_input(
        spark, options.languages, schemas.LANGUAGES, options.multiline
    )
    return store_as_files(languages_df, options.output, options.files).rows


@command(
    input_table_arg("languages", schemas.LANGUAGES),
    Argument("output", "the folder of the new table"),
    Argument(
        "--format",
        "the format",
        choices=lakehouse.TABLE_FORMATS,
        default=lakehouse.DELTA,
    ),
    Argument(
        "--fallback", "used if that is not installed", choices=lakehouse.TABLE_FORMATS
    ),
    MULTILINE_ARG,
)
def store_table(spark: SparkSession, options: Namespace) -> DataFrame:
    """Sort the languages, write them to a transactional table, and read it back."""
    languages_df = read_input(
        spark, options.languages, schemas.LANGUAGES, options.multiline
    )
    return store_as_table(
        languages_df, options.output, options.format, options.fallback
    ).rows


@command(
    Argument("archive", "a folder of UTF-8 text files"),
    _PARQUET_OUTPUT_ARG,
    Argument("--unicode", "keep the letters of every script", action="store_true"),
)
def count_words(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count and rank the words in a folder of text files."""
    tokenizer = unicode_words if options.unicode else ascii_words
    return count_text_files(spark, options.archive, options.output, tokenizer).orderBy(
        "position"
    )


@command(
    Argument(
        "name",
        "one of: %(choices)s",
        choices=sorted(discover_queries()),
        metavar="name",
    ),
    Argument("data", "the folder that holds the tables, each as <table>.parquet"),
    Argument("--output", "also write the result to this new Parquet folder"),
    rows_shown=20,
)
def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query over a folder of stored tables."""
    result_df = discover_queries()[options.name](spark, options.data)
    return write_parquet(result_df, options.output) if options.output else result_df


COMMANDS = [
    allocate,
    publish,
    export_csv,
    load_events,
    load_groups,
    quarantine,
    load_raw_events,
    bonuses,
    store_files,
    store_table,
    count_words,
    generate,
    query,
]
