"""Helpers for declaring subcommands and handling their shared arguments."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, concat, isnull, lit
from pyspark.sql.types import StructType

from centwise.operators.text_fields import cast_to_schema
from centwise.operators.validation import enforce_schema
from centwise.schemas import PROBLEM, RAW_LINE
from centwise.sources.deliveries import read_by_header
from centwise.sources.versioned import VersionedTable

Run = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


class Argument:
    """A subcommand argument and the keyword arguments to pass to ``add_argument``."""

    def __init__(self, name: str, help_text: str, **kwargs: Any):
        self.name = name
        self.settings = {"help": help_text, **kwargs}


NUMBERED_ARG = Argument(
    "--numbered", "the files start with a column row_no", action="store_true"
)
MULTILINE_ARG = Argument(
    "--multiline",
    "quoted CSV fields may span lines; one task reads each file",
    action="store_true",
)


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler function."""

    run: Run
    arguments: tuple[Argument, ...]
    rows_shown: int

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    @property
    def purpose(self) -> str:
        return self.run.__doc__


def command(*arguments: Argument, rows_shown: int = 0) -> Callable[[Run], Command]:
    """Return a decorator that turns a ``(spark, options)`` handler into a subcommand."""
    return lambda handler: Command(handler, arguments, rows_shown)


def input_table_arg(name: str, schema: StructType) -> Argument:
    """Build the path argument for a table read with :func:`read_input`."""
    formats = "Parquet, a versioned table, or CSV if the name ends in .csv"
    return Argument(name, f"{', '.join(schema.names)} ({formats})")


def read_input(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read a CSV, Parquet or versioned table and enforce ``schema``.

    There is no quarantine here, so a malformed CSV line fails the job.
    """
    if path.rstrip("/").endswith(".csv"):
        raw_df = read_by_header(spark, path, schema, multiline=multiline)
        error_message = concat(lit(f"{path} has a damaged line: "), RAW_LINE)
        df = cast_to_schema(
            raw_df.where(assert_true(isnull(PROBLEM), error_message).isNull()), schema
        )
    elif (table := VersionedTable(spark, path)).version:
        df = table.read()
    else:
        df = spark.read.parquet(path)
    return enforce_schema(df, schema)


def positive(text: str) -> int:
    """Parse a command-line value as a positive integer."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)
