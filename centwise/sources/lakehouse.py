"""Path-based transactional tables: Delta Lake if installed, or built-in versioned Parquet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from centwise.errors import FormatUnavailableError
from centwise.jvm import has_class
from centwise.sources import storage
from centwise.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

DELTA = "delta"
VERSIONED_PARQUET = "versioned-parquet"
TABLE_FORMATS = (DELTA, VERSIONED_PARQUET)

DELTA_CLASS = "io.delta.tables.DeltaTable"


def choose_format(
    spark: SparkSession, requested: str, fallback: str | None = None
) -> str:
    """Return the ``requested`` format if available, else ``fallback``; raise if neither is."""
    if requested == VERSIONED_PARQUET or (
        requested == DELTA and has_class(spark, DELTA_CLASS)
    ):
        return requested
    if fallback is None:
        raise FormatUnavailableError(
            f"table format {requested!r} is not installed; {DELTA!r} needs the Delta Lake package "
            f"(see spark-submit --packages), and {VERSIONED_PARQUET!r} is always there"
        )
    log.warning(
        "table format %r is not installed; using %r instead", requested, fallback
    )
    return choose_format(spark, fallback)


def create_table(df: DataFrame, folder: str, table_format: str) -> None:
    """Atomically create a new table from ``df``."""
    if table_format == VERSIONED_PARQUET:
        VersionedTable.create(df, folder)
    else:
        storage.require_paths_absent(df.sparkSession, f"{folder}/_delta_log")
        df.write.save(folder, format=table_format)


def read_table(spark: SparkSession, folder: str, table_format: str) -> DataFrame:
    """Read the latest snapshot of a table using its stored schema."""
    if table_format == VERSIONED_PARQUET:
        return VersionedTable(spark, folder).read()
    return spark.read.load(folder, format=table_format)
