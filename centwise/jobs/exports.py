"""File exports for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame

from centwise.jobs.allocation import DELIVERY_ORDER
from centwise.operators.ordering import Order, add_row_numbers, range_partition_and_sort
from centwise.operators.reconcile import diff_tables
from centwise.operators.skew import get_shuffle_partitions
from centwise.operators.validation import require_empty
from centwise.schemas import ALLOCATION, to_string_schema
from centwise.sources import storage
from centwise.sources.csv_files import read_csv, write_csv
from centwise.sources.parquet_files import write_parquet

# Spark pads part-file numbers to five digits; beyond that, file names no longer sort in order.
MAX_SORTED_FILES = 100_000


def export_sorted(
    df: DataFrame, order: Order, output_path: str, n_files: int | None = None
) -> DataFrame:
    """Write ``df`` with a ``position`` column to Parquet files whose names sort in ``order``."""
    if (
        n_partitions := n_files or get_shuffle_partitions(df.sparkSession)
    ) > MAX_SORTED_FILES:
        raise ValueError(
            f"at most {MAX_SORTED_FILES} files sort by name, not {n_partitions}"
        )
    storage.require_paths_absent(df.sparkSession, output_path)
    numbered_df = add_row_numbers(df, order, slices=n_files)
    return write_parquet(numbered_df.select("position", *df.columns), output_path)


def export_allocation_csv(
    allocation_df: DataFrame, output_path: str, n_files: int | None = None
) -> DataFrame:
    """Write an allocation as CSV, sorted by group, time and id, and read it back as strings.

    Sorting scans the input twice, so pass a materialized DataFrame.
    """
    sorted_df = range_partition_and_sort(
        allocation_df.select(*ALLOCATION.names), DELIVERY_ORDER, n_files
    )
    write_csv(sorted_df, output_path)
    return read_csv(
        allocation_df.sparkSession, output_path, to_string_schema(ALLOCATION)
    )


def export_csv_verified(df: DataFrame, output_path: str) -> DataFrame:
    """Write ``df`` as CSV, verify that it round-trips unchanged, and return the reloaded rows."""
    write_csv(df, output_path)
    spark = df.sparkSession
    reloaded_df = read_csv(
        spark, output_path, df.schema, keep_empty_text=True, multiline=True
    )
    require_empty(
        diff_tables(df, reloaded_df),
        f"{output_path} does not read back as it was written",
    )
    return reloaded_df
