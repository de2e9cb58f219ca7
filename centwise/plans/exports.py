"""Queries that export stored tables to files or table formats and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from centwise.errors import OutputExistsError
from centwise.jobs import exports, languages, publish
from centwise.operators.allocation import allocate
from centwise.operators.ordering import get_top_n_rows
from centwise.operators.reconcile import union_tables
from centwise.sources import lakehouse
from centwise.sources.catalog import load_events_and_totals, load_table
from centwise.sources.parquet_files import write_parquet
from centwise.sources.scratch import (
    materialize,
    materialize,
    create_scratch_folder,
    create_scratch_path,
)


def top_languages(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the top ``n`` language rows by user count."""
    top_df = get_top_n_rows(
        load_table(spark, data_dir, "languages"), [desc("num_users"), "language"], n
    )
    return top_df.select("position", "language", "num_users")


def languages_parquet_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the languages table through sorted Parquet and sorted CSV output."""
    languages_df = load_table(spark, data_dir, "languages")
    return languages.store_as_files(
        languages_df, create_scratch_folder(spark, "languages"), files=None
    ).rows


def languages_lakehouse_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the languages table through a new Delta table.

    Logs a warning and falls back to versioned Parquet if Delta is not installed.
    """
    languages_df = load_table(spark, data_dir, "languages")
    folder = create_scratch_folder(spark, "languages")
    return languages.store_as_table(
        languages_df, folder, fallback=lakehouse.VERSIONED_PARQUET
    ).rows


def languages_rerun_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate export reruns and summarize the output after each of three write attempts."""
    languages_df = load_table(spark, data_dir, "languages")
    folder = create_scratch_path(spark, "languages")

    def attempt_export(replace: bool) -> DataFrame:
        write_rejected = False
        try:
            write_parquet(languages_df, folder, replace=replace)
        except OutputExistsError:
            write_rejected = True
        summary_df = spark.read.parquet(folder).agg(
            lit(write_rejected).alias("refused"),
            count("*").alias("n_rows"),
            F.sum(col("num_users").cast("decimal(38,0)")).alias("total_users"),
        )
        return materialize(summary_df, "attempt")

    attempts = {
        "first": attempt_export(False),
        "repeat": attempt_export(False),
        "replace": attempt_export(True),
    }
    return union_tables(attempts, "attempt")


def employees_csv_lossless_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the employees table through CSV and verify that every value matches the source."""
    employees_df = load_table(spark, data_dir, "employees")
    return exports.export_csv_verified(
        employees_df, create_scratch_path(spark, "employees")
    )


def events_sorted_export(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Export all events, sorted and numbered by group, time and id, and read them back."""
    events_df = load_table(spark, data_dir, "weighted_events")
    sort_columns = ["group_no", "event_time", "id", "weight", "batch_no"]
    return exports.export_sorted(
        events_df, sort_columns, create_scratch_path(spark, "events"), files
    )


def allocation_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the allocation to CSV and read it back as string columns."""
    allocation_df = materialize(
        allocate(*load_events_and_totals(spark, data_dir)), "allocation"
    )
    return exports.export_allocation_csv(
        allocation_df, create_scratch_path(spark, "allocation")
    )


def allocation_publish_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop publishing an allocation halfway, resume it, and return the daily totals."""
    events_df, totals_df = load_events_and_totals(spark, data_dir)
    folder = create_scratch_folder(spark, "published")
    publish.publish_allocation(events_df, totals_df, folder, should_stop=_is_halfway)
    publish.publish_allocation(events_df, totals_df, folder)
    return (
        publish.read_published(spark, folder)
        .groupBy("event_date")
        .agg(count("*").alias("n_events"), F.sum("value").alias("allocated_value"))
    )


def _is_halfway(days_stored: int, days_missing: int) -> bool:
    return days_stored + 1 >= days_missing
