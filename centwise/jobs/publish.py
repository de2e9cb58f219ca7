"""Resumable publishing of an allocation as a date-partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull
from pyspark.sql.types import DateType, StructField, StructType

from centwise.errors import DataQualityError, OutputExistsError, TableNotReadyError
from centwise.functions.utc import utc_date
from centwise.operators.allocation import allocate
from centwise.operators.audit import aggregate_weights
from centwise.schemas import ALLOCATION
from centwise.sources import storage

_PARTITION_COLUMN = "event_date"
PUBLISHED_SCHEMA = StructType([*ALLOCATION, StructField(_PARTITION_COLUMN, DateType())])
# Marker file written to the table directory once all partitions are present and reconciled.
PUBLISHED_MARKER = "_PUBLISHED"

StopCondition = Callable[[int, int], bool]


def publish_allocation(
    events: DataFrame,
    totals: DataFrame,
    path: str,
    should_stop: StopCondition | None = None,
) -> bool:
    """Publish the partitions missing from ``path``, then reconcile the table and mark it complete.

    All partitions are written to a hidden staging directory and then renamed into place one by one,
    so an interrupted run never leaves a partial partition. A rerun on the same input resumes from
    a completed staging directory without recomputing the allocation.

    Args:
        should_stop: called before each partition with the published and pending partition counts.

    Returns:
        Whether the table is complete.
    """
    spark = events.sparkSession
    if is_published(spark, path):
        return True
    staging_dir = _find_completed_staging_dir(spark, path) or _write_staging_dir(
        events, totals, path
    )
    n_published = len(storage.list_partition_values(spark, path, _PARTITION_COLUMN))
    pending_dates = storage.list_partition_values(spark, staging_dir, _PARTITION_COLUMN)
    for n_moved, date in enumerate(pending_dates):
        if should_stop and should_stop(
            n_published + n_moved, len(pending_dates) - n_moved
        ):
            return False
        storage.rename(
            spark,
            f"{staging_dir}/{_PARTITION_COLUMN}={date}",
            f"{path}/{_PARTITION_COLUMN}={date}",
        )
    _reconcile_with_input(_read_daily_partitions(spark, path), events, totals)
    storage.create_text(spark, f"{path}/{PUBLISHED_MARKER}", "")
    return True


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether the table has been fully published and reconciled."""
    return storage.exists(spark, f"{path}/{PUBLISHED_MARKER}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the published table; raise :class:`~centwise.errors.TableNotReadyError` if incomplete."""
    if not is_published(spark, path):
        raise TableNotReadyError(f"{path} is not completely published")
    return _read_daily_partitions(spark, path)


def _find_completed_staging_dir(spark: SparkSession, path: str) -> str | None:
    success_files = storage.glob_paths(spark, path, f"_draft-*/{storage.SUCCESS_FILE}")
    return success_files[0].rpartition("/")[0] if success_files else None


def _write_staging_dir(events: DataFrame, totals: DataFrame, path: str) -> str:
    if storage.glob_paths(events.sparkSession, path, "[!_.]*"):
        raise OutputExistsError(f"{path} holds other files and was left untouched")
    staging_dir = f"{path}/{storage.unique_name('_draft')}"
    allocated_df = allocate(events, totals).withColumn(
        _PARTITION_COLUMN, utc_date("event_time")
    )
    allocated_df.write.options(**storage.SUCCESS_FILE_OPTIONS).parquet(
        staging_dir, partitionBy=_PARTITION_COLUMN
    )
    return staging_dir


def _read_daily_partitions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(path)


def _reconcile_with_input(
    published_df: DataFrame, events: DataFrame, totals: DataFrame
) -> None:
    allocatable_value = when(col("total_weight") != 0, col("total_value"))
    matched_groups = aggregate_weights(events).join(totals, "group_no")
    expected = tuple(
        matched_groups.agg(
            zeroifnull(F.sum("n_events")), F.sum(allocatable_value)
        ).first()
    )
    actual = tuple(published_df.agg(count("*"), F.sum("value")).first())
    if actual != expected:
        raise DataQualityError(
            f"the stored rows and value are {actual}, but the input gives {expected}"
        )
