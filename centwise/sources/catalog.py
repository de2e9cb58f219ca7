"""Catalog of the tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from centwise import schemas
from centwise.operators.skew import spread_over_cores

DECLARED_TABLES = {
    "weighted_events": schemas.DELIVERED_EVENTS,
    "group_totals": schemas.GROUP_TOTALS,
    "event_corrections": schemas.EVENT_CORRECTIONS,
    "group_revisions": schemas.GROUP_REVISIONS,
    "event_csv_rows": StructType(
        [schemas.ROW_NO, *schemas.to_string_schema(schemas.EVENTS)]
    ),
    "group_csv_rows": StructType(
        [schemas.ROW_NO, *schemas.to_string_schema(schemas.GROUP_TOTALS)]
    ),
    "employees": schemas.EMPLOYEES,
    "bonus_rates": schemas.BONUS_RATES,
    "languages": schemas.LANGUAGES,
    "text_lines": schemas.TEXT_LINES,
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or the Parquet schema if none is declared."""
    reader = spark.read
    if name in DECLARED_TABLES:
        reader = reader.schema(DECLARED_TABLES[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to parallelize text parsing across all cores."""
    return spread_over_cores(load_table(spark, data_dir, name))


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weighted events without the ``batch_no`` column."""
    return load_table(spark, data_dir, "weighted_events").drop("batch_no")


def load_events_and_totals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the allocation inputs: weighted events and group totals."""
    return load_events(spark, data_dir), load_table(spark, data_dir, "group_totals")
