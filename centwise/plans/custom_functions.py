"""Queries that apply custom Python functions per group and per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centwise.operators.accruals import ACCRUALS_SCHEMA, monthly_accruals
from centwise.operators.allocation_functions import (
    PAYOUTS_SCHEMA,
    carry_rounding_forward,
)
from centwise.operators.callbacks import (
    apply_per_page,
    flat_map_batches,
    broadcast_lookup,
)
from centwise.sources.catalog import load_events_and_totals, load_table


def apply_function_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate totals to events by applying a Python function to each group.

    The function processes events in time order and carries each rounding error forward. It accepts
    a group in pages, so a very large group can be distributed across many tasks.
    """
    events, totals = load_events_and_totals(spark, data_dir)
    return apply_per_page(events, totals, carry_rounding_forward, PAYOUTS_SCHEMA)


def apply_function_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's cumulative bonus accrual at every month end.

    A Python function over Arrow batches expands each employee into twelve rows, or none if there
    is no bonus. The rate lookup is broadcast, so each executor receives it only once.
    """
    rates = broadcast_lookup(load_table(spark, data_dir, "bonus_rates"), "dept", "rate")
    employees = load_table(spark, data_dir, "employees").drop("name")
    return flat_map_batches(
        employees, lambda batch: monthly_accruals(batch, rates.value), ACCRUALS_SCHEMA
    )
