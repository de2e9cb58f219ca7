"""Queries that allocate stored group totals to events and report on the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from centwise.jobs.allocation import allocate_latest_versions, quarantine_unallocated
from centwise.operators import (
    allocation_deltas,
    allocation_rules,
    allocation_views,
    audit,
    records,
)
from centwise.operators.allocation import (
    Layout,
    allocate,
    allocate_group,
    compute_unadjusted_shares,
)
from centwise.operators.allocation_functions import allocate_by_function
from centwise.operators.allocation_joins import allocate_by_joins
from centwise.operators.allocation_methods import compare_methods
from centwise.schemas import MONEY, WEIGHT
from centwise.sources.catalog import load_events, load_events_and_totals, load_table
from centwise.sources.scratch import materialize, create_scratch_path


def allocate_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each group's total to its events by weight; values sum exactly to the total."""
    return allocate(*load_events_and_totals(spark, data_dir))


def allocate_with_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce :func:`allocate_by_weight` using joins, as an independent cross-check."""
    return allocate_by_joins(*load_events_and_totals(spark, data_dir))


def allocate_with_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce :func:`allocate_by_weight`, computing each share with a Python function."""
    return allocate_by_function(*load_events_and_totals(spark, data_dir))


def allocation_methods_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three allocation methods by row count, sum and number of unmatched rows."""
    return compare_methods(*load_events_and_totals(spark, data_dir))


def first_pass_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its rounded share, before the remainder adjustment."""
    shares = compute_unadjusted_shares(*load_events_and_totals(spark, data_dir))
    return shares.withColumnRenamed("share", "value")


def allocate_single_group(
    spark: SparkSession, data_dir: str, group: int | None = None
) -> DataFrame:
    """Allocate one group, defaulting to the group in the totals table with the most events."""
    events, totals = load_events_and_totals(spark, data_dir)
    if group is None:
        group_sizes = (
            events.groupBy("group_no").count().join(totals, "group_no", "semi")
        )
        largest_group = group_sizes.orderBy(desc("count"), "group_no").first()
        group = largest_group["group_no"] if largest_group else None
    return allocate_group(events, totals, group)


def allocate_deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the latest version of each, then allocate."""
    events = load_table(spark, data_dir, "weighted_events")
    return allocate_latest_versions(
        events, load_table(spark, data_dir, "group_totals")
    ).rows


def allocate_spread_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate by the largest remainder method, distributing leftover cents across events."""
    return allocation_rules.allocate_largest_remainder(
        *load_events_and_totals(spark, data_dir)
    )


def allocate_with_cap(
    spark: SparkSession, data_dir: str, cap: float = 2.0
) -> DataFrame:
    """Allocate with each event limited to ``cap`` times an equal share of its group's total.

    Duplicate events are counted once, using their maximum weight.
    """
    return allocation_rules.allocate_capped(
        *load_events_and_totals(spark, data_dir), cap
    )


def allocate_order_totals_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's total price to its line items, weighted by extended price."""
    line_items = load_table(spark, data_dir, "lineitem").select(
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        col("l_extendedprice").try_cast(WEIGHT).alias("weight"),
    )
    order_totals = load_table(spark, data_dir, "orders").select(
        col("o_orderkey").alias("l_orderkey"),
        col("o_totalprice").try_cast(MONEY).alias("total_value"),
    )
    return allocate(
        line_items,
        order_totals,
        Layout("l_orderkey", tie_break=("l_linenumber", "l_partkey")),
    )


def group_event_lists(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Nest each group into records holding its total and up to ``page_size`` time-ordered events."""
    return records.nest_events(*load_events_and_totals(spark, data_dir), page_size)


def allocate_from_group_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate using only a materialized table of nested group records."""
    return records.allocate_records(
        materialize(group_event_lists(spark, data_dir), "records")
    )


def group_weight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and weights by group, including groups not in the totals table."""
    return audit.aggregate_weights(load_events(spark, data_dir))


def largest_event_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each allocated group's remainder and the event with its largest share."""
    return audit.find_remainder_receivers(*load_events_and_totals(spark, data_dir))


def group_rounding_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups whose rounded shares do not sum to their total, with the adjusted event."""
    return audit.find_rounding_errors(*load_events_and_totals(spark, data_dir))


def remainder_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups where the remainder changes the receiving event's value by more than 10%."""
    return audit.find_distorted_receivers(*load_events_and_totals(spark, data_dir))


def allocation_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of control totals covering every stage; fail if they do not reconcile."""
    events, totals = load_events_and_totals(spark, data_dir)
    return audit.compute_control_totals(
        events, totals, allocate(events, totals, keep_share=True)
    )


def unallocated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups whose total is not allocated to any event, with the reason."""
    return audit.find_unallocated_groups(*load_events_and_totals(spark, data_dir))


def unallocated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unallocated events and their reasons to a quarantine directory and return them."""
    events = load_table(spark, data_dir, "weighted_events")
    totals = load_table(spark, data_dir, "group_totals")
    return quarantine_unallocated(
        events, totals, create_scratch_path(spark, "left-out")
    ).rows


def event_rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank events within each group by absolute share."""
    return allocation_views.rank_by_share(*load_events_and_totals(spark, data_dir))


def group_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of weight and share over each group's events."""
    return allocation_views.running_totals(*load_events_and_totals(spark, data_dir))


def allocated_value_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate allocated values into an hourly series by event time."""
    return allocation_views.value_by_hour(*load_events_and_totals(spark, data_dir))


def allocation_methods_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allocated rows that differ between decimal and floating-point arithmetic."""
    return allocation_deltas.find_float_mismatches(
        *load_events_and_totals(spark, data_dir)
    )


def late_delivery_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjustments to previously paid values caused by the latest batch."""
    events = load_table(spark, data_dir, "weighted_events")
    totals = load_table(spark, data_dir, "group_totals")
    last_batch_no = events.agg(F.max("batch_no")).first()[0]
    return allocation_deltas.compute_late_adjustments(
        events, totals, col("batch_no") == last_batch_no
    )
