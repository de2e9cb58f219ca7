"""Differences between two allocations of the same groups, both computed with a single shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from centwise.functions.money import float_share, weighted_share
from centwise.operators.allocation import (
    join_group_totals,
    filter_to_groups,
    with_shares,
    with_values,
)
from centwise.schemas import EVENTS
from centwise.sources.scratch import materialize


def compute_late_adjustments(
    events: DataFrame, totals: DataFrame, is_late: Column
) -> DataFrame:
    """Compute the adjustment per group and event id caused by the events matching ``is_late``.

    ``old_value`` is from an allocation without the late events and ``new_value`` from one with
    them; nulls are treated as zero. Only groups that have a late event are allocated.
    """
    late_groups = materialize(
        events.where(is_late).select("group_no").distinct(), "late-groups"
    )
    # An event with a null weight does not affect its group, so this is equivalent to removing it.
    old_weight = when(is_late, None).otherwise(col("weight"))
    events_with_old_weight = events.select(
        *EVENTS.names, old_weight.alias("old_weight")
    )
    shares = (
        join_group_totals(
            *filter_to_groups(events_with_old_weight, totals, late_groups)
        )
        .with_aggregates(old_sum=F.sum("old_weight"), new_sum=F.sum("weight"))
        .with_columns(
            old_share=weighted_share(
                col("total_value"), col("old_weight"), col("old_sum")
            ),
            new_share=weighted_share(col("total_value"), col("weight"), col("new_sum")),
        )
    )
    allocated = with_values(shares, old_value="old_share", new_value="new_share")
    sums = [zeroifnull(F.sum(name)).alias(name) for name in ("old_value", "new_value")]
    per_event = allocated.aggregate_by(["id"], *sums).select("*")
    adjustment = col("new_value") - col("old_value")
    return per_event.withColumn("adjustment", adjustment).where("adjustment != 0")


def find_float_mismatches(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the distinct allocated rows that differ between decimal and floating-point arithmetic.

    ``only_in`` names the method that produced the row. Groups in which all shares match are
    dropped before remainders are applied, since their values must match as well.
    """
    operands = col("total_value"), col("weight"), col("weight_sum")
    mismatched_groups = (
        with_shares(join_group_totals(events, totals))
        .with_columns(float_share=float_share(*operands))
        .with_aggregates(disputed=F.max(col("share") != col("float_share")))
        .where(col("disputed"))
    )
    allocated = with_values(mismatched_groups, decimal="share", float="float_share")
    return allocated.finish(_filter_single_method_rows)


def _filter_single_method_rows(settled: DataFrame) -> DataFrame:
    # Unlike unpivot, stack keeps the partitioning by group, so the aggregate needs no shuffle.
    stack_expr = "stack(2, 'decimal', `decimal`, 'float', `float`) AS (method, value)"
    unpivoted = settled.selectExpr(*EVENTS.names, stack_expr)
    method_counts = unpivoted.groupBy(*EVENTS.names, "value").agg(
        count_if(col("method") == "decimal").alias("n_decimal"),
        count_if(col("method") == "float").alias("n_float"),
    )
    return method_counts.where("n_decimal = 0 OR n_float = 0").selectExpr(
        "if(n_float = 0, 'decimal', 'float') AS only_in", *EVENTS.names, "value"
    )
