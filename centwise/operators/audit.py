"""Audit reports for an allocation: remainders, unallocated groups and events, control totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    isnull,
    lit,
    when,
    zeroifnull,
)

from centwise.operators.allocation import (
    EVENT_LAYOUT,
    join_group_totals,
    receiver_priority,
    with_shares,
)
from centwise.operators.skew import skew_aware_join
from centwise.schemas import WIDE_MONEY
from centwise.sources.scratch import materialize


def aggregate_weights(events: DataFrame) -> DataFrame:
    """Return the row count, non-null weight count and total weight per group."""
    return events.groupBy("group_no").agg(
        count("*").alias("n_events"),
        count("weight").alias("n_weighted"),
        F.sum("weight").alias("total_weight"),
    )


def find_remainder_receivers(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each allocated group's size, total, ``remainder``, and receiver id and share."""
    aggregates = (
        count("*").alias("n_events"),
        F.max("total_value").alias("total_value"),
        (F.max("total_value") - F.sum("share")).alias("remainder"),
        F.min(receiver_priority("share", [*EVENT_LAYOUT.row_order, "share"])).alias(
            "receiver"
        ),
    )
    shares = with_shares(join_group_totals(events, totals))
    per_group = shares.finish(lambda df: df.groupBy("group_no").agg(*aggregates))
    return per_group.where("remainder IS NOT NULL").select(
        "group_no",
        "n_events",
        "total_value",
        "remainder",
        "receiver.id",
        "receiver.share",
    )


def find_rounding_errors(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Return groups whose shares do not sum to their total, with the error and the receiver id."""
    unbalanced = find_remainder_receivers(events, totals).where("remainder != 0")
    return unbalanced.selectExpr(
        "group_no", "total_value", "remainder AS rounding_error", "id"
    )


def find_distorted_receivers(
    events: DataFrame, totals: DataFrame, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return receivers whose remainder exceeds ``tolerance`` times their share in magnitude."""
    # Spark compares decimals this wide at the smaller scale, so both sides have to stay in cents.
    numerator, denominator = Decimal(str(tolerance)).as_integer_ratio()
    is_distorted = F.abs("remainder") * denominator > F.abs("share") * numerator
    distorted = find_remainder_receivers(events, totals).where(is_distorted)
    return distorted.selectExpr(
        "group_no",
        "n_events",
        "id",
        "share",
        "share + remainder AS value",
        "signum(share) * signum(share + remainder) < 0 AS sign_flipped",
    )


def find_unallocated_groups(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Return groups in ``totals`` that cannot be allocated, with the first matching ``reason``."""
    reason = (
        when(isnull("n_events"), "no_events")
        .when(isnull("total_value"), "no_total")
        .when(isnull("total_weight"), "no_weights")
        .when(col("total_weight") == 0, "zero_weight_sum")
    )
    classified = totals.join(aggregate_weights(events), "group_no", "left").select(
        "group_no",
        "total_value",
        zeroifnull("n_events").alias("n_events"),
        reason.alias("reason"),
    )
    return classified.where("reason IS NOT NULL")


def events_left_out(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the events with no allocated value, each with the first matching ``reason``.

    Only invalid groups are joined back. They are materialized first so that their size is known
    and, if small enough, they can be broadcast to avoid shuffling the events.
    """
    group_reason = (
        when(isnull("listed"), "unknown_group")
        .when(isnull("total_value"), "no_total")
        .when(col("total_weight") == 0, "zero_weight_sum")
    )
    known_groups = totals.withColumn("listed", lit(True))
    group_stats = aggregate_weights(events).join(known_groups, "group_no", "left")
    invalid_groups = group_stats.select("group_no", group_reason.alias("fault")).where(
        "fault IS NOT NULL"
    )
    reason = (
        when(isnull("group_no"), "no_group")
        .when(col("fault").isin("unknown_group", "no_total"), col("fault"))
        .when(isnull("weight"), "no_weight")
        .otherwise(col("fault"))
    )
    joined = skew_aware_join(
        events, materialize(invalid_groups, "faulty-groups"), ["group_no"], "left"
    )
    return joined.select(*events.columns, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def compute_control_totals(
    events: DataFrame, totals: DataFrame, allocation: DataFrame
) -> DataFrame:
    """Return one row of counts and sums that reconciles the inputs with ``allocation``.

    ``allocation`` must have ``share`` and ``value`` columns. Evaluating the result fails unless
    the allocated and unallocated values add up to the sum of all totals.
    """
    per_group = allocation.groupBy("group_no").agg(
        count("*").alias("n_events"),
        F.sum("share").alias("share_sum"),
        F.sum("value").alias("value_sum"),
    )
    total = col("total_value")
    share_sum = col("share_sum")
    sums = totals.join(per_group, "group_no", "full").agg(
        zeroifnull(F.sum("n_events")).alias("n_output_events"),
        _money_sum(total).alias("total_groups_value"),
        _money_sum(share_sum).alias("first_pass_value"),
        _money_sum(when(total != share_sum, total - share_sum)).alias(
            "total_rounding_error"
        ),
        _money_sum(col("value_sum")).alias("allocated_value"),
        _money_sum(when(share_sum.isNull(), total)).alias("unallocated_value"),
    )
    diff = (
        zeroifnull("total_groups_value")
        - zeroifnull("allocated_value")
        - zeroifnull("unallocated_value")
    )
    balance_check = assert_true(
        diff == 0, concat(lit("control totals do not balance: off by "), diff)
    )
    n_input_events = events.agg(count("*")).scalar()
    return sums.where(balance_check.isNull()).select(
        n_input_events.alias("n_input_events"), "*"
    )


def _money_sum(amount: Column) -> Column:
    return F.sum(amount).cast(WIDE_MONEY)
