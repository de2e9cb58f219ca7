"""Reporting views of an allocation: rankings, running totals and hourly aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from centwise.functions.money import abs_desc_sort_keys
from centwise.functions.utc import utc_hour_start
from centwise.operators.allocation import (
    EVENT_LAYOUT,
    join_group_totals,
    with_shares,
    with_values,
)
from centwise.schemas import WEIGHT_SUM, WIDE_MONEY


def rank_by_share(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Rank each group's events by absolute share, descending; position 1 is the receiver."""
    share_keys = [key.asc_nulls_last() for key in abs_desc_sort_keys(col("share"))]
    sort_keys = [*share_keys, *EVENT_LAYOUT.row_order]
    ranked = with_shares(join_group_totals(events, totals)).with_positions(sort_keys)
    return ranked.select("group_no", "position", "id", "event_time", "weight", "share")


def running_totals(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute running totals of weight and share over each group's events in time order."""
    cumulative = with_shares(join_group_totals(events, totals)).with_positions(
        EVENT_LAYOUT.row_order, running_weight="weight", running_share="share"
    )
    return cumulative.select(
        "group_no",
        "position",
        "id",
        "event_time",
        col("running_weight").cast(WEIGHT_SUM),
        col("running_share").cast(WIDE_MONEY),
    )


def value_by_hour(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Count events and groups and sum allocated value per UTC hour; null times form one row."""
    hour = utc_hour_start("event_time").alias("hour_start")
    aggregates = count("*").alias("n_events"), F.sum("value").alias("value")
    allocated = with_values(with_shares(join_group_totals(events, totals)))
    per_group = allocated.finish(
        lambda df: df.groupBy("group_no", hour).agg(*aggregates)
    )
    return per_group.groupBy("hour_start").agg(
        F.sum("n_events").alias("n_events"),
        count("*").alias("n_groups"),
        F.sum("value").alias("allocated_value"),
    )
