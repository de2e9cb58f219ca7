"""Groups as nested records: a group number, its total and an array of its events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, inline, sort_array, struct

from centwise.operators.allocation import (
    EVENT_LAYOUT,
    join_group_totals,
    with_shares,
    with_values,
)
from centwise.operators.grouped import GroupedRows
from centwise.schemas import ALLOCATION


def page_number(page_size: int) -> Column:
    """Return the 1-based page number for a row's ``position``."""
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")
    return expr(f"(position - 1) DIV {page_size:d} + 1")


def nest_events(
    events_df: DataFrame, totals_df: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Nest the events of each group in ``totals_df`` in time order, up to ``page_size`` per record."""
    numbered = join_group_totals(events_df, totals_df).with_positions(
        EVENT_LAYOUT.row_order
    )
    paged = numbered.with_columns(page_no=page_number(page_size).cast("int"))
    pages = paged.by_page(col("page_no"))
    page_keys = ["group_no", "page_no", "total_value"]
    entry = struct("position", struct("id", "event_time", "weight").alias("event"))
    sorted_events = sort_array(collect_list(entry)).getField("event")
    return pages.finish(
        lambda df: df.groupBy(*page_keys).agg(sorted_events.alias("events"))
    )


def allocate_records(records_df: DataFrame) -> DataFrame:
    """Flatten nested records and allocate each group's total across its events.

    A group may span any number of records, in any order; each record includes the group's total.
    """
    events_df = records_df.dropna(subset="group_no").select(
        "group_no", "total_value", inline("events")
    )
    return with_values(with_shares(GroupedRows.of(events_df, "group_no"))).select(
        *ALLOCATION.names
    )
