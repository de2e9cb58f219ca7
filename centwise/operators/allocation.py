"""Allocate each group's total across its events by weight, so the values sum exactly to the total.

Unless documented otherwise, every allocation in the library follows these rules:

* Only events whose group is in the totals are allocated. Duplicate rows are allocated separately.
* An event's *share* is ``total * weight / the group's weight sum``, rounded half away from zero
  to 7 places and then to cents. It is null if total or weight is null or the sum is zero.
* The group's *remainder* is its total minus the sum of its shares.
* The *receiver* is the single row with the largest absolute share. Ties are broken by earliest
  time, then lowest id, then lowest weight, nulls first.
* An event's *value* is its share, plus the remainder if it is the receiver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from centwise.functions.money import abs_desc_sort_keys, weighted_share
from centwise.operators.grouped import ROW_ID, GroupedRows
from centwise.operators.ordering import POSITION
from centwise.operators.skew import is_broadcastable
from centwise.operators.validation import (
    require_columns_absent,
    require_columns,
    require_lossless_cast,
    require_unique,
)
from centwise.schemas import MONEY, WEIGHT


@dataclass(frozen=True)
class Layout:
    """Column names for an allocation's group key, total, weight and tie-breakers."""

    group: str = "group_no"
    total: str = "total_value"
    weight: str = "weight"
    tie_break: tuple[str, ...] = ("event_time", "id")

    @property
    def row_order(self) -> list[str]:
        """The sort columns within a group, also used to break ties."""
        return [*self.tie_break, self.weight]


EVENT_LAYOUT = Layout()

_ADDED_COLUMNS = ("weight_sum", "share", "value", POSITION)


def allocate(
    events: DataFrame,
    totals: DataFrame,
    layout: Layout = EVENT_LAYOUT,
    *,
    keep_share: bool = False,
    validate: bool = False,
    event_key: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Return every event whose group is in ``totals``, with its allocated ``value``.

    Args:
        events: must contain the event columns named by ``layout``; other columns pass through.
        totals: one row per group.
        keep_share: also return ``share``, the value before the remainder is added.
        validate: first check that the group key is unique in ``totals``.
        event_key: first check that these columns uniquely identify an event within its group.
        n_buckets: partition the result for a table with this many hash buckets on the group key.
    """
    if validate:
        require_unique(totals, [layout.group])
    if event_key:
        require_unique(events, [layout.group, *event_key])
    shares = with_shares(join_group_totals(events, totals, layout, n_buckets), layout)
    added_columns = ["share", "value"] if keep_share else ["value"]
    return with_values(shares, layout).select(*events.columns, *added_columns)


def allocate_group(
    events: DataFrame,
    totals: DataFrame,
    group_key: object,
    layout: Layout = EVENT_LAYOUT,
) -> DataFrame:
    """Allocate one group. The filter is pushed down to the scans, so no others are processed."""
    group_filter = col(layout.group) == lit(group_key)
    return allocate(events.where(group_filter), totals.where(group_filter), layout)


def filter_to_groups(
    events: DataFrame, totals: DataFrame, groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter the inputs so that only groups whose ``group_no`` is in ``groups`` are allocated.

    Filtering the totals is sufficient. The events are also filtered if that needs no shuffle.
    """
    if is_broadcastable(groups):
        events = events.join(groups, "group_no", "semi")
    return events, totals.join(groups, "group_no", "semi")


def compute_unadjusted_shares(
    events: DataFrame, totals: DataFrame, layout: Layout = EVENT_LAYOUT
) -> DataFrame:
    """Return each matched event with its ``share``; a group's shares may not sum to its total."""
    shares = with_shares(join_group_totals(events, totals, layout), layout)
    return shares.select(*events.columns, "share")


def join_group_totals(
    events: DataFrame,
    totals: DataFrame,
    layout: Layout = EVENT_LAYOUT,
    n_buckets: int | None = None,
) -> GroupedRows:
    """Inner join the events to ``totals`` on the group key, adding each group's total."""
    require_columns(events, [layout.group])
    require_columns_absent(events, [layout.total, *_ADDED_COLUMNS])
    require_columns(totals, [layout.group])
    require_lossless_cast(events, layout.weight, WEIGHT)
    require_lossless_cast(totals, layout.total, MONEY)
    groups = GroupedRows.of(
        events.where(isnotnull(layout.group)), layout.group, n_buckets
    )
    return groups.join(totals.select(layout.group, layout.total))


def with_shares(groups: GroupedRows, layout: Layout = EVENT_LAYOUT) -> GroupedRows:
    """Add the group's ``weight_sum`` and the row's ``share``."""
    share = weighted_share(col(layout.total), col(layout.weight), col("weight_sum"))
    return groups.with_aggregates(weight_sum=F.sum(layout.weight)).with_columns(
        share=share
    )


def with_values(
    groups: GroupedRows, layout: Layout = EVENT_LAYOUT, **shares: str
) -> GroupedRows:
    """Add ``value``: the ``share`` column, plus the group's remainder on the receiver row.

    Keyword arguments override this default by mapping output columns to their share columns.
    All output columns are computed in the same passes over the groups.
    """
    sums, sort_keys, values = {}, {}, {}
    for value, share in (shares or {"value": "share"}).items():
        share_sum = f"_{value}_share_sum"
        receiver = f"_{value}_receiver"
        sums[share_sum] = F.sum(share)
        sort_keys[receiver] = [
            *abs_desc_sort_keys(col(share)),
            *map(col, layout.row_order),
        ]
        adjusted = col(share) + (col(layout.total) - col(share_sum))
        values[value] = when(col(ROW_ID) == col(receiver), adjusted).otherwise(
            col(share)
        )
    return groups.with_first_rows(sort_keys, **sums).with_columns(**values)


def receiver_priority(share_col: str, tie_break: list[str]) -> Column:
    """Return a sort key that is smallest for a group's receiver and null if the share is null."""
    return when(
        isnotnull(share_col), struct(*abs_desc_sort_keys(col(share_col)), *tie_break)
    )
