"""Allocation rules implemented as page functions, using exact Python integer arithmetic."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, when
from pyspark.sql.types import LongType, StructField, StructType

from centwise.operators.callbacks import EVENTS_PER_PAGE, GroupContext, apply_per_page
from centwise.schemas import ALLOCATION, EVENTS, WIDE_MONEY
from centwise.sources.scratch import materialize

PAYOUTS_SCHEMA = StructType(
    [
        EVENTS["group_no"],
        StructField("position", LongType()),
        *(EVENTS[name] for name in ("id", "event_time", "weight")),
        StructField("value", WIDE_MONEY),
        StructField("paid_so_far", WIDE_MONEY),
    ]
)

_SUMMARY_COLUMNS = ("page_sum", "total")
_PAGE_SHARES_SCHEMA = StructType(
    [*ALLOCATION, *(StructField(name, WIDE_MONEY) for name in _SUMMARY_COLUMNS)]
)
_MONEY_PLACES, _WEIGHT_PLACES = 2, 4
# A share is first rounded to 7 decimal places, which divides a cent into this many parts.
_PARTS_PER_CENT = 100_000
_ARROW_MONEY = pa.decimal128(38, _MONEY_PLACES)
_ARROW_WEIGHT = pa.decimal128(16, _WEIGHT_PLACES)


def allocate_by_function(
    events: DataFrame, totals: DataFrame, page_size: int = EVENTS_PER_PAGE
) -> DataFrame:
    """Run the standard allocation, computing all shares with :func:`page_shares`.

    Each group's remainder is then computed and applied using one summary row per page.
    """
    shares = apply_per_page(events, totals, page_shares, _PAGE_SHARES_SCHEMA, page_size)
    shares = materialize(shares, "page-shares")
    window = Window.partitionBy("group_no")
    value = col("value")
    rank = row_number().over(
        window.orderBy(F.abs(value).desc(), "event_time", "id", "weight")
    )
    remainder = col("total") - F.sum("page_sum").over(window)
    adjusted = when(rank == 1, value + remainder).otherwise(value)
    summary_rows = shares.where("page_sum IS NOT NULL").withColumn("value", adjusted)
    return shares.where("page_sum IS NULL").union(summary_rows).drop(*_SUMMARY_COLUMNS)


def page_shares(group: GroupContext, events: pa.Table) -> pa.Table:
    """Add each event's rounded share as ``value``.

    The first row with the page's largest absolute share also holds the page sum and group total.
    """
    weights, has_weight = _extract_unscaled_weights(events)
    if group.total_value is None or not group.total_weight or not has_weight.any():
        nulls = pa.nulls(len(weights), _ARROW_MONEY)
        return _with_columns(events, value=nulls, page_sum=nulls, total=nulls)
    total = _to_unscaled_int(group.total_value, _MONEY_PLACES)
    shares = _compute_shares(total, weights, _to_unscaled_int(group.total_weight))
    largest_share = max(shares, key=abs)
    is_largest = np.zeros(len(shares), bool)
    is_largest[
        shares.index(largest_share) if largest_share else has_weight.argmax()
    ] = True
    return _with_columns(
        events,
        value=_cents_to_amounts(shares, has_weight),
        page_sum=_cents_to_amounts(sum(shares), is_largest),
        total=_cents_to_amounts(total, is_largest),
    )


def carry_rounding_forward(group: GroupContext, events: pa.Table) -> pa.Table:
    """Allocate in time order with cumulative rounding, keeping ``paid_so_far`` correct to the cent.

    An event's value is its rounded cumulative share minus that of the previous event. This needs
    only the total weight of earlier pages, so the result does not depend on page boundaries.
    """
    (weights, has_weight), start = (
        _extract_unscaled_weights(events),
        group.events_before + 1,
    )
    position = pa.array(np.arange(start, start + len(weights), dtype=np.int64))
    if group.total_value is None or not group.total_weight:
        nulls = pa.nulls(len(weights), _ARROW_MONEY)
        return _with_columns(events, position=position, value=nulls, paid_so_far=nulls)
    total = _to_unscaled_int(group.total_value, _MONEY_PLACES)
    weight_sum = _to_unscaled_int(group.total_weight)
    cumulative = _compute_shares(
        total,
        accumulate(weights, initial=_to_unscaled_int(group.weight_before)),
        weight_sum,
    )
    return _with_columns(
        events,
        position=position,
        value=_cents_to_amounts(
            [curr - prev for prev, curr in pairwise(cumulative)], has_weight
        ),
        paid_so_far=_cents_to_amounts(cumulative[1:], np.ones_like(has_weight)),
    )


def _compute_shares(total: int, weights: Iterable[int], weight_sum: int) -> list[int]:
    """Return each weight's share in cents, rounded half away from zero to 7 places, then to cents.

    Rounding twice is equivalent to adding half a unit in the 7th place plus half a cent, then
    truncating towards zero once.
    """
    factor = 2 * _PARTS_PER_CENT * (total if weight_sum > 0 else -total)
    offset = (1 + _PARTS_PER_CENT) * abs(weight_sum)
    divisor = 2 * _PARTS_PER_CENT * abs(weight_sum)
    return [
        (
            (offset + numerator) // divisor
            if numerator >= 0
            else -((offset - numerator) // divisor)
        )
        for numerator in [factor * weight for weight in weights]
    ]


def _to_unscaled_int(value: Decimal, places: int = _WEIGHT_PLACES) -> int:
    """Return the unscaled integer value of a decimal with scale ``places``."""
    return int(value.scaleb(places))


def _extract_unscaled_weights(events: pa.Table) -> tuple[list[int], np.ndarray]:
    """Return the weights as unscaled integers, with nulls as zero, and their validity mask."""
    column = events["weight"]
    weights = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    if weights.type != _ARROW_WEIGHT:
        weights = weights.cast(_ARROW_WEIGHT)
    # An Arrow decimal128 is two 64-bit words, and 16 digits fit in the low word.
    unscaled = np.frombuffer(
        weights.buffers()[1], "<i8", 2 * len(weights), 16 * weights.offset
    )[::2]
    if not weights.null_count:
        return unscaled.tolist(), np.ones(len(unscaled), bool)
    has_weight = weights.is_valid().to_numpy(zero_copy_only=False)
    return (unscaled * has_weight).tolist(), has_weight


def _cents_to_amounts(cents: list[int] | int, is_valid: np.ndarray) -> pa.Array:
    """Convert ``cents`` to an Arrow decimal array, with nulls where ``is_valid`` is false."""
    words = np.empty((len(is_valid), 2), "<i8")
    try:
        words[:, 0] = np.array(cents, np.int64)
    except OverflowError:
        nullable_cents = np.where(is_valid, np.array(cents, object), None).tolist()
        return pa.array(nullable_cents, pa.decimal128(38, 0)).view(_ARROW_MONEY)
    words[:, 1] = words[:, 0] >> 63
    buffers = [
        pa.py_buffer(np.packbits(is_valid, bitorder="little")),
        pa.py_buffer(words),
    ]
    return pa.Array.from_buffers(_ARROW_MONEY, len(words), buffers)


def _with_columns(events: pa.Table, **columns: pa.Array) -> pa.Table:
    for name, values in columns.items():
        events = events.append_column(name, values)
    return events
