"""Alternative weighted allocation rules, for groups where the standard rule gives poor results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, isnotnull, least, signum

from centwise.functions.money import from_cents, abs_desc_sort_keys, to_cents
from centwise.operators.allocation import EVENT_LAYOUT, Layout, join_group_totals
from centwise.operators.grouped import GroupedRows


def allocate_largest_remainder(
    events: DataFrame, totals: DataFrame, layout: Layout = EVENT_LAYOUT
) -> DataFrame:
    """Allocate by largest remainder, so every ``value`` is less than a cent from the exact share.

    Each share is truncated to whole cents. The leftover cents go, one each, to the events with
    the largest fractional remainders. Only positive weights and non-null totals are included.
    """
    total_cents = to_cents(col(layout.total))
    weight_sum = col("weight_sum")
    dividend = F.abs(total_cents) * col(layout.weight)
    whole_cents = call_function("div", dividend, weight_sum)
    ranked = (
        _join_positive_weight_events(events, totals, layout)
        .with_aggregates(weight_sum=F.sum(layout.weight))
        .with_columns(_cents=whole_cents, _lost=dividend % weight_sum)
        .with_positions([*abs_desc_sort_keys(col("_lost")), *layout.row_order])
        .with_aggregates(_cents_given=F.sum("_cents"))
    )
    extra_cent = (col("position") <= F.abs(total_cents) - col("_cents_given")).cast(
        "int"
    )
    value = from_cents((col("_cents") + extra_cent) * signum(total_cents).cast("int"))
    return ranked.select(*events.columns, value.alias("value"))


def allocate_capped(
    events: DataFrame,
    totals: DataFrame,
    cap: float = 2.0,
    layout: Layout = EVENT_LAYOUT,
    event_key: Sequence[str] = ("id",),
) -> DataFrame:
    """Allocate totals by weight, limiting each event to ``cap`` times an equal share.

    The excess is redistributed to the other events by weight until none exceeds the cap. Each
    event gets a ``fraction`` of the total and an unrounded ``value``. Rows within a group are
    deduplicated on ``event_key``, keeping the maximum weight. Only positive weights and non-null
    totals are included.

    No iteration is needed. Assuming that exactly the events with a higher weight than a given one
    are capped determines the fraction per unit of weight for the rest. A wrong assumption can only
    underestimate that rate, so the maximum over all of a group's events is the correct one.
    """
    if cap < 1:
        raise ValueError(
            f"with a cap of {cap} the parts cannot add up; it must be at least 1"
        )
    weight = col(layout.weight)
    n_events = col("n_events")
    max_weight = F.max(weight).alias(layout.weight)
    uncapped_fraction = (n_events - (col("position") - 1) * float(cap)) / n_events
    uncapped_weight = col("weight_sum") - col("weight_so_far") + weight
    key_columns = [layout.group, *event_key]
    with_unit_rate = (
        _join_positive_weight_events(
            events.select(*key_columns, weight), totals, layout
        )
        .aggregate_by([*event_key, layout.total], max_weight)
        .with_positions([weight.desc()], weight_so_far=layout.weight)
        .with_aggregates(n_events=count("*"), weight_sum=F.sum(weight))
        .with_aggregates(
            worth=F.max(uncapped_fraction / uncapped_weight.cast("double"))
        )
    )
    fraction = least(float(cap) / n_events, col("worth") * weight.cast("double"))
    value = col(layout.total).cast("double") * fraction
    return with_unit_rate.select(
        *key_columns, weight, fraction.alias("fraction"), value.alias("value")
    )


def _join_positive_weight_events(
    events: DataFrame, totals: DataFrame, layout: Layout
) -> GroupedRows:
    positive_events = events.where(col(layout.weight) > 0)
    return join_group_totals(
        positive_events, totals.where(isnotnull(layout.total)), layout
    )
