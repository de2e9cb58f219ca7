"""Tests for user-defined callbacks applied per group and per row."""

from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from centwise.errors import DataQualityError
from centwise.operators import callbacks
from centwise.operators.accruals import monthly_accruals
from centwise.operators.allocation_functions import (
    PAYOUTS_SCHEMA,
    carry_rounding_forward,
)
from centwise.schemas import ALLOCATION, EMPLOYEES, EVENTS, GROUP_TOTALS
from tests.comparison import collect_rows
from tests.conftest import changed_settings
from tests.frames import create_arrow_table, collect_column, create_df, groups

CALLS_SCHEMA = "group_no LONG, total DECIMAL(16,2), n LONG, before LONG, weight_before LONG, ids STRING"


def get_expected_calls(events, totals, page_size=None) -> list[tuple]:
    """Return one row per call describing the arguments passed to a group or page callback."""

    def describe_call(group, rows):
        ids = " ".join(map(str, rows["id"].to_pylist()))
        group_fields = {
            "group_no": group.group_no,
            "total": group.total_value,
            "n": group.n_events,
        }
        page_offsets = {
            "before": group.events_before,
            "weight_before": int(group.weight_before),
        }
        return pa.Table.from_pylist([{"ids": ids, **group_fields, **page_offsets}])

    def describe_group_call(group, batches):
        yield describe_call(group, pa.Table.from_batches(batches))

    reversed_events = events.orderBy("id", ascending=False)
    schema = StructType.fromDDL(CALLS_SCHEMA)
    if page_size:
        calls = callbacks.apply_per_page(
            reversed_events, totals, describe_call, schema, page_size
        )
    else:
        calls = callbacks.apply_per_group(
            reversed_events, totals, describe_group_call, schema
        )
    return sorted(map(tuple, calls.collect()))


def test_callback_runs_once_per_matched_group_with_events_in_time_order(spark):
    events, totals = groups(
        spark, {1: (9, [1, 2, 3]), 2: (None, [None]), 3: (1, []), 4: (1, [1])}
    )
    calls = get_expected_calls(events, totals.where("group_no != 4"))
    assert calls == [(1, 9, 3, 0, 0, "1 2 3"), (2, None, 1, 0, 0, "4")]


def test_group_is_not_split_at_arrow_batch_boundary(spark):
    events, totals = groups(spark, {1: (1, [1] * 5), 2: (2, [1] * 2), 3: (3, [1])})
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert [call[-1] for call in get_expected_calls(events, totals)] == [
            "1 2 3 4 5",
            "6 7",
            "8",
        ]


def test_page_callback_receives_preceding_event_count_and_weight(spark):
    calls = get_expected_calls(
        *groups(spark, {1: (9, [1, None, 3, 4, 5])}), page_size=2
    )
    assert calls == [
        (1, 9, 5, 0, 0, "1 2"),
        (1, 9, 5, 2, 1, "3 4"),
        (1, 9, 5, 4, 8, "5"),
    ]


@pytest.mark.usefixtures("large_scale_plans", "many_slices")
def test_large_group_is_passed_in_order_to_single_call(spark):
    n_events = callbacks.EVENTS_PER_PAGE + 1
    events = spark.range(n_events).selectExpr(
        "id", "timestamp_seconds(id) AS event_time", "1L AS group_no", "1 AS weight"
    )
    (call,) = get_expected_calls(events, create_df(spark, [(1, 9)], GROUP_TOTALS))
    assert call == (1, 9, n_events, 0, 0, " ".join(map(str, range(n_events))))


def test_group_callback_can_leave_batches_unconsumed(spark):
    def take_first_event(group, batches):
        yield pa.Table.from_batches([next(batches)])[:1]

    events, totals = groups(spark, {1: (1, [1] * 5), 2: (2, [1] * 3)})
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        first_events = callbacks.apply_per_group(
            events, totals, take_first_event, EVENTS
        )
        assert collect_column(first_events, "id") == [1, 6]


@pytest.mark.parametrize("page_size", [7, 100])
@pytest.mark.usefixtures("large_scale_plans", "many_slices")
def test_carry_forward_rounding_is_independent_of_page_size(spark, page_size):
    events, totals = groups(spark, {1: ("0.20", [1] * 60)})
    payouts = callbacks.apply_per_page(
        events, totals, carry_rounding_forward, PAYOUTS_SCHEMA, page_size
    )
    assert collect_column(payouts, "value") == ["0.00", "0.01", "0.00"] * 20
    assert collect_column(payouts, "position") == list(range(1, 61))


def test_callback_column_order_and_types_can_vary_by_group(spark):
    def get_group_size(group, _):
        size = pa.array(
            [group.n_events], pa.int8() if group.group_no == 2 else pa.int64()
        )
        result = pa.table({"group_no": [group.group_no], "n": size, "unused": ["x"]})
        return result.select(["n", "group_no"]) if group.group_no == 3 else result

    events, totals = groups(
        spark, {group_no: (1, [1] * group_no) for group_no in range(1, 6)}
    )
    schema = StructType.fromDDL("group_no LONG, n INT")
    sizes = callbacks.apply_per_page(events, totals, get_group_size, schema)
    assert sorted(collect_rows(sizes)) == [
        (group_no, group_no) for group_no in range(1, 6)
    ]


def test_payouts_stay_exact_when_cents_exceed_int64(spark):
    weights = ["100000000000", None, "-99999999999.9999"]
    events, totals = groups(spark, {1: ("1000000", weights)})
    payouts = callbacks.apply_per_page(
        events, totals, carry_rounding_forward, PAYOUTS_SCHEMA
    )
    assert collect_column(payouts, "value") == [
        f"{10**21}.00",
        None,
        f"{10**6 - 10**21}.00",
    ]


def test_group_callback_can_return_empty_table(spark):
    events, totals = groups(spark, {1: (1, [1])})
    result = callbacks.apply_per_group(
        events, totals, lambda *_: [pa.table({})], ALLOCATION
    )
    assert result.columns == ALLOCATION.names
    assert result.isEmpty()


def test_monthly_accruals_match_hand_computed_values():
    employees = [
        (1, "", "post", "1000.20"),
        (2, "", None, "-2.40"),
        (3, "", "post", None),
    ]
    (batch,) = create_arrow_table(
        [*employees, (4, "", "post", "0.19")], EMPLOYEES
    ).to_batches()
    accruals = monthly_accruals(batch, {"post": Decimal("2.50")}).to_pydict()
    assert accruals["employee_no"] == [1] * 12 + [2] * 12
    assert accruals["month"] == [*range(1, 13)] * 2
    # 2.5% of 1000.20 is 25.005, rounded to 25.01, and the default 1.25% of -2.40 is -0.03.
    expected_first = (
        "2.08 4.17 6.25 8.34 10.42 12.51 14.59 16.67 18.76 20.84 22.93 25.01"
    )
    expected_second = (
        "0.00 -0.01 -0.01 -0.01 -0.01 -0.02 -0.02 -0.02 -0.02 -0.03 -0.03 -0.03"
    )
    assert (
        list(map(str, accruals["accrued"]))
        == f"{expected_first} {expected_second}".split()
    )


def test_flat_map_rows_expands_rows_using_broadcast_lookup(spark):
    prices = create_df(spark, [("a", "1.50")], "item STRING, price DECIMAL(4,2)")
    lookup = callbacks.broadcast_lookup(prices, "item", "price")

    def expand_order(order):
        return [
            {"item": order["item"], "price": lookup.value.get(order["item"])}
        ] * order["n"]

    orders = create_df(spark, [("a", 2), ("b", 1), ("c", 0)], "item STRING, n INT")
    expanded = callbacks.flat_map_rows(orders, expand_order, prices.schema)
    assert collect_rows(expanded) == [
        ("a", Decimal("1.50")),
        ("a", Decimal("1.50")),
        ("b", None),
    ]


def test_broadcast_lookup_rejects_table_over_row_limit(spark):
    oversized_df = spark.range(callbacks.MAX_BROADCAST_LOOKUP_ROWS + 1).selectExpr(
        "id", "id AS value"
    )
    with pytest.raises(DataQualityError, match="join this one instead"):
        callbacks.broadcast_lookup(oversized_df, "id", "value")
