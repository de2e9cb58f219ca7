"""Tests for the standard allocation: worked examples, edge cases and a brute-force comparison."""

from collections import Counter
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, reverse, size

from centwise import Layout, allocate
from centwise.errors import DataQualityError, SchemaMismatchError
from centwise.functions.money import PRECISION_SETTING
from centwise.operators import allocation_functions, audit, records
from centwise.operators.allocation import allocate_group, compute_unadjusted_shares
from centwise.operators.allocation_functions import allocate_by_function
from centwise.operators.allocation_methods import METHODS, compare_methods
from centwise.schemas import ALLOCATION, EVENTS, GROUP_TOTALS
from tests import brute_force, random_rows
from tests.comparison import collect_multiset, collect_rows
from tests.conftest import changed_settings
from tests.frames import minutes_after_noon, collect_column, create_df, groups

parametrize_methods = pytest.mark.parametrize("method", METHODS.values(), ids=METHODS)


def create_input_dfs(spark, events, totals):
    return create_df(spark, events, EVENTS), create_df(
        spark, totals.items(), GROUP_TOTALS
    )


@pytest.mark.parametrize(
    ("total", "weights", "values"),
    [
        pytest.param(
            "100", [1, 1, 1], ["33.34", "33.33", "33.33"], id="cent-to-the-earliest"
        ),
        pytest.param(
            "100", [1, 4, 1], ["16.67", "66.66", "16.67"], id="cent-from-the-largest"
        ),
        pytest.param(
            "-100", [1, 1, 1], ["-33.34", "-33.33", "-33.33"], id="negative-total"
        ),
        pytest.param("1", [1, -8, 1], ["-0.17", "1.34", "-0.17"], id="negative-weight"),
        pytest.param(
            "0.02", [1] * 4, ["-0.01", "0.01", "0.01", "0.01"], id="sign-flips"
        ),
        pytest.param(
            "0.01", [None, 1, 1, 1], [None, "0.01", "0.00", "0.00"], id="null-weight"
        ),
        pytest.param("5", [2, -2], [None, None], id="weights-cancel"),
        pytest.param(None, [1, 2], [None, None], id="no-total"),
        pytest.param("5", [], [], id="no-events"),
    ],
)
def test_worked_examples(spark, total, weights, values):
    assert (
        collect_column(allocate(*groups(spark, {1: (total, weights)})), "value")
        == values
    )


@parametrize_methods
@random_rows.large_example_settings
@given(events=random_rows.events, totals=random_rows.totals)
def test_every_method_matches_brute_force(spark, method, events, totals):
    assert collect_multiset(
        method(*create_input_dfs(spark, events, totals))
    ) == brute_force.allocation(events, totals)


@pytest.mark.usefixtures("large_scale_plans", "many_slices")
@random_rows.large_example_settings
@given(events=random_rows.events, totals=random_rows.totals)
def test_splitting_skewed_groups_preserves_results(spark, events, totals):
    assert collect_multiset(
        allocate(*create_input_dfs(spark, events, totals))
    ) == brute_force.allocation(events, totals)


@parametrize_methods
@pytest.mark.usefixtures("large_scale_plans")
def test_remainder_is_assigned_to_only_one_duplicate_row(spark, method):
    allocated = method(*create_input_dfs(spark, [(7, None, 1, 2)] * 300, {1: "100"}))
    assert Counter(collect_column(allocated, "value")) == {"0.33": 299, "1.33": 1}


def test_breaks_ties_by_time_then_id_then_weight_with_nulls_first(spark):
    events = [
        (1, minutes_after_noon(0), 1, 1),
        (2, None, 1, 1),
        (3, minutes_after_noon(-1), 1, 1),
    ]
    events += [
        (6, minutes_after_noon(0), 2, 1),
        (4, minutes_after_noon(0), 2, 1),
        (5, minutes_after_noon(0), 2, 1),
    ]
    events += [
        (7, minutes_after_noon(0), 3, "1.0001"),
        (7, minutes_after_noon(0), 3, "1.0000"),
        (7, minutes_after_noon(0), 3, "1.0002"),
    ]
    allocated = allocate(
        *create_input_dfs(spark, events, {1: 1, 2: 1, 3: 1}), keep_share=True
    )
    adjusted_events = allocated.where("value != share").select("id", "weight")
    assert sorted(collect_rows(adjusted_events)) == [(2, 1), (4, 1), (7, 1)]


@parametrize_methods
def test_empty_input_returns_empty_df_with_declared_schema(spark, method):
    allocated = method(*create_input_dfs(spark, [], {}))
    assert allocated.schema.simpleString() == ALLOCATION.simpleString()
    assert allocated.isEmpty()


def test_allocates_groups_larger_than_page_size(spark):
    events, totals = groups(
        spark, {1: ("10", [1, 2]), 2: ("10", [1, 1, 1]), 3: ("1", [3] * 7)}
    )
    assert collect_multiset(
        allocate_by_function(events, totals, page_size=3)
    ) == collect_multiset(allocate(events, totals))


def test_compare_methods_detects_faulty_callback_in_multi_page_group(
    spark, monkeypatch
):
    original_page_shares = allocation_functions.page_shares

    def corrupt_shares_after_first_page(group, events):
        factor = 2 if group.events_before else 1
        return original_page_shares(
            group._replace(total_weight=group.total_weight * factor), events
        )

    monkeypatch.setattr(
        allocation_functions, "page_shares", corrupt_shares_after_first_page
    )
    monkeypatch.setitem(METHODS, "function", partial(allocate_by_function, page_size=2))
    comparison = compare_methods(
        *groups(spark, {1: ("10", [1] * 5), 2: ("10", [1, 1])})
    )
    assert (
        dict(collect_rows(comparison.select("method", "n_unmatched")))["function"] == 4
    )


def test_remainder_is_assigned_when_first_page_has_only_null_weights(spark):
    events, totals = groups(spark, {1: ("1", [None, None, 1, 1, 1])})
    allocated = allocate_by_function(events, totals, page_size=2)
    assert collect_column(allocated, "value") == [None, None, "0.34", "0.33", "0.33"]


@pytest.mark.parametrize("method", ["windows", "joins"])
def test_rejects_precision_config_that_changes_rounding(spark, method):
    with changed_settings(spark, {PRECISION_SETTING: "false"}):
        with pytest.raises(SparkRuntimeException, match="rounded correctly only while"):
            METHODS[method](*groups(spark, {1: ("1", [1, 99])})).collect()


def test_allocation_with_custom_layout_preserves_input_columns(spark):
    flats = [("north", "a", 50, "x"), ("north", "b", 50, "y"), ("north", "c", 50, None)]
    flats = create_df(spark, flats, "house STRING, flat STRING, area INT, note STRING")
    bills = [("north", "200.0", "gas")]
    bills = create_df(spark, bills, "house STRING, cost DECIMAL(9,1), note STRING")
    allocated = allocate(
        flats, bills, Layout("house", "cost", "area", tie_break=("flat",))
    )
    assert allocated.columns == [*flats.columns, "value"]
    assert collect_column(allocated, "value", "flat") == ["66.66", "66.67", "66.67"]
    assert collect_column(allocated, "note", "flat") == ["x", "y", None]


def test_allocate_group_matches_filtered_full_allocation(spark):
    events, totals = groups(spark, {1: ("10", [1, 1, 1]), 2: ("7", [2, 4])})
    expected = allocate(events, totals).where("group_no = 2")
    assert collect_multiset(allocate_group(events, totals, 2)) == collect_multiset(
        expected
    )


def test_unadjusted_shares_need_not_sum_to_total(spark):
    assert (
        collect_column(
            compute_unadjusted_shares(*groups(spark, {1: ("100", [1, 1, 1])})), "share"
        )
        == ["33.33"] * 3
    )


@pytest.mark.parametrize("page_size", [1, 2, 1000])
def test_nested_record_allocation_is_independent_of_page_size(spark, page_size):
    events, totals = groups(spark, {1: ("1", [1, 1, None, 3, 1]), 2: (None, [1])})
    nested_records = records.nest_events(events, totals, page_size)
    reversed_records = nested_records.withColumn("events", reverse("events"))
    assert nested_records.agg(F.max(size("events"))).first()[0] == min(page_size, 5)
    assert collect_multiset(
        records.allocate_records(reversed_records)
    ) == collect_multiset(allocate(events, totals))


def test_validation_rejects_duplicate_groups(spark):
    events, totals = groups(spark, {1: ("10", [1])})
    with pytest.raises(DataQualityError, match=r"\(group_no\) is not unique"):
        allocate(events, totals.union(totals), validate=True)


def test_validation_rejects_duplicate_events(spark):
    events, totals = groups(spark, {1: ("10", [1])})
    assert allocate(events, totals, validate=True, event_key=["id"]).count() == 1
    with pytest.raises(DataQualityError, match=r"\(group_no, id\) is not unique"):
        allocate(events.union(events), totals, event_key=["id"])


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["id", "event_time", "group_no"], "missing columns"),
        (["id", "event_time", "group_no", "double(weight)"], "cast it to decimal"),
        (
            ["id", "event_time", "group_no", "cast(weight AS DECIMAL(16,5))"],
            "cast it to decimal",
        ),
        (["*", "1 AS Value"], "rename or drop"),
    ],
)
def test_invalid_event_schema_fails_fast(spark, columns, complaint):
    events, totals = groups(spark, {1: ("10", [1])})
    with pytest.raises(SchemaMismatchError, match=complaint):
        allocate(events.selectExpr(*columns), totals)


def test_audit_flags_remainder_just_over_ten_percent_of_share(spark):
    events, totals = groups(spark, {1: ("0.28", [1, 1, 1]), 2: ("0.31", [1, 1, 1])})
    flagged_events = audit.find_distorted_receivers(events, totals)
    assert collect_rows(flagged_events) == [
        (1, 3, 1, Decimal("0.09"), Decimal("0.10"), False)
    ]


def test_control_totals_reconcile_exactly(spark):
    events, totals = groups(
        spark, {1: (100, [1, 1, 1]), 2: (5, [0]), 3: (7, []), 4: (1, [1])}
    )
    totals = totals.where("group_no != 4")
    control_totals = audit.compute_control_totals(
        events, totals, allocate(events, totals, keep_share=True)
    )
    assert control_totals.first().asDict() == {
        "n_input_events": 5,
        "n_output_events": 4,
        "total_groups_value": 112,
        "first_pass_value": Decimal("99.99"),
        "total_rounding_error": Decimal("0.01"),
        "allocated_value": 100,
        "unallocated_value": 12,
    }


def test_control_totals_fail_on_one_cent_discrepancy(spark):
    events, totals = groups(spark, {1: ("100", [1, 1, 1])})
    unadjusted_shares = compute_unadjusted_shares(events, totals).withColumn(
        "value", col("share")
    )
    with pytest.raises(SparkRuntimeException, match="off by 0.01"):
        audit.compute_control_totals(events, totals, unadjusted_shares).select(
            "n_input_events"
        ).collect()
