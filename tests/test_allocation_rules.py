"""Tests for largest-remainder and capped allocation against brute-force implementations."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from centwise.operators.allocation_rules import (
    allocate_capped,
    allocate_largest_remainder,
)
from centwise.schemas import EVENTS, GROUP_TOTALS
from tests import brute_force, random_rows
from tests.comparison import collect_multiset
from tests.frames import collect_column, create_df, groups


def test_remaining_cents_are_assigned_by_largest_remainder(spark):
    events, totals = groups(spark, {1: ("0.02", [1, 1, 1, 1]), 2: ("-1", [1, 2, 4])})
    values = collect_column(allocate_largest_remainder(events, totals), "value")
    assert values == ["0.01", "0.01", "0.00", "0.00", "-0.14", "-0.29", "-0.57"]


@pytest.mark.usefixtures("large_scale_plans", "many_slices")
@random_rows.large_example_settings
@given(events=random_rows.events, totals=random_rows.totals)
def test_largest_remainder_matches_brute_force(spark, events, totals):
    allocated = allocate_largest_remainder(
        create_df(spark, events, EVENTS), create_df(spark, totals.items(), GROUP_TOTALS)
    )
    positive_weight_events = [
        event for event in events if event[3] is not None and event[3] > 0
    ]
    non_null_totals = {
        group: total for group, total in totals.items() if total is not None
    }
    expected = brute_force.allocation(
        positive_weight_events, non_null_totals, brute_force.by_largest_remainders
    )
    assert collect_multiset(allocated) == expected


def test_redistributed_excess_can_push_another_event_over_cap(spark):
    allocated = allocate_capped(
        *groups(spark, {1: ("80", [1000, 20, 1, 1, 1, 1, 2, 2])})
    )
    assert collect_column(allocated, "value") == pytest.approx(
        [20, 20, 5, 5, 5, 5, 10, 10]
    )


@pytest.mark.parametrize("cap", [1, 1.5, 2, 50])
@random_rows.large_example_settings
@given(
    weights=st.lists(
        st.lists(random_rows.weights.map(abs).filter(bool), min_size=1, max_size=12),
        min_size=20,
        max_size=25,
    )
)
def test_capped_fractions_match_iterative_capping(spark, cap, weights):
    events, totals = groups(
        spark,
        {group: (1, group_weights) for group, group_weights in enumerate(weights)},
    )
    expected = [
        float(fraction)
        for group_weights in weights
        for fraction in brute_force.compute_capped_fractions(group_weights, cap)
    ]
    actual = collect_column(allocate_capped(events, totals, cap), "fraction")
    assert actual == pytest.approx(expected, rel=1e-12, abs=0)


def test_capped_allocation_deduplicates_events_keeping_max_weight(spark):
    events = create_df(
        spark, [(1, None, 1, 1), (1, None, 1, 3), (2, None, 1, 1)], EVENTS
    )
    allocated = allocate_capped(events, create_df(spark, [(1, 8)], GROUP_TOTALS))
    assert collect_column(allocated, "value") == pytest.approx([6, 2])


def test_rejects_cap_below_equal_share(spark):
    with pytest.raises(ValueError, match="cannot add up"):
        allocate_capped(*groups(spark, {1: (1, [1])}), cap=0.9)
