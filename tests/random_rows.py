"""Hypothesis strategies biased towards ties, nulls, duplicates and boundary values."""

from decimal import Decimal

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st

from tests.frames import minutes_after_noon

_MAX_UNSCALED_VALUE = 10**16 - 1

# Each example triggers Spark jobs, so use a few large examples that each cover many cases.
large_example_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def decimals(places: int):
    unscaled_values = st.one_of(
        st.integers(-3, 12),
        st.integers(-(10**6), 10**6),
        st.integers(-_MAX_UNSCALED_VALUE, _MAX_UNSCALED_VALUE),
        st.sampled_from(
            [_MAX_UNSCALED_VALUE, _MAX_UNSCALED_VALUE - 1, -_MAX_UNSCALED_VALUE]
        ),
    )
    return unscaled_values.map(lambda value: Decimal(value).scaleb(-places))


amounts, weights = decimals(2), decimals(4)

_event_strategy = st.tuples(
    st.integers(0, 5),
    st.sampled_from([None, minutes_after_noon(0), minutes_after_noon(1)]),
    st.sampled_from([0] * 12 + [None, *range(1, 24)]),
    st.one_of(weights, st.none()),
)
# Group 0 is a hot key with about a third of the events. Groups 21 and above have no row in totals.
events = st.lists(_event_strategy, min_size=100, max_size=150).map(
    lambda rows: rows + rows[:20]
)
totals = st.fixed_dictionaries(
    {group: st.one_of(amounts, st.none()) for group in range(21)}
)
