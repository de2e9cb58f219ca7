"""Three independent implementations of the standard allocation, which must match row for row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from centwise.operators.allocation import allocate
from centwise.operators.allocation_functions import allocate_by_function
from centwise.operators.allocation_joins import allocate_by_joins
from centwise.operators.reconcile import reconcile_tables
from centwise.schemas import EVENTS

# Each takes the events and the totals. The first is the fastest; the others cross-check it.
METHODS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "windows": allocate,
    "joins": allocate_by_joins,
    "function": allocate_by_function,
}


def compare_methods(events: DataFrame, totals: DataFrame) -> DataFrame:
    """Return per ``method`` the row count, total value and number of rows another method lacks."""
    events = events.select(*EVENTS.names)
    results = {name: method(events, totals) for name, method in METHODS.items()}
    return reconcile_tables(results, label="method", amount="value")
