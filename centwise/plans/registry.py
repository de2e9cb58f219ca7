"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from centwise.plans import (
    allocation,
    bonuses,
    changes,
    custom_functions,
    deliveries,
    estimates,
    exports,
    streams,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    allocation,
    custom_functions,
    deliveries,
    changes,
    exports,
    bonuses,
    words,
    streams,
    estimates,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
