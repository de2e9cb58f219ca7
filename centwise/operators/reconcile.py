"""Comparing and combining tables that have the same columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count_if,
    inline,
    lit,
    nullifzero,
    struct,
    zeroifnull,
)


def stack_tables(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """The rows of all ``tables``, matched by column name, behind a column naming their table."""
    labelled = [
        rows.select(lit(name).alias(label), "*") for name, rows in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def count_copies(**tables: DataFrame) -> DataFrame:
    """Each distinct row, with its copies in each table as ``n_<name>``; nulls are equal."""
    stacked = stack_tables(tables, "_table")
    copies = [count_if(col("_table") == name).alias(f"n_{name}") for name in tables]
    return stacked.groupBy(*stacked.drop("_table").columns).agg(*copies)


def differences(
    before: DataFrame, after: DataFrame, *, ignore_copies: bool = False
) -> DataFrame:
    """The distinct rows of which two tables hold different numbers, ``n_before`` and ``n_after``.

    One shuffle finds the differences in both directions. With ``ignore_copies``, a row only
    differs if one of the tables lacks it altogether.
    """
    differs = "n_before = 0 OR n_after = 0" if ignore_copies else "n_before != n_after"
    return count_copies(before=before, after=after).where(differs)


def agreement(tables: Mapping[str, DataFrame], label: str, amount: str) -> DataFrame:
    """One row for each of several tables that should be equal, from one shuffle of them all.

    It has the table's name under ``label``, its ``n_rows``, the sum of the column ``amount`` as
    ``<amount>_sum``, and ``n_unmatched``: how many of its rows some other table lacks.
    """
    in_all = array_min(array(*[f"n_{name}" for name in tables]))

    def figures(name: str) -> Column:
        copies = col(f"n_{name}")
        return struct(
            lit(name).alias(label),
            zeroifnull(F.sum(copies)).alias("n_rows"),
            F.sum(col(amount) * nullifzero(copies)).alias(f"{amount}_sum"),
            zeroifnull(F.sum(copies - in_all)).alias("n_unmatched"),
        )

    per_table = array(*[figures(name) for name in tables])
    return (
        count_copies(**tables).agg(per_table.alias("tables")).select(inline("tables"))
    )
