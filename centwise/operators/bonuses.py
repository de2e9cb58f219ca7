"""Compute yearly bonuses from gross pay and per-department rates.

``employees`` has ``employee_no``, ``name``, ``dept`` and ``yearly_gross_pay``. ``rates`` has one
row per ``dept`` with its ``rate`` in percent. Department names must match exactly to join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from centwise.functions.money import percent_of, round_significant, wide_weighted_share
from centwise.functions.words import normalize_name
from centwise.operators.allocation import Layout, with_values
from centwise.operators.grouped import GroupedRows
from centwise.operators.ordering import get_top_n_rows
from centwise.operators.skew import skew_aware_join
from centwise.schemas import MONEY, WIDE_MONEY

# The rates row used for unmatched departments, and the fallback rate if that row is missing.
DEFAULT_DEPT = "default"
DEFAULT_RATE = Decimal("1.25")
# Bonuses are rounded to this many significant digits for payment.
SIGNIFICANT_DIGITS = 2

_POOL_LAYOUT = Layout(
    "dept", total="pool", weight="yearly_gross_pay", tie_break=("employee_no",)
)


def with_rates(employees: DataFrame, rates: DataFrame) -> DataFrame:
    """Add each employee's ``rate`` and a ``used_default`` flag for departments without one."""
    is_default = col("dept") == DEFAULT_DEPT
    default_rate = coalesce(
        rates.where(is_default).select("rate").scalar(), lit(DEFAULT_RATE)
    )
    dept_rates = rates.where(~is_default).select("dept", "rate")
    return skew_aware_join(employees, dept_rates, ["dept"], "left").select(
        *employees.columns,
        coalesce("rate", default_rate).alias("rate"),
        isnull("rate").alias("used_default"),
    )


def with_bonuses(employees: DataFrame, rates: DataFrame) -> DataFrame:
    """Apply :func:`with_rates` and add ``bonus``, rounded to cents and null if the pay is null."""
    bonus = percent_of(col("yearly_gross_pay"), col("rate")).cast(MONEY)
    return with_rates(employees, rates).withColumn("bonus", bonus)


def cost_by_dept(employees: DataFrame, rates: DataFrame) -> DataFrame:
    """Sum pay and bonuses per department, rounding bonuses to cents and to significant digits."""
    rounded_bonus = round_significant(col("bonus"), SIGNIFICANT_DIGITS)
    costs = (
        _get_paid_employee_bonuses(employees, rates)
        .groupBy("dept", "rate")
        .agg(
            count("*").alias("n_employees"),
            F.sum("yearly_gross_pay").cast(WIDE_MONEY).alias("total_pay"),
            F.sum("bonus").cast(WIDE_MONEY).alias("cent_bonuses"),
            F.sum(rounded_bonus).alias("coarse_bonuses"),
        )
    )
    return costs.withColumn("difference", col("coarse_bonuses") - col("cent_bonuses"))


def find_unmatched_depts(employees: DataFrame, rates: DataFrame) -> DataFrame:
    """Return departments without a rate; ``likely_dept`` is a match ignoring case and spaces."""
    depts = employees.groupBy("dept").agg(
        count("*").alias("n_employees"),
        F.sum("yearly_gross_pay").cast(WIDE_MONEY).alias("total_pay"),
    )
    unmatched = depts.join(rates, "dept", "anti").withColumn(
        "spelling", normalize_name("dept")
    )
    dept_lookup = rates.groupBy(normalize_name("dept").alias("spelling")).agg(
        F.min("dept").alias("likely_dept")
    )
    return skew_aware_join(unmatched, dept_lookup, ["spelling"], "left").drop(
        "spelling"
    )


def allocate_pools(employees: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each department's ``pool`` from payroll and allocate it by pay (positive only)."""
    pay = col("yearly_gross_pay")
    payroll = col("payroll")
    shares = (
        GroupedRows.of(with_rates(employees.where(pay > 0), rates), "dept")
        .with_aggregates(payroll=F.sum(pay))
        .with_columns(pool=percent_of(payroll, col("rate")).cast(WIDE_MONEY))
        .with_columns(share=wide_weighted_share(col("pool"), pay, payroll))
    )
    allocated = with_values(shares, _POOL_LAYOUT, bonus="share")
    return allocated.select("employee_no", "dept", "pool", "bonus")


def get_top_bonuses(employees: DataFrame, rates: DataFrame, n: int = 10) -> DataFrame:
    """Return each department's top ``n`` bonuses by absolute amount, then by employee number."""
    sort_keys = [F.abs("bonus").desc(), "employee_no"]
    top_bonuses = get_top_n_rows(
        _get_paid_employee_bonuses(employees, rates), sort_keys, n, keys=["dept"]
    )
    return top_bonuses.select("dept", "position", "employee_no", "name", "bonus")


def split_into_instalments(
    employees: DataFrame, rates: DataFrame, n: int = 4
) -> DataFrame:
    """Split each non-zero bonus into ``n`` equal instalments; the first absorbs the remainder."""
    if n < 1:
        raise ValueError(f"n must be at least 1, not {n}")
    bonus, instalment = col("bonus"), col("part")
    bonuses = (
        with_bonuses(employees, rates)
        .where(bonus != 0)
        .withColumn("part", F.round(bonus / n, 2))
    )
    amount = when(col("instalment_no") == 1, bonus - instalment * (n - 1)).otherwise(
        instalment
    )
    return bonuses.withColumn(
        "instalment_no", explode(sequence(lit(1), lit(n)))
    ).select("employee_no", "instalment_no", amount.cast(MONEY).alias("amount"))


def _get_paid_employee_bonuses(employees: DataFrame, rates: DataFrame) -> DataFrame:
    return with_bonuses(employees.where("yearly_gross_pay IS NOT NULL"), rates)
