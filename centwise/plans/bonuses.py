"""Bonus queries over the ``employees`` and ``bonus_rates`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centwise.jobs.bonuses import run_bonuses
from centwise.operators import bonuses
from centwise.sources.catalog import load_table


def employee_bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's payable bonus, rounded to two significant digits."""
    return run_bonuses(*_load_employees_and_rates(spark, data_dir)).rows


def employee_bonuses_to_cent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's bonus to the cent, with the applied rate and a default-rate flag."""
    return bonuses.with_bonuses(*_load_employees_and_rates(spark, data_dir)).drop(
        "yearly_gross_pay"
    )


def bonus_cost_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pay, bonuses and the net cost of bonus rounding by department."""
    return bonuses.cost_by_dept(*_load_employees_and_rates(spark, data_dir))


def default_rate_depts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departments that fall back to the default rate, each with its likely intended match."""
    return bonuses.find_unmatched_depts(*_load_employees_and_rates(spark, data_dir))


def bonus_pool_by_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each department's bonus pool to its employees by pay; shares sum to the pool."""
    return bonuses.allocate_pools(*_load_employees_and_rates(spark, data_dir))


def top_bonuses_per_dept(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` largest bonuses in each department."""
    return bonuses.get_top_bonuses(*_load_employees_and_rates(spark, data_dir), n)


def bonus_instalments(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Split each bonus into ``n`` instalments that sum to the full amount."""
    return bonuses.split_into_instalments(
        *_load_employees_and_rates(spark, data_dir), n
    )


def _load_employees_and_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "employees"), load_table(
        spark, data_dir, "bonus_rates"
    )
