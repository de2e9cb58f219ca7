"""Annual bonus calculation job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from centwise.functions.money import round_significant
from centwise.jobs.outcome import JobResult
from centwise.operators.bonuses import SIGNIFICANT_DIGITS, with_bonuses
from centwise.operators.validation import enforce_schema
from centwise.schemas import BONUSES


def run_bonuses(
    employees_df: DataFrame,
    rates_df: DataFrame,
    digits: int | None = SIGNIFICANT_DIGITS,
) -> JobResult:
    """Calculate employee bonuses, rounded to ``digits`` significant digits, or to cents if None.

    The output must not contain nulls, so employees without a name or pay are excluded and counted.
    """
    is_payable = isnotnull("name") & isnotnull("yearly_gross_pay")
    bonuses_df = with_bonuses(employees_df.where(is_payable), rates_df)
    if digits is not None:
        bonuses_df = bonuses_df.withColumn(
            "bonus", round_significant(col("bonus"), digits)
        )
    n_excluded = employees_df.where(~is_payable).count()
    return JobResult.logged(
        "bonuses", enforce_schema(bonuses_df, BONUSES), n_left_out=n_excluded
    )
