"""Monthly bonus accruals, vectorized over Arrow batches of employees."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from centwise.functions.money import CENT
from centwise.operators.bonuses import DEFAULT_DEPT, DEFAULT_RATE
from centwise.schemas import MONEY

MONTHS = 12
ACCRUALS_SCHEMA = StructType(
    [
        StructField("employee_no", LongType()),
        StructField("month", IntegerType()),
        StructField("accrued", MONEY),
    ]
)


def monthly_accruals(
    employees: pa.RecordBatch, rates: Mapping[str, Decimal]
) -> pa.Table:
    """Return the straight-line year-to-date accrual per month for each employee with a bonus."""
    rate_indices = pc.index_in(employees["dept"], pa.array(rates.keys(), pa.string()))
    all_rates = pa.array([*rates.values(), rates.get(DEFAULT_DEPT, DEFAULT_RATE)])
    rate = all_rates.take(rate_indices.fill_null(len(rates)))
    bonus = _round_to_cents(
        pc.multiply(pc.multiply(employees["yearly_gross_pay"], rate), CENT)
    )

    bonus_rows = pc.indices_nonzero(pc.not_equal(bonus, Decimal(0))).to_numpy()
    rows = np.repeat(bonus_rows, MONTHS)
    months = np.tile(np.arange(1, MONTHS + 1, dtype="i4"), len(bonus_rows))
    numerator = pc.multiply(
        bonus.take(rows), pa.array(months).cast(pa.decimal128(10, 0))
    )
    accrued = _round_to_cents(pc.divide(numerator, Decimal(MONTHS)))
    return pa.table(
        [employees["employee_no"].take(rows), months, accrued], ACCRUALS_SCHEMA.names
    )


def _round_to_cents(amounts: pa.Array) -> pa.Array:
    """Round half away from zero."""
    rounded = pc.round(amounts, MONEY.scale, round_mode="half_towards_infinity")
    return rounded.cast(pa.decimal128(MONEY.precision, MONEY.scale))
