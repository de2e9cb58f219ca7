"""Money arithmetic that is exact to the cent, using built-in Spark expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    floor,
    greatest,
    length,
    lit,
    raise_error,
    signum,
    try_divide,
    typeof,
    when,
)

from centwise.schemas import MONEY, WEIGHT, WEIGHT_SUM, WIDE_MONEY

CENT = Decimal("0.01")
PRECISION_SETTING = "spark.sql.decimalOperations.allowPrecisionLoss"

# Below this magnitude, a decimal of scale 4 has at most 15 digits and maps to a distinct double.
_FLOAT_SAFE_LIMIT = 1e11


def to_cents(amount: Column) -> Column:
    """Convert an amount with up to 16 integer digits to cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(35,0)") * CENT).cast(WIDE_MONEY)


def weighted_share(total: Column, weight: Column, weight_sum: Column) -> Column:
    """Return ``total * weight / weight_sum``, rounded half away from zero to 7 places, then cents.

    The result is null if any operand is null or ``weight_sum`` is zero.
    """
    # For these decimal types, Spark rounds the quotient to exactly 7 decimal places.
    quotient = try_divide(
        total.cast(MONEY) * weight.cast(WEIGHT), weight_sum.cast(WEIGHT_SUM)
    )
    return _require_scale(quotient, 7).cast(WIDE_MONEY)


def wide_weighted_share(total: Column, weight: Column, weight_sum: Column) -> Column:
    """Slower variant of :func:`weighted_share` for operands that overflow the declared types."""
    # At this precision Spark gives the quotient scale 6, so multiply by 10 to keep a 7th place.
    scaled_share = try_divide(total.cast("decimal(30,2)") * 10 * weight, weight_sum)
    return (F.round(_require_scale(scaled_share, 6), 1) * Decimal("0.1")).cast(
        WIDE_MONEY
    )


def _require_scale(quotient: Column, scale: int) -> Column:
    """Fail unless the quotient has the given scale. The optimizer constant-folds this check."""
    has_expected_scale = typeof(quotient) == f"decimal(38,{scale})"
    error_message = f"shares are rounded correctly only while {PRECISION_SETTING} is true, its default"
    return when(has_expected_scale, quotient).otherwise(raise_error(error_message))


def abs_desc_sort_keys(number: Column) -> list[Column]:
    """Return two ascending sort keys that order decimals of scale <= 4 by descending magnitude.

    High-precision decimals are slow to compare, so they only break ties in the range where
    distinct values could map to the same double.
    """
    magnitude = F.abs(number.cast("double"))
    return [-magnitude, when(magnitude >= _FLOAT_SAFE_LIMIT, -F.abs(number))]


def float_share(total: Column, weight: Column, weight_sum: Column) -> Column:
    """Compute the weighted share using 64-bit floating-point arithmetic."""
    product = total.cast("double") * weight.cast("double")
    return round_float_to_cents(try_divide(product, weight_sum.cast("double")))


def round_float_to_cents(number: Column) -> Column:
    """Round a float's exact binary value to cents, ties to even, for magnitudes below 1e32.

    ``bround`` uses the shortest decimal representation, so it rounds 2.675 to 2.68 even though the
    stored value is 2.67499... This function splits the float at powers of two into parts with few
    enough significant bits that every floating-point operation on them is exact.
    """
    magnitude = F.abs(number)
    fraction = magnitude % 1.0
    low_part = magnitude % 2.0**-26
    high_part_cents = (fraction - low_part) * 100
    cents = floor(high_part_cents)
    midpoint_offset = (high_part_cents - cents - 0.5) + low_part * 100
    should_round_up = (midpoint_offset > 0) | (
        (midpoint_offset == 0) & (cents % 2 == 1)
    )
    integer_part = floor(magnitude / 2.0**52).cast("decimal(17,0)") * 2**52 + floor(
        magnitude % 2.0**52
    )
    total_cents = integer_part.cast("decimal(33,0)") * 100 + (
        cents + should_round_up.cast("long")
    )
    return from_cents(total_cents * signum(number).cast("int"))


def percent_of(amount: Column, rate: Column) -> Column:
    """Return ``rate`` percent of ``amount``, rounded half away from zero to cents."""
    return F.round(amount * rate * CENT, 2)


def round_significant(amount: Column, digits: int) -> Column:
    """Round an amount of up to 16 integer digits to ``digits`` significant digits, ties to even."""
    if digits < 1:
        raise ValueError(f"digits must be at least 1, not {digits}")
    cents = to_cents(amount).cast("decimal(18,0)")
    excess_digits = greatest(length(F.abs(cents).cast("string")) - digits, lit(0))
    rounding_unit = F.pow(lit(10), excess_digits).cast("long").cast("decimal(18,0)")
    return from_cents(bround(cents / rounding_unit) * rounding_unit)
