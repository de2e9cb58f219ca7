"""Test money expressions against Python's exact arithmetic."""

import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from centwise.functions import money
from tests import brute_force
from tests.comparison import collect_rows
from tests.frames import create_df
from tests.random_rows import amounts, large_example_settings, weights

OPERANDS_SCHEMA = "total DECIMAL(16,2), weight DECIMAL(16,4), weight_sum DECIMAL(26,4)"
HIGH_PRECISION_CONTEXT = Context(prec=400)

parametrize_share_functions = pytest.mark.parametrize(
    "share", [money.weighted_share, money.wide_weighted_share]
)


def large_lists(strategy):
    return st.lists(strategy, min_size=200, max_size=250)


def evaluate_expression(spark, rows, schema, expression) -> list:
    operands_df = create_df(spark, rows, schema)
    return [
        row[0]
        for row in collect_rows(
            operands_df.select(expression(*map(col, operands_df.columns)))
        )
    ]


@parametrize_share_functions
@large_example_settings
@given(cases=large_lists(st.tuples(amounts, weights, weights)))
def test_share_matches_rounded_exact_fraction(spark, share, cases):
    expected = [
        brute_force.to_money(brute_force.compute_share(*case)) for case in cases
    ]
    assert evaluate_expression(spark, cases, OPERANDS_SCHEMA, share) == expected


@parametrize_share_functions
def test_share_is_rounded_to_seven_places_first(spark, share):
    cases = [
        (total, weight, 100)
        for total in ("0.01", "-0.01")
        for weight in ("49.9994", "49.9995")
    ]
    assert evaluate_expression(spark, cases, OPERANDS_SCHEMA, share) == [
        0,
        Decimal("0.01"),
        0,
        Decimal("-0.01"),
    ]


@parametrize_share_functions
def test_share_is_null_for_null_operand_or_zero_divisor(spark, share):
    cases = [(None, 1, 1), (1, None, 1), (1, 1, None), (1, 1, 0)]
    assert evaluate_expression(spark, cases, OPERANDS_SCHEMA, share) == [None] * 4


@large_example_settings
@given(
    numbers=large_lists(
        st.floats(-1e30, 1e30) | st.integers(-(10**9), 10**9).map(lambda n: n / 200)
    )
)
def test_floats_are_rounded_by_exact_binary_value(spark, numbers):
    numbers = [
        *numbers,
        2.675,
        0.125,
        0.375,
        -0.125,
        math.nextafter(0.125, 1),
        5e-324,
        2.0**53,
    ]
    expected = [
        Decimal(x).quantize(money.CENT, ROUND_HALF_EVEN, HIGH_PRECISION_CONTEXT)
        for x in numbers
    ]
    assert (
        evaluate_expression(spark, zip(numbers), "x DOUBLE", money.round_float_to_cents)
        == expected
    )


@pytest.mark.parametrize("digits", [1, 2, 5])
@large_example_settings
@given(numbers=large_lists(amounts))
def test_round_significant_rounds_half_to_even(spark, digits, numbers):
    numbers = [
        *numbers,
        *map(Decimal, ["1250", "1350", "625", "-845", "9.96", "0.07", "0"]),
    ]
    numbers += [Decimal("12500000000000.01"), Decimal("13499999999999.99")]
    actual = evaluate_expression(
        spark,
        zip(numbers),
        "x DECIMAL(16,2)",
        lambda x: money.round_significant(x, digits),
    )
    assert actual == [Context(prec=digits).create_decimal(number) for number in numbers]


def test_significant_digits_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        money.round_significant(lit(1), 0)


@large_example_settings
@given(cases=large_lists(st.tuples(amounts, st.decimals("-99.99", "99.99", places=2))))
def test_percent_of_rounds_half_away_from_zero(spark, cases):
    expected = [
        (pay * rate / 100).quantize(money.CENT, ROUND_HALF_UP) for pay, rate in cases
    ]
    assert (
        evaluate_expression(
            spark, cases, "x DECIMAL(16,2), y DECIMAL(4,2)", money.percent_of
        )
        == expected
    )


def test_abs_desc_sort_keys_order_values_beyond_float_precision(spark):
    numbers = [
        Decimal(f"-{10**25}.03"),
        Decimal(f"{10**25}.02"),
        Decimal(f"{10**25}.01"),
        -2,
        1,
        0,
    ]
    df = create_df(spark, zip(reversed(numbers)), "x DECIMAL(38,2)")
    assert collect_rows(df.orderBy(*money.abs_desc_sort_keys(col("x")))) == list(
        zip(numbers)
    )
