"""Tests for column expressions: exact decimal division, timezone-naive timestamps and business rules."""

import random
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cartflow.functions import rules, times
from cartflow.functions.numbers import percentage, rounded_divide
from tests.support import parse_timestamp, frame


def evaluate(spark, expression, inputs: list, *data_types: str) -> list:
    """Evaluate the expression for each input, using columns of the given types."""
    columns = {f"c{index}": data_type for index, data_type in enumerate(data_types)}
    df = frame(
        spark, columns, [row if isinstance(row, tuple) else (row,) for row in inputs]
    )
    return [
        result for (result,) in df.select(expression(*map(F.col, columns))).collect()
    ]


def assert_maps(spark, expression, cases: dict, *data_types: str) -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, list(cases), *data_types))) == cases
    )


def test_rounded_divide_avoids_double_rounding(spark):
    rng = random.Random(1)
    # The first quotient is just under half a cent, by a margin below the precision of Spark's built-in division.
    cases = [
        (Decimal("50000000000.00"), 10**13 + 1),
        (Decimal("0.05"), 10),
        (Decimal("-0.05"), 10),
        (1, -8),
    ]
    cases += [
        (Decimal(rng.randint(-(10**9), 10**9)) / 100, rng.randint(1, 400))
        for _ in range(500)
    ]

    def divide_half_up(dividend, divisor):
        cents = Fraction(dividend) * 100 / divisor
        return (
            Decimal(int(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1)) / 100
        )

    actual = evaluate(
        spark,
        lambda a, b: rounded_divide(a, b, "decimal(18,2)"),
        cases,
        "decimal(38,2)",
        "bigint",
    )
    assert actual == [divide_half_up(*case) for case in cases]


def test_percentage_is_null_on_zero_divisor_or_overflow(spark):
    cases = {
        (1, 3): Decimal("33.33"),
        (1, 800): Decimal("0.13"),
        (1, 0): None,
        (10, 1): None,
        (None, 1): None,
    }
    assert_maps(spark, percentage, cases, "bigint", "bigint")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamp_functions_ignore_session_timezone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)

    def truncate_and_format(timestamp):
        return F.struct(
            times.truncate_to_second(timestamp),
            times.truncate_to_interval(timestamp, timedelta(minutes=30)),
            times.format_file_timestamp(timestamp),
        )

    # This timestamp falls in New York's daylight-saving gap.
    (actual,) = evaluate(
        spark, truncate_and_format, ["2025-03-09 02:45:07.999999"], "timestamp_ntz"
    )
    assert tuple(actual) == (
        parse_timestamp("2025-03-09 02:45:07"),
        parse_timestamp("2025-03-09 02:30"),
        "20250309_024507",
    )


def test_whole_minutes_round_down(spark):
    cases = {
        "2025-01-01 00:00:59.999999": 0,
        "2025-01-01 00:01": 1,
        "2024-12-31 23:59:59.999999": -1,
    }
    start = times.timestamp_ntz_literal(parse_timestamp("2025-01-01"))
    assert_maps(
        spark,
        lambda timestamp: times.whole_minutes(timestamp - start),
        cases,
        "timestamp_ntz",
    )


def test_reason_category_uses_first_matching_rule(spark):
    cases = {
        "Shipping costs too much": "Price/Cost Related",
        "Extra cost at checkout": "Price/Cost Related",
        "CHECKOUT FAILED": "Checkout Issues",
        "uncomplicated": "Checkout Issues",
        "browsing to compare": "Just Browsing",
        "Will compare first": "Comparison Shopping",
        "Payment needs an account": "Security/Payment Concerns",
        "no\naccount": "Account Issues",
        "check-out": "Other",
        "": "Other",
        None: "Other",
    }
    assert_maps(spark, rules.reason_category, cases, "string")


def test_category_group_ignores_case_but_not_whitespace(spark):
    group_by_category = {
        category: group
        for group, categories in rules.CATEGORY_GROUPS.items()
        for category in categories
    }
    edge_cases = {
        "LAPTOPS": "Electronics",
        " laptops": "Other",
        "Uncategorized": "Other",
        "": "Other",
        "unknown": "Uncategorized",
        None: "Uncategorized",
    }
    assert len(group_by_category) == 23
    assert_maps(spark, rules.category_group, group_by_category | edge_cases, "string")


@pytest.mark.parametrize(
    ("bands", "cases"),
    [
        (
            rules.CART_SIZE_BANDS,
            {
                -1: "Small",
                99.996: "Small",
                100: "Medium",
                300: "Large",
                600: "Extra Large",
            },
        ),
        (
            rules.AGE_GROUPS,
            {3: "18-24", 24: "18-24", 25: "25-34", 34: "25-34", 44: "35-44", 45: "45+"},
        ),
        (
            rules.SESSION_DURATION_BANDS,
            {
                5: "0-5 mins",
                6: "6-15 mins",
                30: "16-30 mins",
                31: "30+ mins",
                None: "30+ mins",
            },
        ),
    ],
)
def test_band_boundaries(spark, bands, cases):
    assert_maps(
        spark, lambda value: rules.assign_band(value, bands), cases, "decimal(10,3)"
    )


def test_discounted_price_is_exact(spark):
    cases = {
        (19.99, 12.34): Decimal("17.523234"),
        (5, None): 5,
        (None, 10): 0,
        (5, 100): 0,
    }
    assert_maps(spark, rules.discounted_price, cases, "decimal(10,2)", "decimal(5,2)")
