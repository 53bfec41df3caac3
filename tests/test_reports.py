"""Tests for cleaning and reports: boundary values, intentional rule differences, and sort order."""

import re
from datetime import date
from decimal import Decimal

import pytest

from cartflow.plans import reports, shoppers, summaries, trends
from cartflow.plans.cleaning import clean_carts, get_shopper_carts
from cartflow.schemas import MAIN
from tests.support import cart, frame, get_physical_plan, values


@pytest.fixture
def stored(spark):
    """Return a factory for main-table DataFrames with one cart per dict of field overrides and IDs starting at 0."""
    return lambda *overrides: frame(
        spark, MAIN.columns, [cart(n, **fields) for n, fields in enumerate(overrides)]
    )


def collect_column(df, column):
    return [row[column] for row in df.collect()]


@pytest.mark.parametrize(
    ("field", "column", "cases"),
    [
        (
            "user_age",
            "user_age",
            {24.4: 24, 24.5: 25, -0.5: -1, 1e12: None, float("nan"): None, None: None},
        ),
        (
            "user_name",
            "user_name",
            {
                None: "Guest User",
                "UNKNOWN": "Guest User",
                " Unknown": " Unknown",
                "": "",
            },
        ),
        (
            "time",
            "is_weekend",
            {"2024-01-06": True, "2024-01-07": True, "2024-01-08": False},
        ),
        (
            "time",
            "transaction_date",
            {"2025-01-31 23:59:59.999999": date(2025, 1, 31), None: date(2025, 3, 4)},
        ),
        ("product_count", "has_valid_data", {None: False, 0: False, 1: True}),
        ("user_age", "data_quality_score", {None: 80, 1e12: 100}),
        ("abandoned", "abandonment_category", {None: "Completed Cart", True: "Other"}),
    ],
)
def test_cleaning_handles_boundary_values(stored, field, column, cases):
    cleaned_df = clean_carts(stored(*({field: value} for value in cases)))
    assert values(cleaned_df, "cart_id", column) == list(enumerate(cases.values()))


def test_only_executive_summary_splits_revenue_by_outcome(stored):
    revenue_fields = {"revenue": 1, "potential_revenue": 10}
    cleaned_df = clean_carts(
        stored(revenue_fields, revenue_fields | {"abandoned": True})
    )
    assert values(
        reports.executive_summary(cleaned_df), "total_revenue", "lost_revenue"
    ) == [(1, 10)]
    assert values(
        summaries.daily_summary(cleaned_df), "total_revenue", "lost_revenue"
    ) == [(2, 10)]
    assert values(
        reports.device_performance(cleaned_df), "total_revenue", "lost_revenue"
    ) == [(2, 20)]


def test_reason_breakdown_includes_invalid_carts_and_excludes_other_category(stored):
    reasons = [("price", 0), ("price", 5), ("browsing", 9), ("no idea", 9)]
    overrides = [
        {"abandoned": True, "abandonment_reason": reason, "cart_value": value}
        for reason, value in reasons
    ]
    breakdown_df = reports.abandonment_reason_breakdown(clean_carts(stored(*overrides)))
    assert collect_column(breakdown_df, "abandonment_category") == [
        "Just Browsing",
        "Price/Cost Related",
    ]
    assert collect_column(breakdown_df, "percentage") == [
        Decimal("33.33"),
        Decimal("66.67"),
    ]


def test_size_and_duration_buckets_use_custom_sort_order(stored):
    sizes = ["Extra Large", "medium", None, "Large", "Small"]
    by_size_df = reports.cart_size_analysis(
        clean_carts(stored(*({"cart_size_category": size} for size in sizes)))
    )
    assert collect_column(by_size_df, "cart_size_category") == [
        "Unknown",
        "Small",
        "medium",
        "Large",
        "Extra Large",
    ]

    sessions_df = stored(
        *({"session_duration_minutes": minutes} for minutes in (None, 30, 6, 5))
    )
    by_duration_df = reports.session_duration_impact(clean_carts(sessions_df))
    assert collect_column(by_duration_df, "session_duration_range") == [
        "0-5 mins",
        "6-15 mins",
        "16-30 mins",
        "30+ mins",
    ]


def test_recovery_segments_are_sorted_by_descending_priority(stored):
    carts = [("price", 1000), ("price", 2000), ("account", 5000)]
    overrides = [
        {"abandoned": True, "abandonment_reason": reason, "cart_value": value}
        for reason, value in carts
    ]
    segments_df = reports.revenue_recovery_opportunities(
        clean_carts(stored(*overrides))
    )
    assert collect_column(segments_df, "priority_score") == [
        Decimal("12.80"),
        Decimal("5.10"),
    ]
    assert collect_column(segments_df, "estimated_25pct_recovery") == [1250, 750]


def test_cart_recovery_requires_later_purchase_within_one_week(stored):
    purchase_times = [
        "2025-03-03 10:00",
        "2025-03-10 10:00",
        "2025-03-10 10:00:00.000001",
    ]
    abandoned_carts = [{"user_id": user_id, "abandoned": True} for user_id in range(3)]
    completed_carts = [
        {"user_id": user_id, "time": time}
        for user_id, time in enumerate(purchase_times)
    ]
    recovery_df = shoppers.abandoned_cart_recovery(
        get_shopper_carts(stored(*abandoned_carts, *completed_carts))
    )
    assert values(recovery_df, "cart_id", "recovery_cart_id") == [
        (0, None),
        (1, 4),
        (2, None),
    ]


def test_cube_partition_count_scales_with_user_count(spark, configure):
    configure("spark.cartflow.taskRows", 32)
    for num_partitions in (
        spark.sparkContext.defaultParallelism * factor for factor in (1, 3)
    ):
        carts_df = frame(
            spark, MAIN.columns, [cart(n, user_id=n) for n in range(2 * num_partitions)]
        )
        cube_df = trends.dashboard_cube(clean_carts(carts_df))
        assert re.search(
            rf"hashpartitioning\(user_id#\w+, {num_partitions}\), REPARTITION_BY_NUM",
            get_physical_plan(cube_df),
        )
        assert values(cube_df, "unique_users") == [2 * num_partitions] * 16
