"""Test queries on small synthetic datasets against hand-calculated expected results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from cartflow.functions.rules import CATEGORY_GROUPS
from cartflow.queries.catalog import get_all_queries
from cartflow.schemas import INPUT_SCHEMAS, STATUS_MERGED, STATUS_REFRESHED
from tests.support import parse_timestamp, cart, make_raw_cart, values, write_table

NOW = parse_timestamp("2025-07-01")
MONDAY = parse_timestamp("2025-03-03 10:00")
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes input tables from lists of rows and runs the named query."""

    def run_query(query_name: str, **tables: list):
        for table, rows in tables.items():
            write_table(spark, tmp_path, table, INPUT_SCHEMAS[table], rows)
        return get_all_queries()[query_name](spark, str(tmp_path))

    return run_query


def left(cart_id: int, event_time=MONDAY, **fields) -> dict:
    return cart(cart_id, event_time, abandoned=True, **fields)


def make_product_page(payload_id: int, fetched_at, *products: dict) -> tuple:
    return payload_id, "products", fetched_at, json.dumps({"products": products})


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("daily_trend", ["transaction_date"], False),
        ("hourly_performance", ["transaction_hour"], False),
        ("demographics_performance", ["age_group", "user_gender"], False),
        ("device_performance", ["total_revenue"], True),
        ("category_report", ["total_revenue"], True),
        ("revenue_by_cart_size", ["revenue"], True),
        ("abandonment_reason_breakdown", ["lost_revenue"], True),
        ("revenue_recovery_opportunities", ["priority_score"], True),
        ("recent_runs", ["run_id"], True),
    ],
)
def test_reports_are_sorted_in_display_order(run, name, columns, descending):
    shuffled_ids = [n * 7 % 23 for n in range(23)]
    reasons = ["price", "checkout", "browsing", "compare", "payment", "account"]
    carts = [
        cart(
            2 * n + abandoned,
            MONDAY + n * (DAY + HOUR),
            abandoned=abandoned,
            abandonment_reason=reasons[n % 6],
            cart_value=100 + n * 11 % 23 * 50,
            user_age=18.0 + 2 * n,
            primary_category=CATEGORY_GROUPS["Fashion & Beauty"][n % 13],
            **dict.fromkeys(
                ["user_gender", "device_type", "cart_size_category"], f"kind {n}"
            ),
        )
        for n in shuffled_ids
        for abandoned in (False, True)
    ]
    result = run(
        name, main_cart_events=carts, cart_events=carts, run_log=list(zip(shuffled_ids))
    )
    sort_keys = [[row[column] for column in columns] for row in result.collect()]
    assert len(sort_keys) >= 6 and sort_keys == sorted(sort_keys, reverse=descending)


def test_category_performance(run):
    carts = [
        cart(1, cart_value=10, total_products=1, session_duration_minutes=None),
        cart(
            2,
            cart_value="0.01",
            total_products=2,
            abandoned=None,
            session_duration_minutes=5,
        ),
        left(3, cart_value=30, total_products=2, revenue=1),
        left(4, primary_category="Groceries", avg_product_price=None),
        cart(5, cart_value=0),
    ]
    averages = Decimal("5.51"), Decimal("1.67"), Decimal("13.34"), Decimal("7.50")
    assert values(run("category_performance", main_cart_events=carts)) == [
        ("Groceries", "Groceries", 1, 0, 1, 100, 0, 10, 10, None, 1, None, 10, NOW),
        (
            "Groceries",
            "groceries",
            3,
            2,
            1,
            Decimal("33.33"),
            Decimal("11.01"),
            30,
            30,
            *averages,
            NOW,
        ),
    ]


def test_abandonment_analysis(run):
    carts = [
        left(
            1,
            abandonment_reason="High PRICE",
            cart_value=15,
            device_type="mobile",
            user_name="UNKNOWN",
        ),
        left(
            2,
            abandonment_reason="cost",
            potential_revenue=None,
            device_type=" Mobile",
            total_products=2,
        ),
        left(3, session_duration_minutes=None),
        cart(4, abandonment_reason="price"),
    ]
    assert values(run("abandonment_analysis", main_cart_events=carts)) == [
        ("Other", 1, Decimal("33.33"), 10, 10, 1, None, 0, 1, 0, 1, 0, NOW),
        (
            "Price/Cost Related",
            2,
            Decimal("66.67"),
            15,
            Decimal("7.50"),
            Decimal("1.50"),
            10,
            1,
            0,
            0,
            1,
            1,
            NOW,
        ),
    ]


def test_dashboard_cube(run):
    carts = [
        cart(1),
        left(2, device_type="Mobile", cart_value=5),
        cart(3, device_type="Mobile", user_id=None),
    ]
    metrics_by_device = {"Desktop": (1, 0, 0, 10, 0, 1), "Mobile": (2, 1, 50, 10, 5, 1)}
    metrics_by_device[None] = (3, 1, Decimal("33.33"), 20, 5, 1)
    assert {
        row[:4]: row[4:]
        for row in values(run("dashboard_cube", main_cart_events=carts))
    } == {
        (month, device, group, registered): metrics
        for device, metrics in metrics_by_device.items()
        for month in (date(2025, 3, 1), None)
        for group in ("Groceries", None)
        for registered in (True, None)
    }


def test_daily_revenue_gap_fills_missing_dates_across_years(run):
    carts = [
        cart(1, cart_value=30),
        left(2),
        left(3, MONDAY + 2 * DAY),
        cart(4, MONDAY + 3000 * DAY),
    ]
    daily_rows = values(run("daily_revenue_gap", main_cart_events=carts))
    assert [row[0] for row in daily_rows] == [
        MONDAY.date() + n * DAY for n in range(3001)
    ]
    assert [row[1:] for row in daily_rows] == [
        (30, 10, 40, 10, 25, 10),
        (0, 0, 0, 10, 25, 10),
        (0, 10, 10, 20, 40, 20),
        *[(0, 0, 0, 20, 40, 20)] * 4,
        *[(0, 0, 0, 10, 100, 20)] * 2,
        *[(0, 0, 0, 0, None, 20)] * 2991,
        (10, 0, 10, 0, 0, 20),
    ]


def test_abandonment_spike_alerts(run):
    """A 10% abandonment baseline over 100 carts gives a 100-cart day an alert threshold of 10 + 3 * 3."""
    daily_counts = [
        ("Desktop", 0, 10),
        ("Desktop", 28, 20),
        ("Mobile", 0, 10),
        ("Mobile", 1, 19),
        ("Mobile", 30, 99),
    ]
    carts = [
        cart(
            100 * index + n,
            MONDAY + day * DAY,
            device_type=device,
            abandoned=n < abandoned_count,
        )
        for index, (device, day, abandoned_count) in enumerate(daily_counts)
        for n in range(100)
    ]
    assert [
        row[1:]
        for row in values(run("abandonment_spike_alerts", main_cart_events=carts))
    ] == [
        ("Desktop", 100, 10, 0, None, None, False),
        ("Mobile", 100, 10, 0, None, None, False),
        ("Mobile", 100, 19, 100, 0.1, pytest.approx(19), False),
        ("Desktop", 100, 20, 100, 0.1, pytest.approx(19), True),
        ("Mobile", 100, 99, 0, None, None, False),
    ]


def test_batch_summary(run):
    rows = [
        left(9),
        cart(4),
        cart(4),
        cart(None, abandoned=None),
        cart(None, batch_id=2, abandoned=None, revenue=None),
    ]
    assert values(
        run("batch_summary", cart_events=[*rows, cart(1, batch_id=None)])
    ) == [
        (1, 4, 2, Decimal("33.3"), 30, 10, [4, 4, 9]),
        (2, 1, 0, None, 0, 0, []),
    ]


def test_dedup_by_batch(run):
    first_load = parse_timestamp("2025-06-01")
    second_load = parse_timestamp("2025-06-02")
    rows = [
        cart(1, cart_value=1),
        cart(1, None, staging_load_date=second_load),
        cart(None),
    ] + [cart(1, batch_id=None)] * 2
    columns = (
        "batch_id",
        "cart_id",
        "cart_value",
        "deliveries",
        "first_staged_at",
        "last_staged_at",
    )
    assert values(run("dedup_by_batch", cart_events=rows), *columns) == [
        (None, 1, 10, 2, first_load, first_load),
        (1, 1, 1, 2, first_load, second_load),
    ]


def test_upsert_change_feed(run):
    staged = [
        cart(1),
        left(2, MONDAY - HOUR),
        cart(3, None, user_name="test shopper"),
        cart(5, revenue=None),
    ]
    assert values(
        run(
            "upsert_change_feed",
            main_cart_events=[cart(n) for n in range(1, 5)],
            cart_events=staged,
        )
    ) == [
        (1, "unchanged", [], False, 0, 0),
        (
            2,
            "update",
            ["event_timestamp", "abandoned", "revenue", "potential_revenue"],
            True,
            -10,
            10,
        ),
        (3, "update", ["user_name", "event_timestamp"], True, 0, 0),
        (5, "insert", [], False, 0, 0),
    ]


def test_cart_version_history(run):
    timestamps = [MONDAY + n * HOUR for n in range(4)]
    staged = [
        left(1, timestamps[3]),
        cart(1, timestamps[1], abandoned=None),
        cart(1, timestamps[2]),
    ]
    staged += [cart(1, None), left(1, cart_value=7)]
    assert values(
        run("cart_version_history", main_cart_events=[cart(1)], cart_events=staged)
    ) == [
        (1, 1, timestamps[0], timestamps[1], 1, 7, True, "first"),
        (1, 2, timestamps[1], timestamps[2], 1, 10, False, "recovered"),
        (1, 3, timestamps[2], timestamps[3], 1, 10, False, "same"),
        (1, 4, timestamps[3], None, 1, 10, True, "lapsed"),
    ]


def test_cart_id_collisions(run):
    staged = [
        cart(1, MONDAY - HOUR, user_id=3, cart_value=4),
        cart(1, MONDAY - DAY, user_id=3, cart_value=99),
    ]
    staged += [cart(1, MONDAY + HOUR, user_id=2), cart(2, user_id=None)]
    staged += [cart(3, None, cart_value=None), cart(3, user_id=8)]
    assert values(
        run(
            "cart_id_collisions",
            main_cart_events=[cart(1), cart(2)],
            cart_events=staged,
        )
    ) == [
        (1, [1, 2, 3], True, 2, 14),
        (3, [1, 8], False, 8, 0),
    ]


def test_late_arrival_profile(run):
    load_time = parse_timestamp("2025-06-01")
    epsilon = timedelta(microseconds=1)
    delays = [-epsilon, 0 * HOUR, 2 * HOUR, 2 * HOUR + epsilon, DAY, DAY + epsilon]
    rows = [cart(n, load_time - delay) for n, delay in enumerate(delays)] + [
        cart(9, None)
    ]
    rows += [
        cart(1, ts, staging_load_date=load_time + DAY)
        for ts in (load_time - epsilon, load_time)
    ]
    assert values(run("late_arrival_profile", cart_events=rows)) == [
        (date(2025, 6, 1), 7, 1, 1, 2, 2, 1, 0, 1440),
        (date(2025, 6, 2), 2, 0, 0, 0, 1, 1, 1, 1440),
    ]


def test_run_log_audit(run):
    def make_refresh_row(run_id: int, cleaned_rows: int) -> dict:
        return {
            "run_id": run_id,
            "status": STATUS_REFRESHED,
            "cleaned_rows": cleaned_rows,
        }

    def make_merge_row(run_id: int, minutes: float, *counts: int | None) -> tuple:
        return (
            run_id,
            MONDAY + timedelta(minutes=minutes),
            *counts,
            None,
            None,
            None,
            None,
            STATUS_MERGED,
        )

    log = [
        make_merge_row(1, 0, 10, 100, 104, 7),
        make_refresh_row(2, 104),
        make_refresh_row(3, 1),
        make_merge_row(5, 60.9, 5, 103, 103, None),
    ]
    assert values(
        run(
            "run_log_audit",
            run_log=[
                *log,
                make_merge_row(6, 120, 2, 103, 105, 2),
                make_refresh_row(9, 104),
            ],
        )
    ) == [
        (1, 2, 4, 3, 3, None, None, "ok"),
        (5, None, 0, None, None, 1, 60, "no_refresh"),
        (6, 9, 2, 0, 0, 0, 59, "count_mismatch"),
    ]


def test_staging_rule_violations(run):
    rows = [
        cart(None),
        cart(None, None),
        cart(1, product_count=2),
        cart(1, total_products=None, total_quantity=None),
    ]
    rows += [
        cart(2, abandonment_reason="price"),
        cart(3, abandoned=None, abandonment_reason="price", revenue=3),
    ]
    counts = {
        "null_key": 2,
        "repeated_key": 2,
        "no_event_time": 1,
        "not_valid": 1,
        "reason_on_completed": 1,
    }
    counts |= {"count_above_quantity": 1, "revenue_split": 1}
    result = run("staging_rule_violations", cart_events=[*rows, left(4, revenue=1)])
    assert values(result) == sorted((rule, count, 7) for rule, count in counts.items())


def test_backfill_cart_prices(run):
    pages = [
        make_product_page(1, MONDAY, {"id": 1, "price": 99}),
        make_product_page(
            2,
            MONDAY,
            {"id": 1, "price": 98},
            {"id": 1, "price": 0.05, "discountPercentage": 50},
        ),
        make_product_page(
            3, MONDAY + HOUR, {"id": 1, "price": None}, {"id": 2, "price": 7}
        ),
    ]
    carts = [
        make_raw_cart(n, (1, 3), (2, 1), (None, 1), batch_time=MONDAY + (n - 1) * HOUR)
        for n in range(3)
    ]
    result = run(
        "backfill_cart_prices",
        api_payloads=pages,
        raw_carts=[*carts, carts[2], make_raw_cart(3, products=None)],
    )
    expected = [
        (0, 0, 3, 0),
        (1, 1, 2, Decimal("0.08")),
        (2, 2, 1, 7),
        (2, 2, 1, 7),
        (3, 0, 0, 0),
    ]
    assert values(result.drop("batch_time")) == expected


def test_top_lost_products(run):
    catalog = [(n, n, 10, 50, "tops") for n in range(12)] + [
        (12, 12, 3, 0, None),
        (13, 13, 3, 0, "beauty"),
    ]
    carts = [
        make_raw_cart(
            1, *((n, 1) for n in range(13)), (11, 2), (99, 1), abandoned=True
        ),
        make_raw_cart(2, (0, 4), (13, 1)),
    ]
    assert values(run("top_lost_products", shop_products=catalog, raw_carts=carts)) == [
        ("Unknown", 1, 12, 1, 1, 3),
        ("tops", 1, 11, 3, 3, 15),
        ("tops", 2, 0, 5, 1, 5),
        *(("tops", n + 2, n, 1, 1, 5) for n in range(1, 9)),
    ]


def test_user_cart_profile(run):
    carts = [
        left(1),
        cart(2),
        left(3, device_type=None),
        cart(4, cart_value=0),
        left(5, None, device_type=None),
    ]
    assert values(
        run(
            "user_cart_profile",
            main_cart_events=[*carts, cart(6, user_id=2), cart(7, user_id=None)],
        )
    ) == [
        (1, 4, 3, 10, 30, MONDAY, parse_timestamp("2025-03-04"), "Desktop", 2),
        (2, 1, 0, 10, 0, MONDAY, MONDAY, "Desktop", 0),
    ]


def test_recovery_contact_list(run):
    carts = [
        left(1),
        cart(2),
        left(3, cart_value=5),
        left(4, abandonment_reason="just browsing"),
    ]
    carts += [
        left(5, user_id=2),
        cart(6, user_id=2),
        left(7, user_id=3, user_name="Unknown"),
    ]
    result = run("recovery_contact_list", main_cart_events=carts).drop(
        "recommended_action"
    )
    assert values(result) == [(1, 4, "Test Shopper", MONDAY, "Just Browsing", 2, 15)]


def test_weekly_cohort_conversion(run):
    carts = [left(1), cart(2, MONDAY + 6 * DAY), left(3, MONDAY + 6 * DAY, user_id=2)]
    carts += [
        cart(4, MONDAY + 14 * DAY, user_id=2, cart_value=7),
        cart(5, MONDAY - DAY, user_id=3, revenue=None),
    ]
    assert values(run("weekly_cohort_conversion", main_cart_events=carts)) == [
        (date(2025, 2, 24), False, 0, 1, 1, 1, 0),
        (date(2025, 3, 3), True, 0, 2, 2, 1, 10),
        (date(2025, 3, 3), True, 2, 2, 1, 1, 7),
    ]


def test_product_price_history_ignores_null_prices(run):
    pages = [
        make_product_page(n, MONDAY + n * HOUR, {"id": 1, "price": price})
        for n, price in enumerate([10, None, 10, 8])
    ]
    assert values(run("product_price_history", api_payloads=pages)) == [
        (1, MONDAY, MONDAY + 3 * HOUR, 10, None),
        (1, MONDAY + 3 * HOUR, None, 8, -2),
    ]


def test_batch_delivery_calendar_counts_missed_hours_during_ongoing_outage(run):
    files = [
        (f"enriched_carts_20250627_{hour}0000.json", "2025-06-27 23:30", "[]")
        for hour in (20, 22, 23)
    ]
    assert values(
        run(
            "batch_delivery_calendar",
            landed_files=[*files, ("data.json", "2025-06-29", "[]")],
        )
    ) == [
        (date(2025, 6, 27), 3, 4, 1, 1),
        *((date(2025, 6, day), 0, 24, 24, 0) for day in (28, 29, 30)),
    ]


def test_carts_in_open_recovery_window_are_not_counted_as_lost(run):
    carts = [
        left(1),
        cart(2, MONDAY + DAY, cart_value=4),
        left(3, user_id=2),
        left(4, MONDAY + 7 * DAY, user_id=3),
    ]
    assert values(run("observed_recovery_rates", main_cart_events=carts)) == [
        ("Other", 2, 1, 1, 20, 4, 20, 25)
    ]
    assert values(run("cross_device_recovery")) == [
        ("Desktop", None, 1, 1, 50, 10),
        ("Desktop", "Desktop", 1, 0, 50, 10),
    ]


def test_resent_batch_files_counts_duplicate_records_only_for_accepted_files(run):
    bodies = {
        "enriched_carts_1.json": "[{}, {}]",
        "enriched_carts_2.json": '[{"cart_id": "x"}]',
    }
    files = [
        (f"{folder}/{name}", MONDAY, body)
        for name, body in bodies.items()
        for folder in "abc"
    ]
    result = run(
        "resent_batch_files",
        landed_files=[*files, ("enriched_carts_1.json", MONDAY, "[]")],
    )
    assert values(result, "first_path", "copies", "verdict", "repeated_records") == [
        ("a/enriched_carts_1.json", 3, "accepted", 4),
        ("a/enriched_carts_2.json", 3, "bad_values", 0),
    ]


def test_hourly_load_restart(run):
    valid_fields = {"cart_value": 5, "product_count": 1, "total_products": 1}
    files = [
        (
            "enriched_carts_1.json",
            "2025-05-14",
            json.dumps([{"cart_id": 2} | valid_fields, {"cart_id": None}]),
        ),
        (
            "enriched_carts_2.json",
            "2025-05-15",
            json.dumps([{"cart_id": 3, "abandoned": True} | valid_fields] * 2),
        ),
    ]
    result = run(
        "hourly_load_restart",
        landed_files=files,
        main_cart_events=[cart(1)],
        run_log=[(40,)],
    )
    assert values(result.drop("message")) == [
        (
            41,
            parse_timestamp("2025-05-15"),
            2,
            1,
            2,
            1,
            None,
            None,
            None,
            None,
            STATUS_MERGED,
        ),
        (
            42,
            parse_timestamp("2025-05-15"),
            None,
            None,
            None,
            None,
            2,
            2,
            2,
            0,
            STATUS_REFRESHED,
        ),
        (43, NOW, 4, 2, 3, 2, None, None, None, None, STATUS_MERGED),
        (44, NOW, None, None, None, None, 3, 3, 2, 1, STATUS_REFRESHED),
    ]


def test_setup_warehouse_tables(run):
    metadata_df = run(
        "setup_warehouse_tables", main_cart_events=[cart(1), cart(2)], run_log=[(1,)]
    )
    assert values(metadata_df.groupBy("table_name", "table_rows").max("ordinal")) == [
        ("abandonment_analysis", 0, 13),
        ("cart_events", 0, 20),
        ("category_performance", 0, 14),
        ("cleaned_carts", 0, 29),
        ("daily_summary", 0, 17),
        ("main_cart_events", 2, 21),
        ("run_log", 1, 12),
    ]
    assert ("daily_summary", "abandonment_rate", 5, "decimal(5,2)", 0) in values(
        metadata_df
    )
