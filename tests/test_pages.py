"""Tests for parsing saved API pages. All pages, including the malformed ones, are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal

from cartflow.jobs.produce import build_initial_load_records
from cartflow.schemas import API_PAGE_SCHEMA
from cartflow.sources import pages
from tests.support import parse_timestamp, frame, land, values


def make_page(
    payload_id: int, endpoint: str, entries: list, fetched_at: str = "2025-06-23 10:00"
) -> tuple:
    return (
        payload_id,
        endpoint,
        fetched_at,
        json.dumps({endpoint: entries, "limit": 10}),
    )


def test_pages_without_a_valid_array_yield_no_entries(spark):
    bodies = [
        None,
        "",
        '{"products": [{"id": 1}, {"id"',
        '{"message": "busy"}',
        '{"products": []}',
        '[{"id": 1}]',
    ]
    bodies += [
        '{"products": {"id": 1}}',
        '{"Products": [{"id": 1}]}',
        '{"products": [{"id": 1}]} trailing',
    ]
    bodies += [
        '{"products": [{"id": 1}]}],"x":[1',
        '{"products": [{"id": 1}]}],"end":true} junk',
    ]
    rows = [
        (payload_id, "products", "2025-06-23", body)
        for payload_id, body in enumerate(bodies)
    ]
    assert pages.parse_product_entries(
        frame(spark, API_PAGE_SCHEMA, [*rows, make_page(99, "Products", [{"id": 1}])])
    ).isEmpty()


def test_duplicate_unused_json_key_is_ignored_in_new_session(spark):
    rows = [
        (
            1,
            "products",
            "2025-06-23",
            '{"products": [{"id": 1, "tag": 1, "tag": 2}, {"id": 2}]}',
        )
    ]
    assert values(
        pages.parse_product_entries(frame(spark.newSession(), API_PAGE_SCHEMA, rows)),
        "product_id",
    ) == [1, 2]


def test_hours_ago_is_not_truncated(spark):
    entries = [
        {"id": n, "hoursAgo": hours}
        for n, hours in enumerate([0.3333333333, 1e-9, 1_000_000, 5e7, 1e30])
    ]
    records_df = build_initial_load_records(
        frame(spark, API_PAGE_SCHEMA, [make_page(1, "carts", entries)])
    )
    assert values(records_df, "cart_id", "event_timestamp") == [
        (0, parse_timestamp("2025-06-23 09:40")),
        (1, parse_timestamp("2025-06-23 09:59:59.999996")),
        (2, parse_timestamp("2025-06-23 10:00") - timedelta(hours=1_000_000)),
        (3, None),
        (4, None),
    ]


def test_invalid_value_affects_only_its_own_field(spark):
    entries = [
        {
            "id": 1,
            "price": 10.005,
            "discountPercentage": 12.345,
            "category": "tops",
            "box": {"id": 9},
        },
        {"id": "2", "price": 1e9, "discountPercentage": 5, "category": 7},
        "not an object",
        {"id": 4, "price": 3},
    ]
    pages_df = frame(spark, API_PAGE_SCHEMA, [make_page(1, "products", entries)])
    products_df = pages.parse_product_entries(pages_df).drop("payload_id", "fetched_at")
    assert values(products_df) == [
        (1, 1, Decimal("10.01"), Decimal("12.35"), "tops", Decimal("8.773765")),
        (2, None, None, 5, "Unknown", 0),
        (3, None, None, None, "Unknown", 0),
        (4, 4, 3, None, "Unknown", 3),
    ]


def test_latest_user_entry_is_selected_without_merging_fields(spark):
    rows = [
        make_page(9, "users", [{"id": 1, "firstName": "Old", "age": 20}], "2025-06-22"),
        make_page(
            1, "users", [{"id": 1, "firstName": "Lower page"}, {"firstName": "No id"}]
        ),
        make_page(
            2,
            "users",
            [{"id": 1, "firstName": "Upper entry"}, {"id": 1, "firstName": "Last"}],
        ),
    ]
    assert values(
        pages.get_latest_users(frame(spark, API_PAGE_SCHEMA, rows)),
        "user_id",
        "first_name",
        "age",
        "entries",
    ) == [(1, "Last", None, 4)]


def test_carts_without_line_items_are_preserved(spark):
    carts = [
        {"id": 1, "products": [{"id": 5, "quantity": -1}, {"quantity": "two"}, None]}
    ]
    carts += [{"id": 2, "products": []}, {"id": 3, "products": "none"}, {}]
    lines_df = pages.parse_cart_lines(
        frame(spark, API_PAGE_SCHEMA, [make_page(1, "carts", carts)])
    )
    assert values(
        lines_df, "cart_position", "line_position", "cart_id", "product_id", "quantity"
    ) == [
        (1, 1, 1, 5, -1),
        (1, 2, 1, None, 0),
        (1, 3, 1, None, 0),
        (2, 0, 2, None, 0),
        (3, 0, 3, None, 0),
        (4, 0, None, None, 0),
    ]


def test_initial_load_uses_earliest_entries_and_backdates_carts(spark):
    line_items = [{"id": 5, "quantity": 2}]
    rows = [
        make_page(
            2,
            "products",
            [{"id": 5, "price": 10}, {"id": 5, "price": 20}],
            "2025-06-22",
        ),
        make_page(1, "products", [{"id": 5, "price": 30}]),
        make_page(
            3,
            "users",
            [{"id": 1, "firstName": "First"}, {"id": 1, "firstName": "Second"}],
        ),
        make_page(
            4,
            "carts",
            [{"id": 1, "userId": 1, "products": line_items, "hoursAgo": 25}, {"id": 2}],
            "2025-06-23 10:00:00.5",
        ),
    ]
    records_df = build_initial_load_records(frame(spark, API_PAGE_SCHEMA, rows))
    assert values(
        records_df, "cart_id", "cart_value", "user_name", "event_timestamp"
    ) == [
        (1, 20, "First", parse_timestamp("2025-06-22 09:00:00.5")),
        (2, 0, "Unknown", None),
    ]


def test_pages_can_be_read_from_files(spark, tmp_path):
    land(tmp_path, "products.json", '{"products": [{"id": 1}]}')
    land(tmp_path, "later/products_2.json", '{"products": [{"id": 2}]}')
    land(tmp_path, "users.json", '{"users": [{"id": 3}]}')
    pages_df = pages.read_page_files(spark, str(tmp_path))
    assert dict(pages_df.dtypes) == API_PAGE_SCHEMA
    assert values(pages.parse_product_entries(pages_df), "product_id") == [1, 2]
