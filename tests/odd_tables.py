"""Small synthetic input tables for edge-case testing.

Values are sampled from short lists of boundary cases, so nulls, ties, duplicates and key collisions are common.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from cartflow.schemas import (
    INPUT_SCHEMAS,
    STATUS_MERGED,
    RECORD_SCHEMA,
    STATUS_REFRESHED,
    RUN_LOG,
)
from tests.support import parse_timestamp, write_table

# A daylight-saving gap, the end of a month, and the last day on which a reminder can be due.
ANCHOR_TIMESTAMPS = [
    parse_timestamp("2025-03-09 02:00"),
    parse_timestamp("2025-03-31 23:30"),
    parse_timestamp("2025-06-30 00:00"),
]
TIME_OFFSETS = [timedelta(hours=hours) for hours in (0, 0, 0.5, 1, 2, 24, 168)]
TIME_JITTERS = [
    timedelta(microseconds=microseconds) for microseconds in (0, 0, 0, 1, -1)
]

AMOUNTS = [None, 0, -3.33, 0.01, 19.99, 19.99, 500, 500.01]
CATEGORIES = [
    None,
    "",
    "Unknown",
    "UNKNOWN",
    "Uncategorized",
    "tops",
    "Tops",
    " tops",
    "laptops",
    "vehicle",
]
VALUES_BY_COLUMN = {
    "user_id": [None, 7, 7, 7, 7, 7, 2**40, *range(8, 16)],
    "total_products": [None, 0, 1, 1, 2, 2, 3, 9],
    "total_quantity": [None, 0, 2, 6],
    "cart_value": AMOUNTS,
    "product_count": [None, 0, 1, 1, 5, 5, 6, 6],
    "avg_product_price": AMOUNTS,
    "user_name": [None, "", "unknown", " Unknown", "Zoë", "Zoe", "￮", "🛒"],
    "user_age": [None, -1.5, 24.4, 24.5, 44.5, 1e12],
    "user_gender": [None, "Unknown", "female", "Female"],
    "device_type": [
        None,
        "Unknown",
        "Mobile",
        "Mobile",
        "MOBILE",
        "Tablet ",
        "Desktop",
    ],
    "session_duration_minutes": [None, -1, 5, 6, 15, 30, 31],
    "abandoned": [None, False, True, True],
    "abandonment_reason": [
        None,
        "",
        "PRICE",
        "checkout cost",
        'my "account"\n',
        "browsing",
        "too slow",
    ],
    "cart_size_category": [None, "Small", "small", "Extra Large", "XL"],
    "primary_category": CATEGORIES,
    "revenue": AMOUNTS,
    "potential_revenue": AMOUNTS,
}
PRICES = [None, 0, 0.01, 99.99, 249.99]
DISCOUNTS = [None, 0, 12.5, 60, 100]
FILE_PATHS = [
    "enriched_carts_{}.json",
    "{}/enriched_carts_{:%Y%m%d_%H%M%S}.json",
    "{}/enriched_carts_20250230_100000.json",
    "a b/{}/enriched_carts_.json",
    "enriched_carts_{}.tmp",
]
STATUSES = [STATUS_MERGED, STATUS_REFRESHED, STATUS_MERGED.lower(), None]
NAMES = [None, "", "Ann", "x" * 60]
AGES = [None, 17, 130]


def write_edge_case_tables(
    spark: SparkSession, data_dir: Path, scale: int = 1, seed: int = 0
) -> None:
    """Write all input tables to ``data_dir``. A scale of 0 produces empty tables."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return choice(ANCHOR_TIMESTAMPS) + choice(TIME_OFFSETS) + choice(TIME_JITTERS)

    def random_record(**overrides) -> dict:
        sampled = {name: choice(choices) for name, choices in VALUES_BY_COLUMN.items()}
        return (
            sampled
            | {
                "cart_id": choice([None, 3, 3, *rng.sample(range(240), 5)]),
                "event_timestamp": random_timestamp(),
            }
            | overrides
        )

    def random_line_items() -> list | None:
        product_ids = [None, 1, 1, 2, *range(3, 30)]
        items = [
            {"id": choice(product_ids), "quantity": choice([None, -1, 0, 1, 5])}
            for _ in range(choice([0, 1, 2, 3, 6]))
        ]
        return choice([None, items, items, items])

    def random_raw_cart() -> dict:
        return random_record(
            cart_id=choice([3, *rng.sample(range(240), 3)]),
            products=random_line_items(),
            batch_time=random_timestamp(),
        )

    def serialize_with_corruption(content: object) -> str:
        text = json.dumps(content, default=lambda timestamp: timestamp.isoformat())
        return choice([text] * 8 + [text[:-2], ""])

    def random_landed_file(index: int) -> tuple:
        legacy_timestamp_fields = {
            "event_timestamp": None,
            "timestamp": random_timestamp(),
        }
        override_choices = [{}] * 20 + [
            {"revenue": "free"},
            {"user_gender": "x" * 21},
            legacy_timestamp_fields,
        ]
        records = [
            random_record(**choice(override_choices)) for _ in range(choice([0, 3, 8]))
        ]
        return (
            choice(FILE_PATHS).format(index, random_timestamp()),
            random_timestamp(),
            serialize_with_corruption(records),
        )

    def random_api_record(endpoint: str) -> dict:
        if endpoint == "products":
            return {
                "price": choice(PRICES),
                "discountPercentage": choice(DISCOUNTS),
                "category": choice(CATEGORIES),
            }
        if endpoint == "users":
            return {
                "firstName": choice(NAMES),
                "lastName": choice(NAMES),
                "age": choice([*AGES, "old"]),
            }
        return {
            "userId": choice(VALUES_BY_COLUMN["user_id"]),
            "products": random_line_items(),
            "abandoned": choice(VALUES_BY_COLUMN["abandoned"]),
        }

    def random_api_page(index: int) -> tuple:
        endpoint = choice(["products", "users", "carts"])
        records = [
            random_api_record(endpoint)
            | {"id": choice([None, *range(12)]), "hoursAgo": choice([None, 1])}
            for _ in range(6)
        ]
        return (
            index,
            endpoint,
            random_timestamp(),
            serialize_with_corruption({endpoint: records}),
        )

    def random_log_row(index: int) -> dict:
        counts = {
            name: choice([None, 5, 5, 9])
            for name, data_type in RUN_LOG.columns.items()
            if data_type == "bigint"
        }
        return counts | {
            "run_id": 3 * index,
            "run_time": random_timestamp(),
            "status": choice(STATUSES),
        }

    def generate_rows(count: int, row_factory) -> list:
        return [row_factory(index) for index in range(count * scale)]

    events = generate_rows(250, lambda _: random_record(batch_id=choice([None, 1, 2])))
    raw_carts = generate_rows(120, lambda _: random_raw_cart())
    tables = {
        "cart_events": generate_rows(
            500, lambda _: choice(events) | {"staging_load_date": random_timestamp()}
        ),
        "main_cart_events": generate_rows(
            200,
            lambda n: random_record(
                cart_id=n,
                first_loaded_at=random_timestamp(),
                last_updated_at=random_timestamp(),
            ),
        ),
        "old_main_cart_events": generate_rows(20, lambda n: random_record(cart_id=n)),
        "raw_carts": generate_rows(200, lambda _: choice(raw_carts)),
        "shop_products": generate_rows(
            40,
            lambda n: (
                n,
                n % 25,
                choice(PRICES),
                choice(DISCOUNTS),
                choice(CATEGORIES),
            ),
        ),
        "shop_users": generate_rows(
            20, lambda n: (n, n % 13, choice(NAMES), choice(NAMES), choice(AGES))
        ),
        "landed_files": generate_rows(30, random_landed_file),
        "api_payloads": generate_rows(30, random_api_page),
        "run_log": generate_rows(60, random_log_row),
    }
    for name, columns in (
        INPUT_SCHEMAS | {"old_main_cart_events": RECORD_SCHEMA}
    ).items():
        write_table(spark, data_dir, name, columns, tables[name])
