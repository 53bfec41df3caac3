"""Tests for raw cart valuation, enrichment and JSON export."""

import json
import logging
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartflow.jobs.produce import export_hourly_batches
from cartflow.operators.assertions import DataError
from cartflow.operators.lookup import BROADCAST_SETTING
from cartflow.plans import enrichment
from cartflow.plans.deliveries import validate_files
from cartflow.schemas import (
    PRODUCT_FEED_SCHEMA,
    RAW_CART_SCHEMA,
    RECORD_SCHEMA,
    USER_FEED_SCHEMA,
)
from cartflow.sources import exports
from cartflow.sources.batches import (
    filter_valid_records,
    parse_batches,
    read_batch_files,
)
from tests.support import parse_timestamp, cart, frame, make_raw_cart, values


@pytest.fixture
def products(spark):
    feed = [
        (1, 1, 999, 0, "old"),
        (2, 1, 100, 0, "tops"),
        (3, 2, 249.99, 60, "beauty"),
        (4, 3, None, None, None),
        (5, 4, 0.01, 50, "tops"),
    ]
    return frame(spark, PRODUCT_FEED_SCHEMA, feed)


@pytest.fixture
def users(spark):
    feed = [
        (1, 1, "Old", "Name", 20, "male"),
        (2, 1, "Ann", "Lee", None, "female"),
        (3, 2, None, "Solo"),
        (4, 3),
    ]
    return frame(spark, USER_FEED_SCHEMA, feed)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_cart_valuation(spark, configure, products, broadcast_bytes):
    configure(BROADCAST_SETTING, broadcast_bytes)
    carts = [
        make_raw_cart(1, (2, 1)),
        make_raw_cart(2, (1, 5), (2, 0), (2, None), (99, 7), (None, 1)),
        make_raw_cart(3, (1, -1), (3, 1)),
        make_raw_cart(4, (4, 1)),
        make_raw_cart(4, (4, 1)),
        make_raw_cart(5),
        make_raw_cart(6, products=None),
    ]
    valuation_df = enrichment.with_cart_valuation(
        frame(spark, RAW_CART_SCHEMA, carts), enrichment.current_catalog(products)
    )
    columns = (
        "cart_id",
        "cart_value",
        "product_count",
        "avg_product_price",
        "cart_size_category",
        "primary_category",
    )
    assert values(valuation_df, *columns) == [
        (1, 100, 1, 100, "Small", "beauty"),
        (2, 500, 5, 100, "Large", "beauty"),
        (3, -100, 0, 0, "Small", "Unknown"),
        *[(4, Decimal("0.01"), 1, Decimal("0.01"), "Small", "tops")] * 2,
        (5, 0, 0, 0, "Small", "Unknown"),
        (6, 0, 0, 0, "Small", "Unknown"),
    ]


def test_risk_score_uses_unrounded_total_and_case_sensitive_device_type(
    spark, products
):
    carts = [
        make_raw_cart(1, (1, 5), device_type="mobile"),
        make_raw_cart(2, (1, 5), (4, 1), device_type="Mobile"),
        make_raw_cart(3),
    ]
    valuation_df = enrichment.with_cart_valuation(
        frame(spark, RAW_CART_SCHEMA, carts), enrichment.current_catalog(products)
    )
    assert values(
        enrichment.with_risk_score(valuation_df), "cart_id", "on_mobile", "risk_score"
    ) == [
        (1, False, Decimal("0.30")),
        (2, True, Decimal("0.80")),
        (3, False, Decimal("0.30")),
    ]


def test_enrichment_adds_user_name_and_splits_revenue_by_outcome(
    spark, products, users
):
    outcomes = {1: True, 2: False, 3: None, 4: True, None: False}
    carts = [
        make_raw_cart(
            1, (1, 1), user_id=user, abandoned=abandoned, abandonment_reason="why"
        )
        for user, abandoned in outcomes.items()
    ]
    enriched_df = enrichment.enrich(
        frame(spark, RAW_CART_SCHEMA, carts),
        *enrichment.build_required_lookups(products, users),
    )
    assert values(
        enriched_df,
        "user_id",
        "user_name",
        "abandonment_reason",
        "revenue",
        "potential_revenue",
    ) == [
        (None, "Unknown", None, 100, 0),
        (1, "Ann Lee", "why", 0, 100),
        (2, "Solo", None, 100, 0),
        (3, "Unknown", None, 100, 0),
        (4, "Unknown", "why", 0, 100),
    ]


def test_export_fails_before_writing_when_feed_is_empty(
    spark, products, users, tmp_path
):
    carts_df = frame(spark, RAW_CART_SCHEMA, [make_raw_cart(1, (1, 1))])
    for feeds, message in (
        ((products.limit(0), users), "product feed"),
        ((products, users.limit(0)), "user feed"),
    ):
        with pytest.raises(DataError, match=message):
            export_hourly_batches(carts_df, *feeds, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_export_writes_one_file_per_batch_time_and_overwrites_on_rerun(
    spark, products, users, tmp_path, caplog
):
    times = ["2025-06-23 10:00:00.2", "2025-06-23 10:00:00.9", "2025-06-23 11:00:01"]
    carts = [
        make_raw_cart(1, (1, 1), batch_time=time, abandoned=time == times[0])
        for time in times
    ]
    with caplog.at_level(logging.INFO, "cartflow"):
        metrics_df = export_hourly_batches(
            frame(spark, RAW_CART_SCHEMA, carts), products, users, str(tmp_path)
        )
    assert values(metrics_df) == [
        (parse_timestamp("2025-06-23 10:00"), 2, 1, 50, 100, 100),
        (parse_timestamp(times[2]), 1, 1, 0, 100, 0),
    ]
    assert "2 carts with 1 distinct ids, 50.0% abandoned" in caplog.text

    export_hourly_batches(
        frame(spark, RAW_CART_SCHEMA, [make_raw_cart(9)]),
        products,
        users,
        str(tmp_path),
    )
    records_by_file = {
        file.name: json.loads(file.read_text())
        for file in tmp_path.glob("2025-06-23/enriched_*")
    }
    assert {
        name: [record["cart_id"] for record in batch]
        for name, batch in records_by_file.items()
    } == {
        "enriched_carts_20250623_100000.json": [9],
        "enriched_carts_20250623_110001.json": [1],
    }


def test_batch_report_is_written_regardless_of_log_level(
    spark, products, users, tmp_path, caplog
):
    with caplog.at_level(logging.ERROR, "cartflow"):
        carts_df = frame(
            spark, RAW_CART_SCHEMA, [make_raw_cart(1, (1, 1), abandoned=True)]
        )
        export_hourly_batches(carts_df, products, users, str(tmp_path))
    report = json.loads(
        (tmp_path / "2025-06-23/batch_report_20250623_100000.json").read_text()
    )
    assert list(report.values()) == ["2025-06-23T10:00:00.000000", 1, 1, 100, 0, 100]


def test_part_files_are_identical_regardless_of_input_order(spark, tmp_path):
    carts = [cart(n % 150) for n in range(200)]
    for name, rows in (("a", carts), ("b", carts[::-1])):
        exports.write_batches(
            frame(spark, RECORD_SCHEMA, rows),
            str(tmp_path / name),
            records_per_file=100,
        )
    first, second = (
        {file.name: file.read_text() for file in tmp_path.glob(f"{n}/*/enriched*.json")}
        for n in "ab"
    )
    assert len(first) == 2 and first == second


@pytest.mark.parametrize(
    ("stopped_in", "loaded"),
    [("write_files", range(30)), ("promote_drafts", range(100, 115))],
)
def test_batch_overwrite_is_atomic_when_interrupted(
    spark, tmp_path, monkeypatch, stopped_in, loaded
):
    def export_carts(cart_ids):
        exports.write_batches(
            frame(spark, RECORD_SCHEMA, map(cart, cart_ids)),
            str(tmp_path),
            records_per_file=10,
        )

    def read_cart_ids() -> list[int]:
        return values(
            filter_valid_records(parse_batches(read_batch_files(spark, str(tmp_path)))),
            "cart_id",
        )

    def fail_after_one_part(
        files_df, directory, original_fn=getattr(exports, stopped_in)
    ):
        original_fn(files_df.filter("file_path LIKE '%part1%'"), directory)
        raise RuntimeError("made-up crash")

    export_carts(range(30))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(exports, stopped_in, fail_after_one_part)
        export_carts(range(100, 115))
    assert read_cart_ids() == list(loaded)
    export_carts([7])
    assert (
        read_cart_ids()
        == values(exports.read_batches(spark, str(tmp_path)), "cart_id")
        == [7]
    )


def test_large_batch_of_identical_records_is_split_across_files(spark, tmp_path):
    exports.write_batches(
        frame(spark, RECORD_SCHEMA, [cart(1)] * 400),
        str(tmp_path),
        records_per_file=100,
    )
    files = values(
        validate_files(read_batch_files(spark, str(tmp_path))), "verdict", "records"
    )
    assert len(files) == 4 and sum(record_count for _, record_count in files) == 400
    assert all(
        verdict == "accepted" and record_count < 150 for verdict, record_count in files
    )

    exports.write_batches(
        frame(spark, RECORD_SCHEMA, [cart(2)]), str(tmp_path), records_per_file=100
    )
    assert values(exports.read_batches(spark, str(tmp_path)), "cart_id") == [2]


def test_export_round_trips_edge_case_values_in_non_utc_time_zone(
    spark, configure, tmp_path
):
    configure("spark.sql.session.timeZone", "America/New_York")
    edge_case = cart(
        2**63 - 1,
        "2025-03-09 02:30:00.000001",
        user_name=' "a"\\\r\n 🛒',
        user_gender="",
        user_age=math.inf,
    )
    df = frame(
        spark,
        RECORD_SCHEMA,
        [edge_case, edge_case, cart(1, cart_value="-9999999999999999.99"), {}],
    )
    assert values(exports.export_and_verify(df, str(tmp_path))) == values(df)


def test_export_overwrites_previous_output_only_after_verification(spark, tmp_path):
    for row_count in (1, 2):
        exports.export_and_verify(spark.range(row_count), str(tmp_path))
    nondeterministic_df = spark.range(1).select(
        F.unix_micros(F.current_timestamp()).alias("id")
    )
    with pytest.raises(DataError):
        exports.export_and_verify(nondeterministic_df, str(tmp_path))
    assert values(exports.read_export(spark, str(tmp_path), "id bigint"), "id") == [
        0,
        1,
    ]
