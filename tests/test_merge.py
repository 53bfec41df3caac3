"""Tests for the merge job: upsert precedence, partition rewrites and run logging."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartflow.jobs.merge import merge_into_main
from cartflow.jobs.tables import import_table
from cartflow.operators.assertions import DataError
from cartflow.operators.lookup import BROADCAST_SETTING
from cartflow.plans.merging import get_latest_records, newest_wins
from cartflow.schemas import MAIN, STATUS_MERGED, RUN_LOG
from cartflow.sources import warehouse as storage
from cartflow.sources.warehouse import Warehouse
from tests.support import (
    parse_timestamp,
    cart,
    frame,
    scanned_tables,
    make_staged_df,
    store_carts,
    values,
    write_table,
)

STORED_AT = parse_timestamp("2025-03-04")
STAGED_AT = parse_timestamp("2025-06-01")
NOW = parse_timestamp("2025-07-01")


def merge(warehouse, *carts, keep_newest=False):
    with warehouse.transaction() as tx:
        merge_into_main(tx, make_staged_df(warehouse.spark, *carts), NOW, keep_newest)


@pytest.fixture
def arrivals(warehouse):
    """Store four carts and return newer, older and null-timestamp updates, two versions of a new cart, and a null-key record."""
    store_carts(
        warehouse,
        *(
            cart(cart_id, "2025-03-03 11:00", user_name="stored")
            for cart_id in (1, 2, 3, 4)
        ),
    )
    return [
        cart(1, "2025-04-01", user_name=None),
        cart(2, "2025-03-03 10:00", user_name="older"),
        cart(3, None, user_name="untimed"),
        cart(5, "2025-03-03 10:00", user_name="first"),
        cart(5, "2025-03-03 11:00", user_name="second"),
        cart(None),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_staged_record_overwrites_existing_regardless_of_event_time(
    warehouse, configure, arrivals, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    for _ in range(2):
        merge(warehouse, *arrivals)
        assert values(
            warehouse.read(MAIN),
            "cart_id",
            "user_name",
            "first_loaded_at",
            "last_updated_at",
        ) == [
            (1, None, STORED_AT, NOW),
            (2, "older", STORED_AT, NOW),
            (3, "untimed", STORED_AT, NOW),
            (4, "stored", STORED_AT, STORED_AT),
            (5, "second", NOW, NOW),
        ]
    count_columns = (
        "staging_rows",
        "main_rows_before",
        "main_rows_after",
        "inserted_or_updated_rows",
    )
    log_rows = values(warehouse.read(RUN_LOG), "run_id", "status", *count_columns)
    assert log_rows == [(1, STATUS_MERGED, 6, 4, 5, 4), (2, STATUS_MERGED, 6, 5, 5, 4)]


def test_late_arriving_record_does_not_overwrite_newer_record(warehouse, arrivals):
    merge(warehouse, *arrivals, keep_newest=True)
    assert values(
        warehouse.read(MAIN),
        "cart_id",
        "user_name",
        "first_loaded_at",
        "last_updated_at",
    ) == [
        (1, None, STORED_AT, STAGED_AT),
        (2, "stored", STORED_AT, STORED_AT),
        (3, "stored", STORED_AT, STORED_AT),
        (4, "stored", STORED_AT, STORED_AT),
        (5, "second", STAGED_AT, STAGED_AT),
    ]


def test_result_is_independent_of_batching_order_and_redelivery(spark, tmp_path):
    rng = random.Random(1)
    timestamps = ["2025-01-31", "2025-02-01", "2025-03-01"]
    records = [
        cart(
            rng.randrange(12),
            rng.choice([None, *timestamps]),
            staging_load_date=rng.choice(timestamps),
            user_id=index % 3,
        )
        for index in range(60)
    ]
    bulk_warehouse = Warehouse(spark, str(tmp_path / "a"))
    incremental_warehouse = Warehouse(spark, str(tmp_path / "b"), "day")
    merge(bulk_warehouse, *records, keep_newest=True)
    for batch in (records[40:], records[:10], [], records[5:50]):
        merge(incremental_warehouse, *batch, keep_newest=True)
    assert values(incremental_warehouse.read(MAIN)) == values(bulk_warehouse.read(MAIN))


def test_rewrites_only_affected_partitions(warehouse):
    store_carts(
        warehouse, cart(1, "2025-01-05"), cart(2, "2025-02-05"), cart(3, "2025-03-05")
    )
    before = warehouse.snapshot().folders(MAIN)
    merge(warehouse, cart(2, "2025-03-06"))
    after = warehouse.snapshot().folders(MAIN)
    assert list(after) == ["2025-01", "2025-03"]
    assert (
        after["2025-01"] == before["2025-01"]
        and after["2025-03"][:1] == before["2025-03"]
    )
    assert values(warehouse.read(MAIN), "cart_id") == [1, 2, 3]


def test_unique_key_violation_leaves_table_and_run_log_unchanged(warehouse):
    store_carts(warehouse, cart(1), cart(1), cart(2))
    with pytest.raises(DataError, match="cart_id must be unique"):
        merge(warehouse, cart(2, user_name="changed"))
    assert values(warehouse.read(MAIN), "user_name") == ["Test Shopper"] * 3
    assert warehouse.read(RUN_LOG).isEmpty()


def test_first_merge_partitions_imported_table_without_modifying_source_files(
    spark, warehouse, tmp_path
):
    source_path = write_table(
        spark,
        tmp_path,
        "main",
        MAIN.columns,
        [cart(1, "2025-01-05"), cart(2, "2025-02-05")],
    )
    original_bytes = Path(source_path).read_bytes()
    with warehouse.transaction() as tx:
        import_table(tx, MAIN, [source_path], in_place=True)
    merge(warehouse, cart(3, "2025-03-05"))
    assert list(warehouse.snapshot().folders(MAIN)) == ["2025-01", "2025-02", "2025-03"]
    assert values(warehouse.read(MAIN), "cart_id") == [1, 2, 3]
    assert Path(source_path).read_bytes() == original_bytes


@pytest.mark.parametrize("table", [MAIN, MAIN.unsplit()], ids=["split", "unsplit"])
def test_large_batch_avoids_rebalancing_unchanged_and_new_carts(
    spark, warehouse, configure, monkeypatch, table
):
    configure(BROADCAST_SETTING, 8_000)

    def make_carts_df(start_id: int, end_id: int, event_time: str):
        return (
            spark.range(start_id, end_id)
            .crossJoin(make_staged_df(spark, cart(0, event_time)))
            .withColumn("cart_id", F.col("id"))
        )

    audit_columns = dict.fromkeys(
        ["first_loaded_at", "last_updated_at"], F.col("event_timestamp")
    )
    with warehouse.transaction() as tx:
        existing_df = tx.replace(
            table, make_carts_df(0, 5000, "2025-03-03").withColumns(audit_columns)
        )
    batch_df = make_carts_df(4500, 7000, "2025-04-01").union(
        make_carts_df(7000, 7010, "2025-01-01")
    )
    rebalanced_counts = []
    original_rebalance = storage._rebalanced

    def rebalance_spy(target, df):
        rebalanced_counts.append(df.count())
        return original_rebalance(target, df)

    monkeypatch.setattr(storage, "_rebalanced", rebalance_spy)
    with warehouse.transaction() as tx:
        assert not merge_into_main(tx, batch_df, NOW, keep_newest=True).is_small
    assert values(warehouse.read(MAIN)) == values(
        newest_wins(existing_df, get_latest_records(batch_df))
    )
    assert 510 <= sum(rebalanced_counts) <= 700


@pytest.mark.parametrize(
    ("table", "passes"), [(MAIN, 6), (MAIN.unsplit(), 4)], ids=["split", "unsplit"]
)
def test_run_log_counts_edge_case_rows_without_redundant_scans(
    spark, warehouse, table, passes
):
    existing_carts = [
        cart(1, "2025-01-05"),
        cart(2),
        cart(3),
        cart(4, None, first_loaded_at=None),
    ]
    with warehouse.transaction() as tx:
        tx.replace(table, frame(spark, MAIN.columns, existing_carts))
    with scanned_tables(spark) as scans:
        merge(warehouse, cart(2, "2025-01-06"), cart(5), cart(5), cart(None))
    merge(warehouse)
    count_columns = (
        "staging_rows",
        "main_rows_before",
        "main_rows_after",
        "inserted_or_updated_rows",
    )
    assert values(warehouse.read(RUN_LOG), "run_id", *count_columns) == [
        (1, 4, 4, 5, 2),
        (2, 0, 5, 5, 0),
    ]
    assert scans.count(MAIN.name) == passes


def test_null_cart_id_in_rewritten_partition_fails_merge(warehouse):
    store_carts(warehouse, cart(None), cart(2))
    with pytest.raises(DataError, match="1 rows have None"):
        merge(warehouse, cart(2))
