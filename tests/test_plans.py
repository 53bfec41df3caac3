"""Tests for physical plan properties that matter at scale but are not visible in results on small data."""

import re

import pytest

from cartflow.jobs.merge import merge_into_main
from cartflow.operators.lookup import BROADCAST_SETTING
from cartflow.plans.reports import DASHBOARD_REPORTS
from cartflow.queries.catalog import get_all_queries
from cartflow.schemas import MAIN
from cartflow.sources.warehouse import Transaction
from tests.support import (
    parse_timestamp,
    cart,
    get_physical_plan,
    make_staged_df,
    store_carts,
)

# The JVM does not JIT-compile methods above this bytecode size, so they always run interpreted.
MAX_COMPILED_BYTES = 8000


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def explain(spark, data_dir):
    return lambda name, mode="formatted": get_physical_plan(
        get_all_queries()[name](spark, data_dir), mode
    )


@pytest.mark.parametrize("name", DASHBOARD_REPORTS)
def test_report_scans_once_with_column_pruning_and_predicate_pushdown(explain, name):
    plan = explain(name)
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert read_schema.count(":") <= 10 and "cart_id" not in read_schema
    assert "GreaterThan(cart_value,0" in pushed_filters or "abandoned" in pushed_filters


def test_enrichment_avoids_shuffles_and_python_udfs(explain):
    plan = explain("enriched_carts")
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_cart_deduplication_partially_aggregates_before_single_shuffle(explain):
    plan = explain("latest_event_per_cart", "simple")
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_max"
    )


@pytest.mark.parametrize(("broadcast_bytes", "scans"), [(10**6, 2), (0, 1)])
def test_merge_reads_staging_once_and_minimizes_shuffling(
    warehouse, configure, monkeypatch, broadcast_bytes, scans
):
    """A small batch is broadcast to split the target rows. A large batch uses one target scan and a single join."""
    configure(BROADCAST_SETTING, broadcast_bytes)
    store_carts(warehouse, cart(1), cart(2))
    rows_read = warehouse.spark.sparkContext.accumulator(0)
    plans = {}
    original_write = Transaction._write

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def write_spy(tx, table, rows, rebalance):
        plans[table.name] = get_physical_plan(rows, "simple")
        return original_write(tx, table, rows, rebalance)

    monkeypatch.setattr(Transaction, "_write", write_spy)
    staged_df = make_staged_df(warehouse.spark, cart(2))
    with warehouse.transaction() as tx:
        merge_into_main(
            tx,
            staged_df.mapInArrow(count_rows, staged_df.schema),
            parse_timestamp("2025-07-01"),
        )
    plan = plans[MAIN.name]
    assert (rows_read.value, plan.count("FileScan"), plan.count("FullOuter")) == (
        1,
        scans,
        1,
    )
    assert ("hashpartitioning" in plan.partition("FileScan")[0]) == (
        broadcast_bytes == 0
    )


@pytest.mark.parametrize(
    "name", ["batch_file_check", "payload_products", "payload_cart_lines"]
)
def test_each_document_is_parsed_once(explain, name):
    assert explain(name).count("from_json") == 1


@pytest.mark.parametrize(
    "name", ["batch_file_check", "cleaned_carts", "daily_summary", "upsert_change_feed"]
)
def test_generated_methods_are_below_jit_size_limit(spark, data_dir, configure, name):
    # Rebalancing is only planned with AQE enabled, but generated code is only shown with AQE disabled.
    result_df = get_all_queries()[name](spark, data_dir)
    configure("spark.sql.adaptive.enabled", False)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_physical_plan(result_df, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_BYTES
