"""Tests for publishing, replay, record tracing, repair and compaction, using synthetic files and carts."""

import os
from datetime import date

import pytest

from cartflow.jobs import compaction
from cartflow.jobs.compaction import LOAD_HISTORY, compact_files, list_data_files
from cartflow.jobs.hourly import hourly_load
from cartflow.jobs.reconcile import RECORD_TRACE, trace_records
from cartflow.jobs.repair import repair_guest_carts
from cartflow.operators import lookup
from cartflow.operators.assertions import DataError
from cartflow.plans.audits import compare_daily_summaries
from cartflow.plans.reports import DASHBOARD_REPORTS
from cartflow.schemas import (
    CLEANED,
    DAILY_SUMMARY,
    MAIN,
    STATUS_MERGED,
    STATUS_REFRESHED,
    RUN_LOG,
    USER_FEED_SCHEMA,
)
from cartflow.sources.warehouse import Warehouse
from tests.support import (
    parse_timestamp,
    cart,
    frame,
    land,
    get_physical_plan,
    make_staged_df,
    store_carts,
    values,
)

NOW = parse_timestamp("2025-07-01 00:00")
LATER = parse_timestamp("2025-07-01 01:00")


def make_record(cart_id: int, day: int = 1, **overrides) -> dict:
    valid_defaults = {
        "cart_value": 5,
        "product_count": 1,
        "total_products": 1,
        "revenue": 5,
    }
    return (
        {"cart_id": cart_id, "event_timestamp": f"2025-04-{day:02}T10:00:00"}
        | valid_defaults
        | overrides
    )


def test_reports_update_atomically_after_failed_run_is_retried(spark, tmp_path):
    session = spark.newSession()
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    session.sql("CREATE DATABASE published")

    def run_load(run_time, **options):
        hourly_load(
            warehouse,
            str(landing_dir),
            run_time,
            last_step="publish",
            database="published",
            **options,
        )

    def get_published_cart_counts() -> set[int]:
        view_names = ["executive_summary", "daily_trend", "published.daily_trend"]
        return {session.table(name).first().total_carts for name in view_names} | {
            session.table("cleaned_carts").count()
        }

    land(landing_dir, "enriched_carts_1.json", [make_record(1)])
    run_load(NOW)
    land(landing_dir, "enriched_carts_2.json", [make_record(2)])
    with pytest.raises(ZeroDivisionError):
        run_load(
            LATER, reports=DASHBOARD_REPORTS | {"daily_trend": lambda cleaned_df: 1 / 0}
        )
    assert get_published_cart_counts() == {1}
    run_load(LATER)
    assert get_published_cart_counts() == {2}
    assert values(warehouse.read(RUN_LOG), "run_id", "status") == list(
        enumerate([STATUS_MERGED, STATUS_REFRESHED] * 2, 1)
    )


def test_replay_reads_only_files_modified_before_cutoff(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    replay_warehouse = Warehouse(spark, str(tmp_path / "past"))
    os.utime(
        land(
            landing_dir, "enriched_carts_9.json", [make_record(n, n) for n in (1, 2, 3)]
        ),
        ns=(0, 86_400 * 10**9 - 1000),
    )
    os.utime(
        land(
            landing_dir, "enriched_carts_1.json", [make_record(2, 4), make_record(5, 3)]
        ),
        (0, 86_400),
    )
    hourly_load(warehouse, str(landing_dir), NOW)
    hourly_load(
        replay_warehouse,
        str(landing_dir),
        NOW,
        modified_before=parse_timestamp("1970-01-02"),
    )
    comparison_df = compare_daily_summaries(
        replay_warehouse.read(DAILY_SUMMARY), warehouse.read(DAILY_SUMMARY)
    )
    assert [
        row[1:]
        for row in values(
            comparison_df, "summary_date", "past_revenue", "current_revenue", "change"
        )
    ] == [
        (5, 5, "same"),
        (5, None, "removed"),
        (5, 10, "restated"),
        (None, 5, "added"),
    ]


def test_trace_classifies_every_record_and_reconciles_with_run_log(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    land(
        landing_dir,
        "enriched_carts_a.json",
        [make_record(1, 2), make_record(1, 1), {}, make_record(2, cart_value=0)],
    )
    os.utime(
        land(landing_dir, "enriched_carts_b.json", [make_record(1, 2)] * 2), (0, 0)
    )
    land(
        landing_dir,
        "enriched_carts_c.json",
        [make_record(3), make_record(4, revenue="free")],
    )
    land(landing_dir, "enriched_carts_d.json", "[{")
    land(landing_dir, "enriched_carts_e.json", [])
    hourly_load(warehouse, str(landing_dir), NOW)
    with warehouse.transaction() as tx:
        trace_records(tx, str(landing_dir))

    land(landing_dir, "enriched_carts_f.json", [make_record(9)])
    with pytest.raises(
        DataError, match="staging_rows=7.*staging_rows=6"
    ), warehouse.transaction() as tx:
        trace_records(tx, str(landing_dir))
    assert [
        (path[-6], *rest) for path, *rest in values(warehouse.read(RECORD_TRACE))
    ] == [
        ("a", 1, 1, "duplicate", None),
        ("a", 2, 1, "superseded", None),
        ("a", 3, None, "no_key", None),
        ("a", 4, 2, "invalid", None),
        ("b", 1, 1, "reported", date(2025, 4, 2)),
        ("b", 2, 1, "duplicate", None),
        ("c", 1, None, "rejected", None),
        ("c", 2, None, "rejected", None),
        ("d", 0, None, "rejected", None),
    ]


def test_guest_repair_is_idempotent_and_updates_only_users_named_in_feed(
    spark, warehouse
):
    guest_carts = [cart(n, user_id=n, user_name="unknown") for n in (1, 2, 3)]
    store_carts(
        warehouse,
        *guest_carts,
        cart(4, "2025-01-01"),
        cart(5, user_id=None, user_name=None),
    )
    january_folders = warehouse.snapshot().folders(MAIN)["2025-01"]
    feed_df = frame(
        spark,
        USER_FEED_SCHEMA,
        [(1, 1, "Old"), (2, 1, "Ann", "Lee"), (3, 2, "Bo"), (4, 2), (5, 3, "UNKNOWN")],
    )
    for run_time, expected_repairs in ((NOW, 1), (LATER, 0)):
        with warehouse.transaction() as tx:
            assert repair_guest_carts(tx, feed_df, run_time) == expected_repairs
    updated_df = tx.read(MAIN).filter("last_updated_at > first_loaded_at")
    assert values(
        updated_df, "cart_id", "user_name", "user_age", "last_updated_at"
    ) == [(1, "Ann Lee", None, NOW)]
    assert values(tx.read(CLEANED), "cart_id", "is_registered_user") == [
        (n, n in (1, 4)) for n in range(1, 6)
    ]
    assert tx.folders(MAIN)["2025-01"] == january_folders


def test_compaction_minimizes_file_count_and_commits_only_after_validation(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), period="day")
    row_counts_by_load = {
        "2025-06-01 01:00": 3,
        "2025-06-01 02:00": 3,
        "2025-06-01 03:00": 2,
        "2025-06-02": 4,
        "2025-06-03": 5,
    }
    with warehouse.transaction() as tx:
        for load_time, row_count in row_counts_by_load.items():
            tx.append(
                LOAD_HISTORY,
                make_staged_df(
                    spark, *[cart(None, staging_load_date=load_time)] * row_count
                ),
            )
    snapshot_before = warehouse.snapshot()

    def compact() -> list[str]:
        with warehouse.transaction() as tx:
            return compact_files(tx, LOAD_HISTORY, rows_per_file=4)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(compaction, "require_same_rows", lambda *args: 1 / 0)
        compact()
    assert warehouse.snapshot().version == snapshot_before.version

    assert compact() == snapshot_before.paths(
        LOAD_HISTORY, ["2025-06-01", "2025-06-03"]
    )
    assert compact() == []
    file_stats = values(
        list_data_files(warehouse.snapshot(), LOAD_HISTORY), "period", "rows"
    )
    assert [row_count for _, row_count in file_stats] == [4, 4, 4, 1, 4]
    assert values(warehouse.read(LOAD_HISTORY)) == values(
        snapshot_before.read(LOAD_HISTORY)
    )


def test_trace_broadcasts_only_join_keys(warehouse, tmp_path, monkeypatch):
    landing_dir, plans = tmp_path / "landing", []
    land(landing_dir, "enriched_carts_a.json", [make_record(1), make_record(2)])
    hourly_load(warehouse, str(landing_dir), NOW)

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return df.checkpoint()

    monkeypatch.setattr(lookup, "checkpoint", capture_plan_and_checkpoint)
    with warehouse.transaction() as tx:
        assert values(trace_records(tx, str(landing_dir)), "fate") == ["reported"] * 2
    broadcasts = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if ") BroadcastExchange" in node
    ]
    assert broadcasts and all(
        "Input [1]: [cart_id#" in node or "Input [1]: [file_path#" in node
        for node in broadcasts
    )
