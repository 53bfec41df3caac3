"""Tests for full refresh, incremental refresh and publishing of the derived tables."""

from datetime import date

import pytest

from cartflow.jobs import refresh
from cartflow.jobs.merge import merge_into_main
from cartflow.jobs.publish import publish_reports, store_reports
from cartflow.jobs.tables import import_table
from cartflow.plans.cleaning import clean_carts, with_load_date
from cartflow.plans.estimates import unique_users_by_period
from cartflow.plans.reports import DASHBOARD_REPORTS
from cartflow.plans.summaries import daily_summary
from cartflow.schemas import (
    ANALYTICS_TABLES,
    CLEANED,
    DAILY_SUMMARY,
    MAIN,
    STATUS_REFRESHED,
    RUN_LOG,
    Table,
)
from tests.support import (
    parse_timestamp,
    cart,
    frame,
    get_physical_plan,
    scanned_tables,
    make_staged_df,
    store_carts,
    values,
    write_table,
)

EARLIER = parse_timestamp("2025-06-01")
NOW = parse_timestamp("2025-07-01")
STORED_CARTS = [
    cart(
        1,
        "2025-01-05",
        primary_category="laptops",
        abandoned=True,
        abandonment_reason="price",
    ),
    cart(2, "2025-02-05"),
    cart(3, "2025-03-05"),
    cart(4, "2025-03-05", user_id=2),
    cart(5, "2025-03-06"),
]
# Cart 1 changes month and category, cart 4 becomes invalid, and the update for cart 5 is stale.
CORRECTIONS = [
    cart(1, "2025-04-01"),
    cart(4, "2025-03-05 12:00", cart_value=0),
    cart(5, "2025-03-01"),
]


def read_analytics_tables(tx):
    return [values(tx.read(table).drop("load_date")) for table in ANALYTICS_TABLES]


@pytest.mark.parametrize("in_place", [False, True])
def test_incremental_refresh_matches_full_refresh(spark, warehouse, tmp_path, in_place):
    with warehouse.transaction() as tx:
        import_table(
            tx,
            MAIN,
            [write_table(spark, tmp_path, "main", MAIN.columns, STORED_CARTS)],
            in_place,
        )
        refresh.refresh_analytics(tx, EARLIER)
        merge_into_main(tx, make_staged_df(spark, *CORRECTIONS), NOW, keep_newest=True)
        refresh.refresh_analytics(tx, NOW, only_changes=True)
        february_load_dates = values(
            tx.read(CLEANED).filter("cart_id = 2"), "load_date"
        )
        incremental_results = read_analytics_tables(tx)
        refresh.refresh_analytics(tx, NOW)
        assert incremental_results == read_analytics_tables(tx)
    assert february_load_dates == [NOW if in_place else EARLIER]
    log_rows = values(
        warehouse.read(RUN_LOG).filter(f"status = '{STATUS_REFRESHED}'"),
        "run_id",
        *refresh.ROW_COUNT_TABLES,
    )
    assert log_rows == [(1, 5, 4, 2, 1), (3, 5, 4, 1, 0), (4, 5, 4, 1, 0)]


def test_only_affected_summary_dates_are_replaced(spark, warehouse):
    store_carts(warehouse, *STORED_CARTS)
    with warehouse.transaction() as tx:
        tx.replace(
            DAILY_SUMMARY,
            with_load_date(daily_summary(clean_carts(tx.read(MAIN))), EARLIER),
        )
        affected_dates = refresh.merge_and_update_daily_summary(
            tx, make_staged_df(spark, *CORRECTIONS), NOW
        )
        assert affected_dates == [date(2025, 1, 5), date(2025, 3, 5), date(2025, 4, 1)]
        assert (
            refresh.merge_and_update_daily_summary(
                tx, make_staged_df(spark, *CORRECTIONS), NOW
            )
            == []
        )
    assert values(
        warehouse.read(DAILY_SUMMARY), "summary_date", "total_users", "load_date"
    ) == [
        (date(2025, 2, 5), 1, EARLIER),
        (date(2025, 3, 5), 1, NOW),
        (date(2025, 3, 6), 1, EARLIER),
        (date(2025, 4, 1), 1, NOW),
    ]


def test_daily_summary_includes_placeholder_date(spark, warehouse):
    with warehouse.transaction() as tx:
        refresh.merge_and_update_daily_summary(
            tx, make_staged_df(spark, cart(1, "0001-01-01")), NOW
        )
    assert values(warehouse.read(DAILY_SUMMARY), "summary_date", "total_carts") == [
        (date.min, 1)
    ]


def test_user_sketches_reflect_corrections(spark, warehouse):
    store_carts(warehouse, *STORED_CARTS)
    with warehouse.transaction() as tx:
        refresh.refresh_user_sketches(tx)
        merge_into_main(tx, make_staged_df(spark, *CORRECTIONS), NOW, keep_newest=True)
        refresh.refresh_user_sketches(tx)
    estimates_df = unique_users_by_period(warehouse.read(refresh.USER_SKETCHES))
    assert values(estimates_df.filter("grain = 'all'")) == [
        ("all", date(2025, 2, 5), 4, 1)
    ]


def test_republishing_replaces_only_selected_reports(spark, warehouse):
    with warehouse.transaction() as tx:
        for carts, report_names in (
            (STORED_CARTS, DASHBOARD_REPORTS),
            (STORED_CARTS[:2], ["daily_trend"]),
        ):
            tx.replace(
                CLEANED,
                with_load_date(clean_carts(frame(spark, MAIN.columns, carts)), NOW),
            )
            publish_reports(tx, tx.read(CLEANED), report_names)
    stored_tables = warehouse.snapshot().tables()
    assert values(warehouse.read(stored_tables["daily_trend"]), "total_carts") == [1, 1]
    assert values(
        warehouse.read(stored_tables["executive_summary"]), "total_carts"
    ) == [5]
    assert values(spark.sql("SELECT cart_id FROM cleaned_carts"), "cart_id") == [1, 2]


def test_daily_summary_excludes_other_measures_from_user_shuffle(warehouse):
    store_carts(
        warehouse,
        *STORED_CARTS,
        cart(6, "2025-03-05"),
        cart(7, "2025-03-07", user_id=None),
    )
    summary_df = daily_summary(clean_carts(warehouse.read(MAIN)))
    (user_exchange,) = (
        node
        for node in get_physical_plan(summary_df).split("\n\n")
        if ") Exchange" in node and "user_id" in node
    )
    assert "Input [2]" in user_exchange
    counts = [
        row[1:]
        for row in values(summary_df, "summary_date", "total_carts", "total_users")
    ]
    assert counts == [(1, 1), (1, 1), (3, 2), (1, 1), (1, 0)]


def test_refresh_scans_carts_only_for_cleaning_aggregation_and_user_counts(
    spark, warehouse
):
    store_carts(warehouse, *STORED_CARTS)
    with warehouse.transaction() as tx, scanned_tables(spark) as scans:
        refresh.refresh_analytics(tx, NOW)
    assert (scans.count(MAIN.name), scans.count(CLEANED.name)) == (1, 2)


def test_refresh_counts_all_edge_case_carts_but_summarizes_only_valid_ones(warehouse):
    undated_cart = cart(
        None,
        None,
        first_loaded_at=None,
        user_id=None,
        user_name=None,
        session_duration_minutes=None,
    )
    cart_with_nulls = cart(
        2,
        cart_value=5,
        abandoned=None,
        primary_category=None,
        session_duration_minutes=None,
    )
    store_carts(
        warehouse,
        cart(1),
        cart(1),
        undated_cart,
        cart_with_nulls,
        cart(3, cart_value=-7),
        {},
        cart(4, abandoned=True),
    )
    with warehouse.transaction() as tx:
        refresh.refresh_analytics(tx, NOW)
    metric_columns = (
        "total_carts",
        "total_users",
        "guest_user_carts",
        "avg_cart_value",
        "avg_session_duration",
    )
    assert values(tx.read(DAILY_SUMMARY), "summary_date", *metric_columns) == [
        (None, 1, 0, 1, 10, None),
        (date(2025, 3, 3), 4, 1, 0, 8.75, 10),
    ]
    assert values(tx.read(DAILY_SUMMARY).drop("load_date")) == values(
        daily_summary(tx.read(CLEANED))
    )
    assert values(tx.read(RUN_LOG), *refresh.ROW_COUNT_TABLES) == [(7, 2, 2, 1)]


def test_daily_aggregates_are_rebuilt_on_schema_mismatch(warehouse):
    store_carts(warehouse, *STORED_CARTS)
    with warehouse.transaction() as tx:
        refresh.refresh_analytics(tx, EARLIER)
        expected = read_analytics_tables(tx)
        table = tx.tables()["daily_tallies"]
        missing_columns_df = tx.read(table).drop(
            "has_valid_data", "cart_value", "guest_carts"
        )
        tx.replace(
            Table(table.name, dict(missing_columns_df.dtypes), table.time),
            missing_columns_df,
        )
        refresh.refresh_analytics(tx, NOW, only_changes=True)
        assert read_analytics_tables(tx) == expected


# Synthetic carts: a duplicate, an all-null row, invalid carts, and valid carts with null fields.
EDGE_CASE_CARTS = [
    *STORED_CARTS,
    STORED_CARTS[0],
    {},
    cart(
        6,
        abandoned=True,
        abandonment_reason="price",
        cart_value=None,
        total_products=None,
    ),
    cart(
        7, abandoned=True, abandonment_reason="browsing", cart_value="0.07", revenue=3
    ),
    cart(8, cart_value="33.33", avg_product_price=None, session_duration_minutes=None),
    cart(9, cart_value=99, session_duration_minutes=45),
    cart(
        None,
        None,
        first_loaded_at=None,
        user_id=None,
        user_name=None,
        user_age=None,
        device_type=None,
    ),
]


@pytest.mark.parametrize("carts", [EDGE_CASE_CARTS, []], ids=["odd", "empty"])
def test_store_reports_scans_carts_twice_and_matches_standalone_reports(
    spark, warehouse, carts
):
    with warehouse.transaction() as tx:
        cleaned_df = tx.replace(
            CLEANED.unsplit(),
            with_load_date(clean_carts(frame(spark, MAIN.columns, carts)), NOW),
        )
        with scanned_tables(spark) as scans:
            stored_reports = store_reports(tx, cleaned_df)
    assert scans.count(CLEANED.name) == 2
    for name, build_report in DASHBOARD_REPORTS.items():
        expected_df = build_report(cleaned_df)
        assert (stored_reports[name].dtypes, stored_reports[name].collect()) == (
            expected_df.dtypes,
            expected_df.collect(),
        )
