"""Full and incremental refresh of the tables derived from the main table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions.times import calendar_day
from cartflow.jobs.bookkeeping import log_step
from cartflow.jobs.merge import merge_into_main
from cartflow.operators.aggregate import union_by_name, summarize
from cartflow.plans import summaries
from cartflow.plans.audits import count_layer_rows
from cartflow.plans.cleaning import clean_carts, filter_valid_carts, with_load_date
from cartflow.plans.estimates import daily_user_sketches
from cartflow.schemas import (
    ABANDONMENT_ANALYSIS,
    CATEGORY_PERFORMANCE,
    CLEANED,
    DAILY_SUMMARY,
    MAIN,
    STATUS_REFRESHED,
    Table,
)
from cartflow.session import run_concurrently
from cartflow.sources.warehouse import Snapshot, Transaction, read_parquet

USER_SKETCHES = Table(
    "daily_user_sketches",
    {"transaction_date": "date", "carts": "bigint", "users": "binary"},
    time="transaction_date",
)

# Maps each row count column in the run log to its analytics table.
ROW_COUNT_TABLES = {
    "cleaned_rows": CLEANED,
    "daily_summary_rows": DAILY_SUMMARY,
    "category_rows": CATEGORY_PERFORMANCE,
    "abandonment_rows": ABANDONMENT_ANALYSIS,
}


def _consume_changed_periods(tx: Transaction, consumer: str) -> list[str] | None:
    """Advance the progress of ``consumer`` and return the main table's changed periods, or None if it needs a full read."""
    previous = tx.progress.get(consumer)
    current = tx.progress[consumer] = (
        tx.folders(MAIN) if tx.is_as_declared(MAIN) else None
    )
    if previous is None or current is None:
        return None
    return [
        period
        for period in previous | current
        if previous.get(period) != current.get(period)
    ]


def _daily_aggregates_table(tx: Transaction) -> Table:
    columns = summaries.daily_tallies(
        read_parquet(tx.spark, [], CLEANED.columns)
    ).dtypes
    return Table("daily_tallies", dict(columns), time="transaction_date")


def refresh_analytics(
    tx: Transaction, run_time: datetime, only_changes: bool = False
) -> None:
    """Rebuild the cleaned table and the three summaries from the main table, and log their row counts.

    With ``only_changes``, period partitions unchanged since the last refresh are neither read nor
    written. The result matches a full refresh, except that their rows keep their ``load_date``.
    """
    changed_periods = _consume_changed_periods(tx, "analytics_source")
    aggregates_table = _daily_aggregates_table(tx)
    # Aggregates stored with a different schema cannot be updated incrementally.
    periods = (
        changed_periods
        if only_changes and tx.is_as_declared(aggregates_table)
        else None
    )
    carts = with_load_date(clean_carts(tx.read(MAIN, periods)), run_time)
    # The cleaned table is partitioned like the main table, so cleaning never shuffles.
    cleaned = tx.replace(
        CLEANED if tx.is_as_declared(MAIN) else CLEANED.unsplit(),
        carts,
        periods,
        rebalance=False,
    )
    new_aggregates = tx.replace(
        aggregates_table, summaries.daily_tallies(cleaned), periods
    )
    all_aggregates = tx.read(aggregates_table)

    def refresh_daily_summary() -> None:
        tx.replace(
            DAILY_SUMMARY,
            with_load_date(summaries.daily_summary(cleaned, new_aggregates), run_time),
            periods,
        )

    def refresh_all_time_summaries() -> None:
        tx.replace(
            CATEGORY_PERFORMANCE,
            with_load_date(summaries.category_performance(all_aggregates), run_time),
        )
        tx.replace(
            ABANDONMENT_ANALYSIS,
            with_load_date(summaries.abandonment_analysis(all_aggregates), run_time),
        )

    run_concurrently(tx.spark, refresh_daily_summary, refresh_all_time_summaries)
    summary_counts = count_layer_rows(
        **{
            name: tx.read(table)
            for name, table in ROW_COUNT_TABLES.items()
            if table != CLEANED
        }
    )
    # Each cleaned cart is counted in exactly one aggregate row.
    cleaned_count = summarize(all_aggregates, cleaned_rows=F.zeroifnull(F.sum("carts")))
    row_counts = summarize(
        union_by_name([summary_counts, cleaned_count]),
        **{name: F.max(name) for name in ROW_COUNT_TABLES},
    ).first()
    scope = "all periods" if periods is None else f"{len(periods)} changed periods"
    log_step(
        tx, run_time, STATUS_REFRESHED, f"Refreshed {scope}.", **row_counts.asDict()
    )


def merge_and_update_daily_summary(
    tx: Transaction, staged: DataFrame, run_time: datetime
) -> list[date]:
    """Merge staged records, then recompute and return only the summary dates with added, removed or updated carts.

    The daily summary must already be up to date. Each date is recomputed from its carts rather than
    adjusted by deltas, which keeps the distinct user count exact.
    """
    previous_paths = set(tx.paths(MAIN))
    merged_carts = merge_into_main(tx, staged, run_time, keep_newest=True)
    changed_file_rows = read_parquet(
        tx.spark, sorted(previous_paths ^ set(tx.paths(MAIN))), MAIN.columns
    )
    before_and_after = merged_carts.narrow(changed_file_rows)
    version_counts = summarize(
        filter_valid_carts(clean_carts(before_and_after)),
        "cart_id",
        *summaries.DAILY_INPUT_COLUMNS,
        copies=m.rows(),
    )
    dates = sorted(
        day
        for (day,) in version_counts.filter("copies = 1")
        .select("transaction_date")
        .distinct()
        .collect()
    )
    if dates:
        periods = set(map(tx.period_of, dates))
        affected_dates = list(map(calendar_day, dates))
        carts = clean_carts(tx.read(MAIN, periods)).filter(
            F.col("transaction_date").isin(affected_dates)
        )
        unaffected = tx.read(DAILY_SUMMARY, periods).filter(
            ~F.col("summary_date").isin(affected_dates)
        )
        recomputed = with_load_date(summaries.daily_summary(carts), run_time)
        tx.replace(DAILY_SUMMARY, unaffected.unionByName(recomputed), periods)
    return dates


def refresh_user_sketches(tx: Transaction) -> None:
    """Rebuild the daily user sketches for the main table's periods that changed since the last run."""
    periods = _consume_changed_periods(tx, "user_sketch_source")
    tx.replace(
        USER_SKETCHES, daily_user_sketches(clean_carts(tx.read(MAIN, periods))), periods
    )


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return the row count, cart count and lost revenue of each analytics table, for cross-table reconciliation."""
    table_measures = [
        (CLEANED, m.rows(), m.lost_revenue()),
        (DAILY_SUMMARY, F.sum("total_carts"), m.total("lost_revenue")),
        (CATEGORY_PERFORMANCE, F.sum("total_carts"), m.total("lost_revenue")),
        (
            ABANDONMENT_ANALYSIS,
            F.sum("total_abandoned_carts"),
            m.total("total_lost_revenue"),
        ),
    ]
    return union_by_name(
        summarize(
            snapshot.read(table),
            table_name=F.lit(table.name),
            row_count=m.rows(),
            carts=F.zeroifnull(cart_count),
            lost_revenue=lost_revenue,
        )
        for table, cart_count, lost_revenue in table_measures
    )
