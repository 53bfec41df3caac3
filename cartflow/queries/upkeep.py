"""Warehouse maintenance jobs, each run end to end in a sandbox."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.jobs import reconcile, repair
from cartflow.jobs.compaction import LOAD_HISTORY, compact_files, list_data_files
from cartflow.jobs.hourly import hourly_load
from cartflow.jobs.publish import compute_report_totals, store_reports
from cartflow.operators.aggregate import summarize
from cartflow.plans.audits import compare_daily_summaries
from cartflow.plans.cleaning import clean_carts
from cartflow.plans.reports import DASHBOARD_REPORTS
from cartflow.queries.sandbox import EARLIER_RUN_TIME, RUN_TIME, Sandbox
from cartflow.schemas import (
    CLEANED,
    DAILY_SUMMARY,
    LOAD_TRACKING_COLUMNS,
    MAIN,
    RUN_LOG,
)
from cartflow.session import checkpoint, run_concurrently


class _SimulatedInterruption(Exception):
    """Raised to simulate a failure partway through a run."""


def dashboard_follows_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals before an hourly run, after a failure mid-publish, and after a successful rerun."""
    sandbox = Sandbox(spark, data_dir, MAIN, RUN_LOG)
    sandbox.land(sandbox.input("landed_files"))

    def read_report_totals(phase: str) -> DataFrame:
        totals = compute_report_totals(
            {name: spark.table(name) for name in DASHBOARD_REPORTS}
        )
        return totals.select(F.lit(phase).alias("moment"), "*")

    def interrupt_run(cleaned: DataFrame) -> DataFrame:
        raise _SimulatedInterruption

    with sandbox.warehouse.transaction() as tx:
        store_reports(tx, clean_carts(tx.read(MAIN)))
    sandbox.warehouse.snapshot().create_views()
    totals_before = read_report_totals("before")

    *_, last_report = DASHBOARD_REPORTS
    with suppress(_SimulatedInterruption):
        reports = DASHBOARD_REPORTS | {last_report: interrupt_run}
        hourly_load(
            sandbox.warehouse,
            sandbox.landing,
            RUN_TIME,
            last_step="publish",
            reports=reports,
        )
    sandbox.warehouse.snapshot().create_views()
    totals_interrupted = read_report_totals("stopped")

    hourly_load(sandbox.reopened(), sandbox.landing, RUN_TIME, last_step="publish")
    return totals_before.union(totals_interrupted).union(read_report_totals("after"))


def replay_past_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an earlier hourly run on its original files in a separate warehouse and diff the daily summaries."""
    current, past = (Sandbox(spark, data_dir, MAIN, RUN_LOG) for _ in range(2))
    current.land(current.input("landed_files"), keep_times=True)
    run_concurrently(
        spark,
        lambda: hourly_load(current.warehouse, current.landing, RUN_TIME),
        lambda: hourly_load(
            past.warehouse,
            current.landing,
            EARLIER_RUN_TIME,
            modified_before=EARLIER_RUN_TIME,
        ),
    )
    return compare_daily_summaries(
        past.warehouse.read(DAILY_SUMMARY), current.warehouse.read(DAILY_SUMMARY)
    )


def trace_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly load and return whether each landed record reached the reports or which stage dropped it."""
    sandbox = Sandbox(spark, data_dir, MAIN, RUN_LOG)
    sandbox.land(sandbox.input("landed_files"), keep_times=True)
    hourly_load(sandbox.warehouse, sandbox.landing, RUN_TIME)
    with sandbox.warehouse.transaction() as tx:
        return reconcile.trace_records(tx, sandbox.landing)


def repair_guest_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill guest carts whose users now appear in the feed and return the stored user details of every cart."""
    sandbox = Sandbox(spark, data_dir, MAIN, RUN_LOG)
    with sandbox.warehouse.transaction() as tx:
        repair.repair_guest_carts(tx, sandbox.input("shop_users"), RUN_TIME)
    cart_users = tx.read(MAIN).select(
        "cart_id",
        "user_id",
        "user_name",
        "user_age",
        "user_gender",
        *LOAD_TRACKING_COLUMNS
    )
    return cart_users.join(
        tx.read(CLEANED).select("cart_id", "is_registered_user", "data_quality_score"),
        "cart_id",
    )


def compact_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the hourly files of all staged records and return daily totals with file counts before and after."""
    sandbox = Sandbox(spark, data_dir, period="day")

    def count_files_per_day(count_column: str) -> DataFrame:
        files = list_data_files(sandbox.warehouse.snapshot(), LOAD_HISTORY)
        return summarize(
            files,
            F.col("period").cast("date").alias("load_day"),
            **{count_column: m.rows()}
        )

    with sandbox.hourly_history(LOAD_HISTORY, sandbox.input("cart_events")):
        file_counts_before = checkpoint(count_files_per_day("files_before"))
        for _ in range(2):
            with sandbox.warehouse.transaction() as tx:
                compact_files(tx, LOAD_HISTORY)
    daily_totals = summarize(
        sandbox.warehouse.read(LOAD_HISTORY),
        F.col("staging_load_date").cast("date").alias("load_day"),
        load_hours=F.expr("bit_count(bit_or(shiftleft(1, hour(staging_load_date))))"),
        stored_rows=m.rows(),
        carts=F.count_distinct("cart_id"),
        revenue=m.total("revenue"),
        potential_revenue=m.total("potential_revenue"),
    )
    return daily_totals.join(file_counts_before, "load_day").join(
        count_files_per_day("files_after"), "load_day"
    )
