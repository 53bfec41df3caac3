"""Queries that run each batch job end to end in a sandbox."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.times import calendar_day
from cartflow.jobs import hourly, ingest, produce, refresh, tables
from cartflow.jobs.merge import merge_into_main
from cartflow.jobs.publish import publish_reports
from cartflow.plans.cleaning import clean_carts, with_load_date
from cartflow.queries import dashboard
from cartflow.queries.sandbox import RUN_TIME, Sandbox
from cartflow.schemas import DAILY_SUMMARY, MAIN, RUN_LOG, STAGING
from cartflow.sources.exports import export_and_verify, read_batches
from cartflow.sources.tables import resolve_table_paths

PRODUCER_INPUTS = ("raw_carts", "shop_products", "shop_users")


def hourly_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the raw carts, write them as timestamped JSON batches and read the records back."""
    sandbox = Sandbox(spark, data_dir)
    produce.export_hourly_batches(*map(sandbox.input, PRODUCER_INPUTS), sandbox.landing)
    return read_batches(spark, sandbox.landing)


def first_load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the carts from the saved API pages, export them as JSON and return the verified export."""
    sandbox = Sandbox(spark, data_dir)
    return produce.export_initial_load(sandbox.input("api_payloads"), sandbox.folder)


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged records as JSON and read them back, failing on any mismatch."""
    sandbox = Sandbox(spark, data_dir)
    return export_and_verify(sandbox.input("cart_events"), sandbox.folder)


def copy_files_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid batch files from the landing directory and return the staging table."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.land(sandbox.input("landed_files"))
    with sandbox.warehouse.transaction() as tx:
        ingest.copy_to_staging(tx, sandbox.landing, RUN_TIME)
    return sandbox.warehouse.read(STAGING)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage valid records, including those in partly malformed files, and return the quarantine entries."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.land(sandbox.input("landed_files"))
    with sandbox.warehouse.transaction() as tx:
        ingest.copy_to_staging(tx, sandbox.landing, RUN_TIME, ingest.OnFault.QUARANTINE)
    return sandbox.warehouse.read(ingest.QUARANTINE).drop("content")


def archive_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and archive landed files in three runs, the last with no new files, and return the file inventory."""
    sandbox = Sandbox(spark, data_dir)
    directories = (sandbox.landing, f"{sandbox.folder}/archive")
    for run_time in sandbox.land_for_two_runs():
        ingest.load_and_archive(sandbox.warehouse, *directories, run_time)
    ingest.load_and_archive(
        sandbox.warehouse, *directories, RUN_TIME + timedelta(hours=1)
    )
    return ingest.build_file_inventory(sandbox.warehouse, *directories)


def upsert_main_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records, overwriting matching carts, and return the main table."""
    sandbox = Sandbox(spark, data_dir, MAIN, RUN_LOG)
    with sandbox.warehouse.transaction() as tx:
        merge_into_main(tx, sandbox.input("cart_events"), RUN_TIME)
    return sandbox.warehouse.read(MAIN)


def upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged records without overwriting newer events, and return the main table."""
    sandbox = Sandbox(spark, data_dir, MAIN)
    with sandbox.warehouse.transaction() as tx:
        merge_into_main(tx, sandbox.input("cart_events"), RUN_TIME, keep_newest=True)
    return sandbox.warehouse.read(MAIN)


def refresh_analytics_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four analytics tables and return control totals for the stored data."""
    sandbox = Sandbox(spark, data_dir, MAIN, RUN_LOG)
    with sandbox.warehouse.transaction() as tx:
        refresh.refresh_analytics(tx, RUN_TIME)
    return refresh.compute_control_totals(sandbox.warehouse.snapshot())


def incremental_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged records month by month, updating only the affected dates of the daily summary."""
    sandbox = Sandbox(spark, data_dir, MAIN)
    with sandbox.warehouse.transaction() as tx:
        tx.replace(DAILY_SUMMARY, dashboard.daily_summary(spark, data_dir))
    staged = sandbox.input("cart_events")
    load_month = F.trunc(F.col("staging_load_date").cast("date"), "month")
    for (month,) in sorted(staged.select(load_month).distinct().collect()):
        start, end = (
            F.add_months(calendar_day(month), offset).cast("timestamp_ntz")
            for offset in (0, 1)
        )
        monthly_batch = staged.filter(
            (F.col("staging_load_date") >= start) & (F.col("staging_load_date") < end)
        )
        with sandbox.warehouse.transaction() as tx:
            refresh.merge_and_update_daily_summary(tx, monthly_batch, RUN_TIME)
    return sandbox.warehouse.read(DAILY_SUMMARY).drop("load_date")


def hourly_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run copy, merge and refresh on the landed files and return the stored daily summary."""
    sandbox = Sandbox(spark, data_dir, MAIN, RUN_LOG)
    sandbox.land(sandbox.input("landed_files"))
    hourly.hourly_load(sandbox.warehouse, sandbox.landing, RUN_TIME)
    return sandbox.warehouse.read(DAILY_SUMMARY)


def hourly_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two hourly loads, stop the second after its merge and restart it; return the new run log entries."""
    sandbox = Sandbox(spark, data_dir, MAIN, RUN_LOG)
    for run_time, last_step in zip(sandbox.land_for_two_runs(), ("refresh", "merge")):
        hourly.hourly_load(
            sandbox.warehouse, sandbox.landing, run_time, last_step=last_step
        )
    reopened_warehouse = sandbox.reopened()
    hourly.hourly_load(reopened_warehouse, sandbox.landing, RUN_TIME)
    return (
        reopened_warehouse.read(RUN_LOG)
        .join(sandbox.input("run_log"), "run_id", "left_anti")
        .orderBy("run_id")
    )


def carts_to_dashboard_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the raw carts through batch export, staging, merge and refresh, and return the top-level KPIs."""
    sandbox = Sandbox(spark, data_dir, MAIN, RUN_LOG)
    return hourly.carts_to_dashboard(
        sandbox.warehouse,
        *map(sandbox.input, PRODUCER_INPUTS),
        sandbox.landing,
        RUN_TIME,
    )


def publish_business_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten dashboard reports and return the row and cart counts for each."""
    with Sandbox(spark, data_dir, MAIN).warehouse.transaction() as tx:
        return publish_reports(tx, with_load_date(clean_carts(tx.read(MAIN)), RUN_TIME))


def setup_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup twice on a warehouse containing only the main table and run log, then describe its tables."""
    sandbox = Sandbox(spark, data_dir, MAIN, RUN_LOG)
    for _ in range(2):
        with sandbox.warehouse.transaction() as tx:
            tables.create_tables(tx)
    return tables.describe_tables(sandbox.warehouse.snapshot())


def migrate_old_main_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add load-tracking columns to a legacy main table, rerun the migration a day later and return the table."""
    sandbox = Sandbox(spark, data_dir)
    with sandbox.warehouse.transaction() as tx:
        tables.import_table(
            tx,
            MAIN,
            resolve_table_paths(spark, data_dir, "old_main_cart_events"),
            in_place=True,
        )
    for run_time in (RUN_TIME, RUN_TIME + timedelta(days=1)):
        with sandbox.warehouse.transaction() as tx:
            tables.migrate_main(tx, run_time)
    return sandbox.warehouse.read(MAIN)
