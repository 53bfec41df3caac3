"""Scheduled pipelines that orchestrate the individual jobs."""

from datetime import datetime

from pyspark.sql import DataFrame

from cartflow.jobs.bookkeeping import run_once
from cartflow.jobs.ingest import OnFault, copy_to_staging
from cartflow.jobs.merge import merge_into_main
from cartflow.jobs.produce import export_hourly_batches
from cartflow.jobs.publish import Reports, register_catalog_views, store_reports
from cartflow.jobs.refresh import refresh_analytics
from cartflow.jobs.tables import create_tables
from cartflow.plans.reports import DASHBOARD_REPORTS, executive_summary
from cartflow.schemas import CLEANED, STAGING
from cartflow.sources.warehouse import Warehouse

LOAD_STEPS = ("copy", "merge", "refresh", "publish")


def hourly_load(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    on_fault: OnFault = OnFault.SKIP_FILE,
    limit_text: bool = True,
    last_step: str = "refresh",
    modified_before: datetime | None = None,
    reports: Reports = DASHBOARD_REPORTS,
    database: str | None = None,
) -> None:
    """Copy batch files from ``landing`` to staging, merge them and rebuild the analytics tables.

    Each step commits separately and runs only if the previous step succeeded. ``run_time`` identifies
    the run: rerunning with the same value skips completed steps. Use ``modified_before`` to replay
    a past run on its original input files.

    If ``last_step`` is 'publish', the ``reports`` are then replaced atomically. All tables are registered
    as views in this session, and in the catalog ``database`` if one is given.
    """
    steps = {
        "copy": lambda tx: copy_to_staging(
            tx, landing, run_time, on_fault, limit_text, modified_before
        ),
        "merge": lambda tx: merge_into_main(tx, tx.read(STAGING), run_time),
        "refresh": lambda tx: refresh_analytics(tx, run_time),
        "publish": lambda tx: store_reports(tx, tx.read(CLEANED), reports),
    }
    with warehouse.transaction() as tx:
        create_tables(tx)
    for step_name in LOAD_STEPS[: LOAD_STEPS.index(last_step) + 1]:
        run_once(
            warehouse, f"hourly_{step_name}", run_time.isoformat(), steps[step_name]
        )
    if last_step == "publish":
        snapshot = warehouse.snapshot()
        snapshot.create_views()
        if database:
            register_catalog_views(snapshot, database)


def carts_to_dashboard(
    warehouse: Warehouse,
    raw_carts: DataFrame,
    product_feed: DataFrame,
    user_feed: DataFrame,
    landing: str,
    run_time: datetime,
) -> DataFrame:
    """Export and load batches in one run to avoid reading a partial export, and return the executive summary.

    This run generates its own batches, so string length limits are disabled and any other validation error fails it.
    """
    export_hourly_batches(raw_carts, product_feed, user_feed, landing)
    hourly_load(warehouse, landing, run_time, OnFault.FAIL, limit_text=False)
    return executive_summary(warehouse.read(CLEANED))
