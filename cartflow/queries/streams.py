"""Queries that replay a full table through each streaming job, restarting from its checkpoint between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartflow.queries.sandbox import RUN_TIME, Sandbox
from cartflow.schemas import CATEGORY_PERFORMANCE, DAILY_SUMMARY, MAIN, RUN_LOG
from cartflow.streaming import events, loading, reminders, visits

STAGED_RECORDS = ("cart_events", "staging_load_date")


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each batch file exactly once as it lands, and return the ingested records."""
    return (
        Sandbox(spark, data_dir)
        .replay_files(loading.ingest_files)
        .read(loading.INGESTED_RECORDS)
    )


def stream_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, merge and refresh on newly landed files only, and return the stored daily summary."""
    step = partial(loading.load_files, clock=lambda: RUN_TIME)
    return (
        Sandbox(spark, data_dir, MAIN, RUN_LOG).replay_files(step).read(DAILY_SUMMARY)
    )


def stream_upsert_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch of staged records, keeping the latest record per cart, and return the main table."""
    step = partial(loading.merge_arrivals, clock=lambda: RUN_TIME)
    return (
        Sandbox(spark, data_dir, MAIN, RUN_LOG).replay(*STAGED_RECORDS, step).read(MAIN)
    )


def stream_refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run merge and refresh for each micro-batch of staged records, and return the stored category table."""
    step = partial(loading.merge_and_refresh, clock=lambda: RUN_TIME)
    warehouse = Sandbox(spark, data_dir, MAIN, RUN_LOG).replay(*STAGED_RECORDS, step)
    return warehouse.read(CATEGORY_PERFORMANCE).drop("load_date")


def stream_enrich_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and score the raw carts as they arrive, and return the stored records."""
    sandbox = Sandbox(spark, data_dir)
    step = loading.build_enrichment_step(
        sandbox.input("shop_products"), sandbox.input("shop_users")
    )
    return sandbox.replay("raw_carts", "batch_time", step).read(loading.ENRICHED_CARTS)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated event history from staged records that may include redeliveries."""
    warehouse = Sandbox(spark, data_dir).replay(*STAGED_RECORDS, events.extend_history)
    return warehouse.read(events.EVENT_HISTORY).drop("event_id")


def stream_hourly_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain abandonment metrics per event hour and device, updating past hours for late-arriving records."""
    warehouse = Sandbox(spark, data_dir).replay(
        *STAGED_RECORDS, events.update_hourly_abandonment
    )
    return warehouse.read(events.HOURLY_ABANDONMENT)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each shopper's streamed events into visits and flag those that include a purchase."""
    warehouse = Sandbox(spark, data_dir).replay(
        *STAGED_RECORDS, visits.update_visits, visits.FIELDS
    )
    return warehouse.read(visits.VISITS)


def stream_cart_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track abandoned carts that are not purchased within a day, and return the reminders that are due."""
    warehouse = Sandbox(spark, data_dir).replay(
        *STAGED_RECORDS, reminders.update_reminders, reminders.INPUT_FIELDS
    )
    return reminders.get_due_reminders(warehouse.snapshot(), RUN_TIME)
