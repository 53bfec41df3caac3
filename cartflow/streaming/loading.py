"""Streaming load steps: ingest batch files, enrich raw carts and merge records into the main table."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from cartflow.functions.times import utc_now, timestamp_ntz_literal
from cartflow.jobs.ingest import RECORD_LOCATION_COLUMNS, FILE_VALIDATION_COLUMNS
from cartflow.jobs.merge import merge_into_main
from cartflow.jobs.refresh import refresh_analytics
from cartflow.plans import enrichment
from cartflow.schemas import RECORD_SCHEMA, Table
from cartflow.session import checkpoint
from cartflow.sources.batches import (
    filter_valid_records,
    parse_batches,
    get_rejected_files,
)
from cartflow.sources.warehouse import Transaction
from cartflow.streaming.runner import BatchStep

INGESTED_RECORDS = Table(
    "ingested_records", RECORD_LOCATION_COLUMNS | RECORD_SCHEMA, time="event_timestamp"
)
INGEST_REJECTS = Table("ingest_rejects", FILE_VALIDATION_COLUMNS)
ENRICHED_CARTS = Table(
    "enriched_carts",
    RECORD_SCHEMA | {"risk_score": "decimal(3,2)"},
    time="event_timestamp",
)

type Clock = Callable[[], datetime]


def ingest_files(tx: Transaction, files: DataFrame) -> DataFrame:
    """Append and return the records from valid files, and log invalid files in the rejects table."""
    parsed = checkpoint(parse_batches(files).drop("content"))
    rejected = tx.append(INGEST_REJECTS, get_rejected_files(parsed))
    return tx.append(
        INGESTED_RECORDS,
        filter_valid_records(parsed).join(rejected, "file_path", "left_anti"),
        rebalance=False,
    )


def merge_arrivals(tx: Transaction, staged: DataFrame, clock: Clock = utc_now) -> None:
    """Upsert a batch into the main table. A late-arriving record never overwrites a newer one."""
    merge_into_main(tx, staged, clock(), keep_newest=True)


def merge_and_refresh(
    tx: Transaction, staged: DataFrame, clock: Clock = utc_now
) -> None:
    """Merge a batch and refresh the analytics tables for the affected partitions."""
    merge_arrivals(tx, staged, clock)
    refresh_analytics(tx, clock(), only_changes=True)


def load_files(tx: Transaction, files: DataFrame, clock: Clock = utc_now) -> None:
    """Run the hourly load incrementally on newly landed files: ingest, merge and refresh in one commit."""
    records = ingest_files(tx, files)
    merge_and_refresh(
        tx,
        records.withColumn("staging_load_date", timestamp_ntz_literal(clock())),
        clock,
    )


def build_enrichment_step(product_feed: DataFrame, user_feed: DataFrame) -> BatchStep:
    """Build a batch step that appends enriched, scored carts. The feeds are read and validated once, up front."""
    product_lookup, user_lookup = enrichment.build_required_lookups(
        product_feed, user_feed
    )

    def enrich_batch(tx: Transaction, raw_carts: DataFrame) -> None:
        records = enrichment.with_risk_score(
            enrichment.enrich(raw_carts, product_lookup, user_lookup)
        )
        tx.append(ENRICHED_CARTS, records, rebalance=False)

    return enrich_batch
