"""Producer jobs that transform raw carts into enriched JSON records."""

import logging
from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.plans import enrichment
from cartflow.schemas import LEGACY_TIMESTAMP_FIELD, RECORD_SCHEMA, conform_to_schema
from cartflow.session import checkpoint, run_concurrently
from cartflow.sources import pages
from cartflow.sources.exports import export_and_verify, write_batches

log = logging.getLogger(__name__)

BATCH_LOG_FORMAT = (
    "Batch %(event_timestamp)s: %(total_carts)s carts with %(unique_cart_ids)s distinct ids, "
    "%(abandonment_rate)s%% abandoned, revenue %(total_revenue)s, lost revenue %(lost_revenue)s."
)


def export_hourly_batches(
    raw_carts: DataFrame, products: DataFrame, users: DataFrame, output_dir: str
) -> DataFrame:
    """Enrich raw carts and write one batch per batch timestamp to ``output_dir`` for the copy job.

    Fails before writing anything if the product or user feed is empty. Per-batch metrics are
    stored alongside each batch, returned, and logged if INFO logging is enabled.
    """
    price_lookup, shopper_lookup = enrichment.build_required_lookups(products, users)
    records = checkpoint(
        conform_to_schema(
            enrichment.enrich(raw_carts, price_lookup, shopper_lookup), RECORD_SCHEMA
        )
    )
    batch_metrics = write_batches(records, output_dir)
    if log.isEnabledFor(logging.INFO):
        for batch in batch_metrics.orderBy("event_timestamp").toLocalIterator():
            log.info(BATCH_LOG_FORMAT, batch.asDict())
    return batch_metrics


def build_initial_load_records(api_pages: DataFrame) -> DataFrame:
    """Parse carts from saved API pages and enrich them with the earliest fetched entry per product and user."""
    carts, price_lookup, shopper_lookup = run_concurrently(
        api_pages.sparkSession,
        lambda: checkpoint(pages.parse_cart_entries(api_pages)),
        lambda: enrichment.build_price_lookup(
            pages.get_earliest_entries(
                pages.parse_product_entries(api_pages), "product_id"
            )
        ),
        lambda: enrichment.build_shopper_lookup(
            pages.get_earliest_entries(pages.parse_user_entries(api_pages), "user_id")
        ),
    )
    event_time = F.col("fetched_at") - F.make_dt_interval(
        secs=F.col("hours_ago") * 3600
    )
    valid_event_time = F.when(F.year(event_time).between(MINYEAR, MAXYEAR), event_time)
    return conform_to_schema(
        enrichment.enrich(carts, price_lookup, shopper_lookup, valid_event_time),
        RECORD_SCHEMA,
    )


def export_initial_load(api_pages: DataFrame, output_dir: str) -> DataFrame:
    """Export the initial load records to ``output_dir`` as JSON and verify them, overwriting any previous export.

    The export uses the legacy field name for the event timestamp. Returns the records as read
    back from the export, with the current field name restored.
    """
    records = checkpoint(
        build_initial_load_records(api_pages).withColumnRenamed(
            "event_timestamp", LEGACY_TIMESTAMP_FIELD
        )
    )
    return export_and_verify(records, output_dir).withColumnRenamed(
        LEGACY_TIMESTAMP_FIELD, "event_timestamp"
    )
