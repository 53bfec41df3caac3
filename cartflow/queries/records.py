"""Queries on the ingestion layer: API pages, batch files, staging and the run log."""

from pyspark.sql import DataFrame, SparkSession

from cartflow.jobs.produce import build_initial_load_records
from cartflow.operators.assertions import find_key_violations
from cartflow.plans import audits, deliveries, estimates, history, insights, merging
from cartflow.queries import dashboard
from cartflow.queries.sandbox import RUN_TIME
from cartflow.sources import pages
from cartflow.sources.tables import read_table


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cart_events")


def _read_main(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "main_cart_events")


def payload_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse products from the saved API pages into typed rows, including the discounted unit price."""
    return pages.parse_product_entries(read_table(spark, data_dir, "api_payloads"))


def payload_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user in the saved API pages."""
    return pages.get_latest_users(read_table(spark, data_dir, "api_payloads"))


def payload_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten carts from the saved API pages to one row per line item, preserving empty carts."""
    return pages.parse_cart_lines(read_table(spark, data_dir, "api_payloads"))


def first_load_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the cart count, abandonment rate, revenue and lost revenue from the saved API pages for display."""
    return insights.format_overview(
        build_initial_load_records(read_table(spark, data_dir, "api_payloads"))
    )


def batch_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file against the naming convention and the declared record schema."""
    return deliveries.validate_files(read_table(spark, data_dir, "landed_files"))


def batch_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing the JSON fields in landed batches with the declared fields."""
    return deliveries.detect_schema_drift(read_table(spark, data_dir, "landed_files"))


def resent_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batch files redelivered unchanged and count the duplicate records the copy job stages from them."""
    return deliveries.find_redelivered_files(
        read_table(spark, data_dir, "landed_files")
    )


def batch_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batch files, missed hourly deliveries and late files per day, up to the run time."""
    return deliveries.delivery_calendar(
        read_table(spark, data_dir, "landed_files"), RUN_TIME
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each delivered batch: row count, distinct carts, abandonment rate, revenue and cart IDs."""
    return insights.batch_summary(_read_staging(spark, data_dir))


def device_abandonment_insight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abandonment per device from the uncleaned staged records, with a formatted percentage."""
    return insights.device_abandonment(_read_staging(spark, data_dir))


def revenue_by_cart_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per cart size band from the uncleaned staged records."""
    return insights.revenue_by_cart_size(_read_staging(spark, data_dir))


def top_abandonment_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent free-text reasons among abandoned staged records."""
    return insights.top_abandonment_reasons(_read_staging(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared or automated accounts that produce a large share of the staged records."""
    return estimates.find_heavy_users(_read_staging(spark, data_dir))


def staging_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged records that violate each key, validity or producer rule."""
    return audits.staging_rule_violations(_read_staging(spark, data_dir))


def repeated_cart_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate staged cart IDs that the merge must resolve, with their row counts."""
    return find_key_violations(_read_staging(spark, data_dir), "cart_id")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag and the number of records that are stale on arrival, per load date."""
    return history.late_arrival_profile(_read_staging(spark, data_dir))


def latest_event_per_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged record for each cart."""
    return merging.latest_event_per_cart(_read_staging(spark, data_dir))


def dedup_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered staged records, keeping one event per cart and batch."""
    return merging.dedup_by_batch(_read_staging(spark, data_dir))


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge action (insert, update or no-op) and changed fields for each cart."""
    return merging.build_change_feed(
        _read_main(spark, data_dir), _read_staging(spark, data_dir)
    )


def cart_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart IDs shared by multiple users, where a merge would overwrite another user's cart."""
    return history.cart_id_collisions(
        _read_staging(spark, data_dir), _read_main(spark, data_dir)
    )


def cart_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each cart with its validity period, flagging carts that were later purchased."""
    return history.cart_version_history(
        _read_staging(spark, data_dir), _read_main(spark, data_dir)
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in staging, main and the four analytics tables for reconciliation across layers."""
    return audits.count_layer_rows(
        staging_rows=_read_staging(spark, data_dir),
        main_rows=_read_main(spark, data_dir),
        cleaned_rows=dashboard.cleaned_carts(spark, data_dir),
        daily_rows=dashboard.daily_summary(spark, data_dir),
        category_rows=dashboard.category_performance(spark, data_dir),
        abandonment_rows=dashboard.abandonment_analysis(spark, data_dir),
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest twenty run log entries."""
    return audits.recent_runs(read_table(spark, data_dir, "run_log"))


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged merge to its refresh to detect incomplete runs, skipped hours and count mismatches."""
    return audits.run_log_audit(read_table(spark, data_dir, "run_log"))
