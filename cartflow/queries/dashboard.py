"""Queries for the cleaned carts and the dashboard reports built on them."""

from pyspark.sql import DataFrame, SparkSession

from cartflow.jobs.refresh import USER_SKETCHES
from cartflow.plans import cleaning, estimates, reports, summaries, trends
from cartflow.plans.cleaning import clean_carts, with_load_date
from cartflow.queries.sandbox import RUN_TIME, Sandbox
from cartflow.sources.tables import read_table


def cleaned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored carts with defaults, calendar fields, groupings, a validity flag and a quality score."""
    return with_load_date(
        clean_carts(read_table(spark, data_dir, "main_cart_events")), RUN_TIME
    )


def reason_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-text abandonment reason to its category, with cart count and lost revenue."""
    return cleaning.reason_category_map(read_table(spark, data_dir, "main_cart_events"))


def category_group_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored product category to its reporting group, to expose gaps in the mapping rules."""
    return cleaning.category_group_map(read_table(spark, data_dir, "main_cart_events"))


def daily_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize invalid carts, quality score deductions and revenue excluded from reports per day."""
    return cleaning.daily_data_quality(read_table(spark, data_dir, "main_cart_events"))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary table of cart counts, rates, revenue, users and averages."""
    return with_load_date(
        summaries.daily_summary(cleaned_carts(spark, data_dir)), RUN_TIME
    )


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of conversion, revenue and lost revenue per product category."""
    aggregate_rows = summaries.to_aggregate_rows(cleaned_carts(spark, data_dir))
    return with_load_date(summaries.category_performance(aggregate_rows), RUN_TIME)


def abandonment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of abandoned carts per reason category, with share, device and guest metrics."""
    aggregate_rows = summaries.to_aggregate_rows(cleaned_carts(spark, data_dir))
    return with_load_date(summaries.abandonment_analysis(aggregate_rows), RUN_TIME)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-level KPIs across all valid carts."""
    return reports.executive_summary(cleaned_carts(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart count, abandonment rate, revenue and lost revenue per day."""
    return reports.daily_trend(cleaned_carts(spark, data_dir))


def abandonment_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lost revenue and the share of abandoned carts for each known reason category."""
    return reports.abandonment_reason_breakdown(cleaned_carts(spark, data_dir))


def device_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion, abandonment and revenue per device type."""
    return reports.device_performance(cleaned_carts(spark, data_dir))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion and revenue for each product category mapped to a reporting group."""
    return reports.category_report(cleaned_carts(spark, data_dir))


def hourly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cart count, abandonment and revenue by hour of day."""
    return reports.hourly_performance(cleaned_carts(spark, data_dir))


def demographics_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abandonment and revenue by age band and gender."""
    return reports.demographics_performance(cleaned_carts(spark, data_dir))


def cart_size_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abandonment, revenue and cart value range per cart size band."""
    return reports.cart_size_analysis(cleaned_carts(spark, data_dir))


def revenue_recovery_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize abandoned cart segments, with recoverable revenue and a recommended action for each."""
    return reports.revenue_recovery_opportunities(cleaned_carts(spark, data_dir))


def session_duration_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion and cart value by session duration."""
    return reports.session_duration_impact(cleaned_carts(spark, data_dir))


def registered_vs_guest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare registered shoppers with guests on conversion, revenue and session duration."""
    return reports.registered_vs_guest(cleaned_carts(spark, data_dir))


def daily_revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily gap between realized and possible revenue, with a seven-day rate and a running total."""
    return trends.daily_revenue_gap(cleaned_carts(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard measures for every combination of dimensions, with exact distinct user counts."""
    return trends.dashboard_cube(cleaned_carts(spark, data_dir))


def weekday_hour_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and lost revenue by weekday and hour, as a dense grid for a heat map."""
    return trends.weekday_hour_conversion(cleaned_carts(spark, data_dir))


def abandonment_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abandonment per day and device, flagging spikes above the device's trailing baseline."""
    return trends.abandonment_spike_alerts(cleaned_carts(spark, data_dir))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shoppers per day, week, month and overall from stored daily sketches."""
    with Sandbox(spark, data_dir).warehouse.transaction() as tx:
        sketches = tx.replace(
            USER_SKETCHES, estimates.daily_user_sketches(cleaned_carts(spark, data_dir))
        )
    return estimates.unique_users_by_period(sketches)


def approx_cart_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of cart value per category group and outcome."""
    return estimates.cart_value_quantiles(cleaned_carts(spark, data_dir))
