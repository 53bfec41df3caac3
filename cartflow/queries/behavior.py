"""Queries on shopper behavior over time and the models trained on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartflow.models import conversion, forecast, risk, segments, themes
from cartflow.plans import shoppers
from cartflow.plans.cleaning import get_shopper_carts
from cartflow.queries import dashboard
from cartflow.session import new_scratch_path
from cartflow.sources.tables import read_table

# The abandonment model is trained on carts before this date and scores the rest.
FIRST_SCORED_DAY = date(2025, 3, 11)


def _read_shopper_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_shopper_carts(read_table(spark, data_dir, "main_cart_events"))


def user_cart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each shopper's carts, realized and lost revenue, most used device and longest abandonment streak."""
    return shoppers.user_cart_profile(_read_shopper_carts(spark, data_dir))


def abandoned_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each abandoned cart to the same shopper's next purchase within a week."""
    return shoppers.abandoned_cart_recovery(_read_shopper_carts(spark, data_dir))


def observed_recovery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed revenue recovery rate per reason category with the assumed 25%."""
    return shoppers.observed_recovery_rates(_read_shopper_carts(spark, data_dir))


def recovery_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-recovery curve for unprompted purchases, to inform reminder timing."""
    return shoppers.recovery_time_curve(_read_shopper_carts(spark, data_dir))


def cross_device_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down cart recoveries by abandonment device and purchase device."""
    return shoppers.cross_device_recovery(_read_shopper_carts(spark, data_dir))


def recovery_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List registered shoppers whose latest cart is abandoned, with the revenue at risk and a follow-up action."""
    return shoppers.recovery_contact_list(_read_shopper_carts(spark, data_dir))


def weekly_cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and conversion for weekly shopper cohorts, split by first-cart outcome."""
    return shoppers.weekly_cohort_conversion(_read_shopper_carts(spark, data_dir))


def eventual_conversion_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that an abandoned cart eventually leads to a purchase, per reason category."""
    return conversion.eventual_conversion_by_reason(
        _read_shopper_carts(spark, data_dir)
    )


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into five segments by activity, abandonment and cart value."""
    return segments.segment_shoppers(_read_shopper_carts(spark, data_dir))


def abandonment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an abandonment model on earlier carts, save and reload it, and score later carts."""
    cleaned_carts = dashboard.cleaned_carts(spark, data_dir)
    return risk.train_and_score(
        cleaned_carts, FIRST_SCORED_DAY, new_scratch_path(spark, "model")
    ).scores


def risk_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the additive risk rule's weights on observed outcomes and compare them with the fixed weights."""
    return risk.fit_risk_factor_weights(dashboard.cleaned_carts(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of revenue and lost revenue per category group from trend and weekly seasonality."""
    return forecast.forecast_daily_revenue(dashboard.cleaned_carts(spark, data_dir))


def other_reason_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring themes in reasons that the keyword rules classify as 'Other', with their lost revenue."""
    return themes.other_reason_themes(read_table(spark, data_dir, "main_cart_events"))
