"""Dashboard summary tables: by day, by product category and by abandonment reason.

All three are built from rows of additive measures, at either cart or daily grain. This lets the
refresh job aggregate the carts once for all three tables, and rebuild the last two, which span the
full history, without rescanning the carts of unchanged periods.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions.numbers import percentage, rounded_divide
from cartflow.operators.aggregate import alias_columns, summarize
from cartflow.plans.cleaning import filter_valid_carts
from cartflow.schemas import DAILY_SUMMARY, MEAN_TYPE, MONEY_TYPE

# Cart columns the daily summary depends on. Changes to other columns cannot affect it.
DAILY_INPUT_COLUMNS = (
    "transaction_date",
    "user_id",
    "is_registered_user",
    "abandoned",
    "cart_value",
    "revenue",
    "potential_revenue",
    "total_products",
    "session_duration_minutes",
)
BREAKDOWN_KEYS = (
    "category_group",
    "primary_category",
    "abandoned",
    "abandonment_category",
)
AGGREGATE_KEYS = ("transaction_date", "has_valid_data", *BREAKDOWN_KEYS)
COUNTED_DEVICES = ("mobile", "desktop", "tablet")


def daily_summary(cleaned: DataFrame, aggregates: DataFrame | None = None) -> DataFrame:
    """Compute counts, rates, revenue, exact distinct users and averages for each date with valid carts.

    Given ``aggregates`` of the same carts, ``cleaned`` is scanned only for the non-additive distinct user count.
    Users are counted separately because a combined aggregation would shuffle every other measure per user and date.
    """
    daily_users = summarize(
        filter_valid_carts(cleaned),
        "transaction_date",
        total_users=F.count_distinct("user_id"),
    )
    cart_count = F.col("carts")
    is_completed = ~F.col("abandoned")
    daily_metrics = summarize(
        filter_valid_carts(
            to_aggregate_rows(cleaned) if aggregates is None else aggregates
        ),
        F.col("transaction_date").alias("summary_date"),
        total_carts=m.rows() if aggregates is None else F.sum(cart_count),
        total_completed_carts=m.completed_carts(cart_count),
        total_abandoned_carts=m.abandoned_carts(cart_count),
        abandonment_rate=m.abandonment_rate(cart_count),
        completion_rate=m.conversion_rate(cart_count),
        total_revenue=m.total("revenue", MONEY_TYPE),
        total_potential_revenue=(F.sum("revenue") + F.sum("potential_revenue")).cast(
            MONEY_TYPE
        ),
        lost_revenue=m.lost_revenue(MONEY_TYPE),
        # Valid carts always have a value and line items, but session duration may be null.
        avg_cart_value=m.rounded_mean("cart_value", MONEY_TYPE, cart_count),
        avg_completed_cart_value=m.rounded_mean(
            F.when(is_completed, F.col("cart_value")),
            MONEY_TYPE,
            F.when(is_completed, cart_count),
        ),
        registered_user_carts=(
            m.registered_carts() if aggregates is None else F.sum("registered_carts")
        ),
        guest_user_carts=(
            m.guest_carts() if aggregates is None else F.sum("guest_carts")
        ),
        avg_session_duration=m.rounded_mean(
            "session_minutes", MEAN_TYPE, F.col("timed_sessions")
        ),
        avg_products_per_cart=m.rounded_mean("lines", MEAN_TYPE, cart_count),
    )
    joined = daily_metrics.join(
        daily_users, F.col("summary_date").eqNullSafe(F.col("transaction_date"))
    )
    return joined.select(
        *(name for name in DAILY_SUMMARY.columns if name != "load_date")
    )


def to_aggregate_rows(cleaned: DataFrame) -> DataFrame:
    """Project each cart to a row of grouping keys and additive measures."""
    device = F.lower("device_type")
    return cleaned.select(
        *AGGREGATE_KEYS,
        "is_registered_user",
        "cart_value",
        "revenue",
        "potential_revenue",
        *alias_columns(
            carts=F.lit(1),
            registered_carts=F.col("is_registered_user").cast("int"),
            lines=F.col("total_products"),
            unit_prices=F.col("avg_product_price"),
            priced_carts=F.col("avg_product_price").isNotNull().cast("int"),
            session_minutes=F.col("session_duration_minutes"),
            timed_sessions=F.col("session_duration_minutes").isNotNull().cast("int"),
            **{
                f"{name}_carts": device.eqNullSafe(name).cast("int")
                for name in COUNTED_DEVICES
            },
        ),
    )


def daily_tallies(cleaned: DataFrame) -> DataFrame:
    """Aggregate valid carts by date and ``BREAKDOWN_KEYS``, and invalid carts by date only."""
    cart_measures = to_aggregate_rows(cleaned)
    breakdown_cols = (
        F.when(F.col("has_valid_data"), F.col(name)).alias(name)
        for name in BREAKDOWN_KEYS
    )
    sums = {
        name: F.sum(name)
        for name in cart_measures.columns
        if name not in (*AGGREGATE_KEYS, "is_registered_user")
    }
    counts = {
        "carts": m.rows(),
        "registered_carts": m.registered_carts(),
        "guest_carts": m.guest_carts(),
    }
    return summarize(
        cart_measures,
        "transaction_date",
        "has_valid_data",
        *breakdown_cols,
        **sums | counts,
    )


def _ratio_of_sums(numerator_col: str, denominator_col: str, data_type: str) -> Column:
    return rounded_divide(F.sum(numerator_col), F.sum(denominator_col), data_type)


def category_performance(aggregates: DataFrame) -> DataFrame:
    """Aggregate conversion, revenue and lost revenue by product category."""
    cart_count = F.sum("carts")
    abandoned_count = F.sum(F.when(F.col("abandoned"), F.col("carts")).otherwise(0))
    return summarize(
        filter_valid_carts(aggregates),
        "category_group",
        "primary_category",
        total_carts=cart_count,
        completed_carts=cart_count - abandoned_count,
        abandoned_carts=abandoned_count,
        abandonment_rate=percentage(abandoned_count, cart_count),
        total_revenue=m.total("revenue", MONEY_TYPE),
        potential_revenue=m.total("potential_revenue", MONEY_TYPE),
        lost_revenue=m.lost_revenue(MONEY_TYPE),
        revenue_per_completed_cart=rounded_divide(
            F.sum("revenue"), cart_count - abandoned_count, MONEY_TYPE
        ),
        avg_products_per_cart=_ratio_of_sums("lines", "carts", MEAN_TYPE),
        avg_product_price=_ratio_of_sums("unit_prices", "priced_carts", MONEY_TYPE),
        avg_session_duration=_ratio_of_sums(
            "session_minutes", "timed_sessions", MEAN_TYPE
        ),
    )


def abandonment_analysis(aggregates: DataFrame) -> DataFrame:
    """Aggregate abandoned carts by reason category: share of total, lost revenue, and counts by device and user type."""
    cart_count = F.sum("carts")
    return summarize(
        filter_valid_carts(aggregates).filter("abandoned"),
        "abandonment_category",
        total_abandoned_carts=cart_count,
        percentage_of_abandonments=m.percent_of_total(cart_count),
        total_lost_revenue=m.total("potential_revenue", MONEY_TYPE),
        avg_lost_cart_value=_ratio_of_sums("potential_revenue", "carts", MONEY_TYPE),
        avg_products_in_cart=_ratio_of_sums("lines", "carts", MEAN_TYPE),
        avg_session_duration=_ratio_of_sums(
            "session_minutes", "timed_sessions", MEAN_TYPE
        ),
        **{f"{name}_count": F.sum(f"{name}_carts") for name in COUNTED_DEVICES},
        registered_user_carts=F.sum("registered_carts"),
        guest_user_carts=cart_count - F.sum("registered_carts"),
    )
