"""Shopper analytics: profiles, abandoned cart recovery and cohort retention.

All functions take the output of ``cleaning.get_shopper_carts``. Shared accounts can heavily skew
``user_id``, so cart sequences use running aggregates instead of a plain window partitioned by user.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions import rules
from cartflow.functions.numbers import percentage
from cartflow.functions.times import interval
from cartflow.operators.aggregate import (
    max_row_per_key,
    alias_columns,
    union_by_name,
    summarize,
)
from cartflow.operators.running import min_after, sum_before, with_running_aggregates
from cartflow.plans.reports import ASSUMED_RECOVERY_SHARE
from cartflow.schemas import RATE_TYPE
from cartflow.session import checkpoint

CART_ORDER = ("cart_time", "cart_id")
RECOVERY_WINDOW = timedelta(hours=168)
RECOVERY_CURVE_HOURS = (1, 3, 6, 12, 24, 48, 72, 168)


def user_cart_profile(carts: DataFrame) -> DataFrame:
    """Compute each shopper's cart counts, realized and lost revenue, most used device and longest abandonment streak."""
    profiles = summarize(
        carts,
        "user_id",
        total_carts=m.rows(),
        abandoned_carts=m.abandoned_carts(),
        total_revenue=m.won_revenue(),
        lost_revenue=m.lost_revenue(),
        first_cart_at=F.min("cart_time"),
        last_cart_at=F.max("cart_time"),
        usual_device=F.mode("device_type", deterministic=True),
    )
    # Gaps and islands: abandoned carts in the same streak have the same number of prior purchases.
    with_purchase_count = with_running_aggregates(
        carts.select("user_id", *CART_ORDER, "abandoned"),
        "user_id",
        CART_ORDER,
        purchases=sum_before(F.when(~F.col("abandoned"), 1)),
    )
    streaks = summarize(
        with_purchase_count.filter("abandoned"), "user_id", "purchases", length=m.rows()
    )
    longest_streaks = summarize(
        streaks, "user_id", longest_abandoned_run=F.max("length")
    )
    return profiles.join(longest_streaks, "user_id", "left").fillna(
        {"longest_abandoned_run": 0}
    )


def abandoned_cart_recovery(carts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Match each abandoned cart to the shopper's next purchase within a week, retaining ``keep`` columns from both."""
    # Purchases sort first on timestamp ties, so a matched purchase is strictly later than the abandoned cart.
    with_next_purchase = with_running_aggregates(
        carts.select(
            "user_id", *CART_ORDER, "abandoned", "revenue", "potential_revenue", *keep
        ),
        "user_id",
        ["cart_time", "abandoned", "cart_id"],
        purchase=min_after(
            F.when(~F.col("abandoned"), F.struct(*CART_ORDER, "revenue", *keep))
        ),
    )
    recovery = F.when(
        F.col("purchase.cart_time") <= F.col("cart_time") + interval(RECOVERY_WINDOW),
        F.col("purchase"),
    )
    return with_next_purchase.filter("abandoned").select(
        "cart_id",
        "user_id",
        *keep,
        *alias_columns(
            abandoned_at=F.col("cart_time"),
            lost_revenue=F.col("potential_revenue"),
            recovery_cart_id=recovery["cart_id"],
            recovered_at=recovery["cart_time"],
            recovery_revenue=recovery["revenue"],
            **{f"recovery_{name}": recovery[name] for name in keep},
        ),
    )


def _recovery_with_open_window_flag(carts: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``abandoned_cart_recovery`` with a flag for recovery windows still open as of the latest cart time."""
    is_open = (
        F.col("abandoned_at") + interval(RECOVERY_WINDOW)
        > carts.agg(F.max("cart_time")).scalar()
    )
    return abandoned_cart_recovery(carts, keep).withColumn("is_open", is_open)


def observed_recovery_rates(carts: DataFrame) -> DataFrame:
    """Compare the share of lost revenue recovered within a week to the assumed share, per reason category.

    Several abandoned carts can precede one purchase. Last-touch attribution, capped at the abandoned
    cart's value, avoids double counting. Carts with an open recovery window would bias the rate
    downward, so they count only toward ``open_carts``, even if already recovered.
    """
    category = F.col("abandonment_category")
    lost_revenue = F.col("lost_revenue")
    is_open = F.col("is_open")
    recoveries = checkpoint(
        _recovery_with_open_window_flag(carts, keep=["abandonment_category"])
    )
    order_cols = [
        "abandoned_at",
        "cart_id",
        "abandonment_category",
        "lost_revenue",
        "recovery_revenue",
        "is_open",
    ]
    attributed_carts = max_row_per_key(
        recoveries.dropna(subset="recovery_cart_id"), ["recovery_cart_id"], order_cols
    ).filter(~is_open)
    attributed_revenue = attributed_carts.select(
        category,
        F.greatest(F.least(lost_revenue, "recovery_revenue"), F.lit(0)).alias(
            "recovered"
        ),
    )
    return summarize(
        union_by_name(
            [
                recoveries.select(
                    category,
                    is_open,
                    F.when(~is_open, lost_revenue).alias("lost_revenue"),
                ),
                attributed_revenue,
            ]
        ),
        category,
        abandoned_carts=F.count(lost_revenue),
        open_carts=F.count_if(is_open),
        recovered_carts=F.count("recovered"),
        lost_revenue=m.total(lost_revenue),
        recovered_revenue=m.total("recovered"),
        observed_percentage=percentage(m.total("recovered"), F.sum(lost_revenue)),
        assumed_percentage=F.lit(ASSUMED_RECOVERY_SHARE * 100).cast(RATE_TYPE),
    )


def recovery_time_curve(carts: DataFrame) -> DataFrame:
    """Compute the cumulative recovery rate of abandoned carts at each time horizon.

    Once the curve flattens, reminders no longer reach shoppers who would have returned anyway.
    A cart counts only toward horizons that have fully elapsed as of the latest cart time.
    """
    latest_cart_time = carts.agg(F.max("cart_time")).scalar()
    abandoned_at = F.col("abandoned_at")

    def build_curve_point(hours: int) -> Column:
        deadline = abandoned_at + interval(timedelta(hours=hours))
        is_closed = deadline <= F.col("latest")
        observed_count = F.count_if(is_closed)
        recovered_count = F.count_if(is_closed & (F.col("recovered_at") <= deadline))
        return F.struct(
            *alias_columns(
                waiting_hours=F.lit(hours),
                abandoned_carts=observed_count,
                recovered_carts=recovered_count,
                recovery_rate=percentage(recovered_count, observed_count),
            )
        )

    recoveries = abandoned_cart_recovery(carts).withColumn("latest", latest_cart_time)
    return summarize(
        recoveries, curve=F.array(*map(build_curve_point, RECOVERY_CURVE_HOURS))
    ).select(F.inline("curve"))


def cross_device_recovery(carts: DataFrame) -> DataFrame:
    """Aggregate abandoned carts by original device and recovery device (null if not recovered).

    Shoppers who browse on mobile and check out on desktop make mobile conversion look worse than it is.
    Carts with an open recovery window count only toward ``open_carts``.
    """
    is_closed = ~F.col("is_open")
    closed_count = F.count_if(is_closed)
    return summarize(
        _recovery_with_open_window_flag(carts, keep=["device_type"]),
        "device_type",
        "recovery_device_type",
        abandoned_carts=closed_count,
        open_carts=F.count_if("is_open"),
        percentage_of_device=percentage(
            closed_count, F.sum(closed_count).over(Window.partitionBy("device_type"))
        ),
        lost_revenue=m.total(F.when(is_closed, F.col("lost_revenue"))),
    )


def recovery_contact_list(carts: DataFrame) -> DataFrame:
    """List registered shoppers whose last cart is abandoned, with cart count and value since their last purchase."""
    last_cart_cols = (
        *CART_ORDER,
        "user_name",
        "is_registered_user",
        "abandonment_category",
    )
    with_next_purchase = with_running_aggregates(
        carts.select("user_id", *last_cart_cols, "abandoned", "potential_revenue"),
        "user_id",
        CART_ORDER,
        next_purchase_at=min_after(F.when(~F.col("abandoned"), F.col("cart_time"))),
    )
    shoppers = summarize(
        with_next_purchase.filter("abandoned AND next_purchase_at IS NULL"),
        "user_id",
        last=F.max(F.struct(*last_cart_cols)),
        open_carts=m.rows(),
        open_value=m.total("potential_revenue"),
    )
    return shoppers.filter("last.is_registered_user").select(
        "user_id",
        "last.cart_id",
        "last.user_name",
        F.col("last.cart_time").alias("abandoned_at"),
        "last.abandonment_category",
        "open_carts",
        "open_value",
        rules.follow_up_action(F.col("last.abandonment_category")).alias(
            "recommended_action"
        ),
    )


def weekly_cohort_conversion(carts: DataFrame) -> DataFrame:
    """Compute weekly retention and conversion for cohorts defined by the week and outcome of the first cart."""
    weekly_activity = summarize(
        carts,
        "user_id",
        F.trunc("transaction_date", "week").alias("week"),
        first=F.min(F.struct(*CART_ORDER, "abandoned")),
        bought=F.bool_or(~F.col("abandoned")),
        revenue=m.won_revenue(),
    )
    # Skew is not a concern for this window: even a shared account now has only one row per week.
    user_window = Window.partitionBy("user_id")
    with_cohort = weekly_activity.withColumns(
        {
            "cohort_week": F.min("week").over(user_window),
            "first_abandoned": F.min("first").over(user_window)["abandoned"],
        }
    )
    cohort_keys = ("cohort_week", "first_abandoned")
    return summarize(
        with_cohort,
        *cohort_keys,
        F.expr("int(datediff(week, cohort_week) div 7) AS week_offset"),
        cohort_users=F.max(m.rows()).over(Window.partitionBy(*cohort_keys)),
        active_users=m.rows(),
        buying_users=F.count_if("bought"),
        revenue=m.total("revenue"),
    )
