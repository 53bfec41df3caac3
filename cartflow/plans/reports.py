"""Business reports, each a single aggregation of the cleaned carts, sorted for display.

Dashboard reports accept an optional ``tallies``, the output of ``build_report_aggregates`` for the same carts,
and roll it up instead. The carts are then scanned only for the executive summary's distinct user count.

Only the executive summary splits revenue by outcome. The others sum ``revenue`` and
``potential_revenue`` over all their carts, so results differ when a record has both amounts set.
"""

from collections.abc import Callable
from decimal import Decimal
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions import rules
from cartflow.functions.numbers import percentage, rounded_divide, ratio
from cartflow.operators.aggregate import alias_columns, summarize
from cartflow.plans.cleaning import filter_valid_carts
from cartflow.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE

# Priority score weights for a recovery segment's cart count, recoverable revenue and average cart value.
POINTS_PER_CART = Decimal("0.3")
POINTS_PER_REVENUE = Decimal("0.0005")
POINTS_PER_AVG_VALUE = Decimal("0.002")
ASSUMED_RECOVERY_SHARE = Decimal("0.25")

# Each dashboard report groups by a subset of one grouping set. Grouping by all keys would yield nearly one row per cart.
BREAKDOWNS = {
    "time": ("transaction_date", "transaction_hour"),
    "shopper": (
        "age_group",
        "user_gender",
        "is_registered_user",
        "category_group",
        "primary_category",
    ),
    "session": (
        "session_duration_range",
        "device_type",
        "cart_size_category",
        "abandonment_category",
    ),
}
AVERAGED_COLUMNS = (
    "cart_value",
    "potential_revenue",
    "avg_product_price",
    "total_products",
    "session_duration_minutes",
)


def _with_report_columns(cleaned: DataFrame) -> DataFrame:
    age = F.col("user_age")
    return cleaned.withColumns(
        {
            "age_group": F.when(age.isNull(), rules.UNKNOWN).otherwise(
                rules.assign_band(age, rules.AGE_GROUPS)
            ),
            "session_duration_range": rules.assign_band(
                F.col("session_duration_minutes"), rules.SESSION_DURATION_BANDS
            ),
            "lowest_value": F.col("cart_value"),
            "highest_value": F.col("cart_value"),
        }
    )


def build_report_aggregates(cleaned: DataFrame) -> DataFrame:
    """Pre-aggregate carts by validity, outcome and each grouping set in ``BREAKDOWNS``, in a single pass."""
    common_keys = ("has_valid_data", "abandoned")
    grouping_sets = [[*common_keys, *keys] for keys in BREAKDOWNS.values()]
    agg_exprs = alias_columns(
        breakdown=rules.first_match(
            (F.grouping(keys[0]) == 0, name) for name, keys in BREAKDOWNS.items()
        ),
        carts=m.rows(),
        lowest_value=F.min("lowest_value"),
        highest_value=F.max("highest_value"),
        **{name: F.sum(name) for name in ("revenue", *AVERAGED_COLUMNS)},
        **{f"{name}_count": F.count(name) for name in AVERAGED_COLUMNS},
    )
    return (
        _with_report_columns(cleaned)
        .groupingSets(grouping_sets, *common_keys, *chain(*BREAKDOWNS.values()))
        .agg(*agg_exprs)
    )


def _select_report_source(
    cleaned: DataFrame, tallies: DataFrame | None, breakdown: str
) -> tuple[DataFrame, Column | None]:
    """Return a report's source rows and their weight: the cart count if pre-aggregated, otherwise ``None``."""
    if tallies is None:
        return _with_report_columns(cleaned), None
    return tallies.filter(F.col("breakdown") == breakdown), F.col("carts")


def _count_carts(weight: Column | None) -> Column:
    return m.rows() if weight is None else F.zeroifnull(F.sum(weight))


def _weighted_mean(
    col_name: str, weight: Column | None, among: Column | None = None
) -> Column:
    value = F.col(col_name)
    count = F.col(f"{col_name}_count")
    if among is not None:
        value = F.when(among, value)
        count = F.when(among, count)
    return m.mean(value, None if weight is None else count)


def _cart_count_metrics(weight: Column | None) -> dict[str, Column]:
    return {
        "total_carts": _count_carts(weight),
        "completed_carts": m.completed_carts(weight),
    }


def _funnel_metrics(weight: Column | None = None) -> dict[str, Column]:
    abandonment_metrics = {
        "abandoned_carts": m.abandoned_carts(weight),
        "abandonment_rate": m.abandonment_rate(weight),
    }
    return _cart_count_metrics(weight) | abandonment_metrics


def _revenue_metrics(weight: Column | None = None) -> dict[str, Column]:
    return {
        "total_revenue": m.total("revenue"),
        "lost_revenue": m.total("potential_revenue"),
        "avg_cart_value": _weighted_mean("cart_value", weight),
    }


def executive_summary(
    cleaned: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Return a single row of KPIs over all valid carts."""
    source, weight = _select_report_source(cleaned, tallies, "shopper")
    is_abandoned = F.col("abandoned")
    user_count = F.count_distinct("user_id")
    realized_revenue = F.sum(F.when(is_abandoned, 0).otherwise(F.col("revenue")))
    lost_revenue = F.sum(F.when(is_abandoned, F.col("potential_revenue")).otherwise(0))
    total_potential_revenue = F.sum("revenue") + F.sum("potential_revenue")
    return summarize(
        filter_valid_carts(source),
        **_cart_count_metrics(weight),
        abandoned_carts=m.abandoned_carts(weight),
        conversion_rate=m.conversion_rate(weight),
        abandonment_rate=m.abandonment_rate(weight),
        total_revenue=realized_revenue.cast(MONEY_TOTAL_TYPE),
        lost_revenue=lost_revenue.cast(MONEY_TOTAL_TYPE),
        total_potential_revenue=total_potential_revenue.cast(MONEY_TOTAL_TYPE),
        revenue_loss_percentage=percentage(lost_revenue, total_potential_revenue),
        avg_cart_value=_weighted_mean("cart_value", weight),
        avg_completed_cart_value=_weighted_mean(
            "cart_value", weight, among=~is_abandoned
        ),
        avg_abandoned_cart_value=_weighted_mean(
            "cart_value", weight, among=is_abandoned
        ),
        total_unique_users=(
            user_count
            if tallies is None
            else filter_valid_carts(cleaned).agg(user_count).scalar()
        ),
        registered_user_carts=m.registered_carts(weight),
        guest_user_carts=m.guest_carts(weight),
    )


def daily_trend(cleaned: DataFrame, tallies: DataFrame | None = None) -> DataFrame:
    """Aggregate cart counts, abandonment and revenue by date."""
    source, weight = _select_report_source(cleaned, tallies, "time")
    return summarize(
        filter_valid_carts(source),
        "transaction_date",
        **_funnel_metrics(weight),
        daily_revenue=m.total("revenue"),
        daily_lost_revenue=m.total("potential_revenue"),
        avg_cart_value=_weighted_mean("cart_value", weight),
        avg_session_duration=_weighted_mean("session_duration_minutes", weight),
    ).orderBy("transaction_date")


def abandonment_reason_breakdown(
    cleaned: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Aggregate lost revenue by known reason category. Includes invalid carts; percentages exclude 'Other'."""
    source, weight = _select_report_source(cleaned, tallies, "session")
    abandoned_with_reason = source.filter(
        F.col("abandoned") & (F.col("abandonment_category") != rules.OTHER)
    )
    return summarize(
        abandoned_with_reason,
        "abandonment_category",
        abandoned_carts=_count_carts(weight),
        percentage=m.percent_of_total(_count_carts(weight)),
        lost_revenue=m.total("potential_revenue"),
        avg_lost_value=_weighted_mean("potential_revenue", weight),
        avg_session_duration=_weighted_mean("session_duration_minutes", weight),
        avg_products=_weighted_mean("total_products", weight),
    ).orderBy(F.desc("lost_revenue"), "abandonment_category")


def device_performance(
    cleaned: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Aggregate conversion and revenue by device type, highest revenue first."""
    source, weight = _select_report_source(cleaned, tallies, "session")
    return summarize(
        filter_valid_carts(source),
        "device_type",
        **_funnel_metrics(weight),
        conversion_rate=m.conversion_rate(weight),
        **_revenue_metrics(weight),
        avg_session_duration=_weighted_mean("session_duration_minutes", weight),
    ).orderBy(F.desc("total_revenue"), "device_type")


def category_report(cleaned: DataFrame, tallies: DataFrame | None = None) -> DataFrame:
    """Aggregate conversion and revenue by product category, excluding the 'Other' category group."""
    source, weight = _select_report_source(cleaned, tallies, "shopper")
    return summarize(
        filter_valid_carts(source).filter(F.col("category_group") != rules.OTHER),
        "category_group",
        "primary_category",
        **_cart_count_metrics(weight),
        abandonment_rate=m.abandonment_rate(weight),
        **_revenue_metrics(weight),
        avg_product_price=_weighted_mean("avg_product_price", weight),
        revenue_per_completed_cart=ratio(F.sum("revenue"), m.completed_carts(weight)),
    ).orderBy(F.desc("total_revenue"), "primary_category")


def hourly_performance(
    cleaned: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Aggregate cart counts, abandonment and revenue by hour of day."""
    source, weight = _select_report_source(cleaned, tallies, "time")
    return summarize(
        filter_valid_carts(source),
        "transaction_hour",
        **_funnel_metrics(weight),
        revenue=m.total("revenue"),
        avg_session_duration=_weighted_mean("session_duration_minutes", weight),
    ).orderBy("transaction_hour")


def demographics_performance(
    cleaned: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Aggregate abandonment and revenue by age group and gender."""
    source, weight = _select_report_source(cleaned, tallies, "shopper")
    return summarize(
        filter_valid_carts(source),
        "age_group",
        "user_gender",
        **_cart_count_metrics(weight),
        abandonment_rate=m.abandonment_rate(weight),
        total_revenue=m.total("revenue"),
        avg_cart_value=_weighted_mean("cart_value", weight),
    ).orderBy("age_group", "user_gender")


def cart_size_analysis(
    cleaned: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Aggregate abandonment, revenue and min/max cart value by stored size band, sorting unknown bands first."""
    source, weight = _select_report_source(cleaned, tallies, "session")
    size_category = F.col("cart_size_category")
    return summarize(
        filter_valid_carts(source),
        size_category,
        **_funnel_metrics(weight),
        **_revenue_metrics(weight),
        min_cart_value=F.min("lowest_value"),
        max_cart_value=F.max("highest_value"),
    ).orderBy(rules.band_rank(size_category, rules.CART_SIZE_BANDS), size_category)


def revenue_recovery_opportunities(
    cleaned: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Return abandoned cart segments by descending priority score, each with a recommended action."""
    source, weight = _select_report_source(cleaned, tallies, "session")
    segment_keys = ("abandonment_category", "device_type", "cart_size_category")
    cart_count = _count_carts(weight)
    recoverable_revenue = F.sum("potential_revenue")
    # The mean may be a non-terminating decimal, so all three terms use the cart count as a common denominator.
    score_numerator = (
        cart_count * POINTS_PER_CART + recoverable_revenue * POINTS_PER_REVENUE
    ) * cart_count + recoverable_revenue * POINTS_PER_AVG_VALUE
    return summarize(
        filter_valid_carts(source).filter("abandoned"),
        *segment_keys,
        abandoned_carts=cart_count,
        total_recoverable_revenue=m.total("potential_revenue"),
        avg_cart_value=_weighted_mean("potential_revenue", weight),
        priority_score=rounded_divide(score_numerator, cart_count, MONEY_TYPE),
        estimated_25pct_recovery=(recoverable_revenue * ASSUMED_RECOVERY_SHARE).cast(
            "decimal(38,4)"
        ),
        recommended_action=rules.follow_up_action(F.col("abandonment_category")),
    ).orderBy(F.desc("priority_score"), *segment_keys)


def session_duration_impact(
    cleaned: DataFrame, tallies: DataFrame | None = None
) -> DataFrame:
    """Aggregate conversion and cart value by session duration band. Null durations fall into the longest band."""
    source, weight = _select_report_source(cleaned, tallies, "session")
    return summarize(
        filter_valid_carts(source),
        "session_duration_range",
        **_cart_count_metrics(weight),
        conversion_rate=m.conversion_rate(weight),
        avg_cart_value=_weighted_mean("cart_value", weight),
        total_revenue=m.total("revenue"),
        avg_products=_weighted_mean("total_products", weight),
    ).orderBy(
        rules.band_rank(F.col("session_duration_range"), rules.SESSION_DURATION_BANDS)
    )


def registered_vs_guest(cleaned: DataFrame) -> DataFrame:
    """Compare registered and guest shoppers on conversion, revenue and session duration."""
    return summarize(
        filter_valid_carts(cleaned),
        "is_registered_user",
        **_funnel_metrics(),
        conversion_rate=m.conversion_rate(),
        unique_users=F.count_distinct("user_id"),
        **_revenue_metrics(),
        avg_session_duration=m.mean("session_duration_minutes"),
    )


DASHBOARD_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    report.__name__: report
    for report in (
        executive_summary,
        daily_trend,
        abandonment_reason_breakdown,
        device_performance,
        category_report,
        hourly_performance,
        demographics_performance,
        cart_size_analysis,
        revenue_recovery_opportunities,
        session_duration_impact,
    )
}
