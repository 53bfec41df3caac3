"""Cart cleaning: defaults, calendar fields, category mappings, validity flags and quality scores."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions import rules, times
from cartflow.operators.aggregate import alias_columns, summarize
from cartflow.schemas import CART_TIME_EXPR, CLEANED, RATE_TYPE

POINTS_PER_CHECK = 20


def quality_checks() -> dict[str, Column]:
    """Return the checks that make up a cart's data quality score. They apply to values before cleaning."""
    return {
        "name": rules.is_known(F.col("user_name")),
        "age": F.col("user_age").isNotNull(),
        "value": rules.is_positive("cart_value"),
        "products": rules.is_positive("product_count"),
        "category": rules.is_known(F.col("primary_category")),
    }


@cache
def _cleaned_columns() -> dict[str, Column]:
    """Return an expression over the main table for each column that cleaning changes or adds."""
    checks = quality_checks()
    cart_time = F.expr(CART_TIME_EXPR)
    weekday = F.weekday(cart_time.cast("date"))
    abandoned = rules.is_abandoned()
    reason_category = rules.reason_category(F.col("abandonment_reason"))
    return {
        "user_name": F.when(checks["name"], F.col("user_name")).otherwise(
            rules.GUEST_NAME
        ),
        "user_age": F.round("user_age").try_cast("int"),
        "is_registered_user": checks["name"],
        "transaction_date": cart_time.cast("date"),
        "transaction_hour": F.hour(cart_time),
        "day_of_week": times.weekday_name(weekday),
        "is_weekend": times.is_weekend(weekday),
        "abandoned": abandoned,
        "abandonment_category": F.when(abandoned, reason_category).otherwise(
            rules.COMPLETED
        ),
        "primary_category": rules.category_name(F.col("primary_category")),
        "category_group": rules.category_group(F.col("primary_category")),
        "has_valid_data": rules.is_valid_cart(),
        "data_quality_score": sum(passed.cast("int") for passed in checks.values())
        * POINTS_PER_CHECK,
        **{
            name: rules.fill_unknown(name)
            for name in ("user_gender", "device_type", "cart_size_category")
        },
        **{name: F.zeroifnull(name) for name in ("revenue", "potential_revenue")},
    }


def clean_carts(main: DataFrame) -> DataFrame:
    """Return one cleaned row per stored cart, without filtering or shuffling."""
    output_columns = [name for name in CLEANED.columns if name != "load_date"]
    return main.withColumns(_cleaned_columns()).selectExpr(*output_columns)


def with_load_date(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Add a ``load_date`` column set to the time of the run that built the analytics table."""
    return rows.withColumn("load_date", times.timestamp_ntz_literal(run_time))


def filter_valid_carts(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned carts that are valid for reporting."""
    return cleaned.filter("has_valid_data")


def get_shopper_carts(main: DataFrame) -> DataFrame:
    """Return valid cleaned carts that have a user id, with the exact ``cart_time`` for ordering."""
    cleaned = main.withColumns(
        _cleaned_columns() | {"cart_time": F.expr(CART_TIME_EXPR)}
    )
    return filter_valid_carts(cleaned).filter(F.col("user_id").isNotNull())


def reason_category_map(main: DataFrame) -> DataFrame:
    """Map each abandonment reason to its category, evaluating the rules once per distinct value."""
    reasons = summarize(
        main.filter("abandoned"),
        "abandonment_reason",
        abandoned_carts=m.rows(),
        lost_revenue=m.total("potential_revenue"),
    )
    category = rules.reason_category(F.col("abandonment_reason")).alias(
        "abandonment_category"
    )
    return reasons.select(
        "abandonment_reason", category, "abandoned_carts", "lost_revenue"
    )


def category_group_map(main: DataFrame) -> DataFrame:
    """Map each stored category to its reporting group, evaluating the rules once per distinct value."""
    stored_category = F.col("primary_category")
    return summarize(main, stored_category, carts=m.rows()).select(
        *alias_columns(
            stored_category=stored_category,
            primary_category=rules.category_name(stored_category),
            category_group=rules.category_group(stored_category),
        ),
        "carts",
    )


def daily_data_quality(main: DataFrame) -> DataFrame:
    """Summarize invalid carts, failed quality checks and revenue excluded from reports by day."""
    cleaned_columns = _cleaned_columns()
    checks = quality_checks()
    is_invalid = ~cleaned_columns["has_valid_data"]
    score = cleaned_columns["data_quality_score"]
    return summarize(
        main,
        cleaned_columns["transaction_date"].alias("transaction_date"),
        carts=m.rows(),
        invalid_carts=m.count_where(is_invalid),
        perfect_carts=m.count_where(score == POINTS_PER_CHECK * len(checks)),
        **{f"no_{name}": m.count_where(~passed) for name, passed in checks.items()},
        avg_quality_score=m.rounded_mean(score, RATE_TYPE),
        excluded_revenue=m.total(F.when(is_invalid, F.col("revenue"))),
    )
