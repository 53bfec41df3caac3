"""Exploratory metrics over raw records, before cleaning and deduplication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions.numbers import percentage
from cartflow.operators.aggregate import summarize

ONE_DECIMAL_RATE_TYPE = "decimal(4,1)"


def compute_batch_metrics(
    records: DataFrame, batch_col: str, **extra_aggs: Column
) -> DataFrame:
    """Compute record count, distinct carts, abandonment rate and revenue, grouped by ``batch_col``."""
    per_cart = summarize(
        records.filter(F.col(batch_col).isNotNull()),
        batch_col,
        "cart_id",
        copies=m.rows(),
        outcomes=F.count("abandoned"),
        abandoned=F.count_if("abandoned"),
        revenue=F.sum("revenue"),
        potential_revenue=F.sum("potential_revenue"),
    )
    return summarize(
        per_cart,
        batch_col,
        total_carts=F.sum("copies"),
        unique_cart_ids=F.count("cart_id"),
        abandonment_rate=percentage(
            F.sum("abandoned"), F.sum("outcomes"), ONE_DECIMAL_RATE_TYPE
        ),
        total_revenue=m.total("revenue"),
        lost_revenue=m.total("potential_revenue"),
        **extra_aggs,
    )


def batch_summary(staged: DataFrame) -> DataFrame:
    """Return each batch's metrics with an array of its cart ids, including duplicates.

    The array makes row size grow with batch size. Use ``compute_batch_metrics`` if the ids are not needed.
    """
    cart_counts = F.sort_array(
        F.collect_list(
            F.when(F.col("cart_id").isNotNull(), F.struct("cart_id", "copies"))
        )
    )
    repeated_ids = F.transform(
        cart_counts,
        lambda cart: F.array_repeat(cart["cart_id"], cart["copies"].cast("int")),
    )
    return compute_batch_metrics(staged, "batch_id", cart_ids=F.flatten(repeated_ids))


def device_abandonment(records: DataFrame) -> DataFrame:
    """Count abandoned carts per device type, with a formatted percentage of all that device's records."""
    return summarize(
        records.filter(F.col("device_type").isNotNull()),
        "device_type",
        known_outcomes=F.count("abandoned"),
        abandoned_carts=F.count_if("abandoned"),
        abandonment_text=_format_abandonment_rate(),
    )


def revenue_by_cart_size(records: DataFrame) -> DataFrame:
    """Sum revenue per raw cart size category, highest first."""
    categorized = records.filter(F.col("cart_size_category").isNotNull())
    revenue_by_size = summarize(
        categorized, "cart_size_category", revenue=m.total("revenue")
    )
    return revenue_by_size.orderBy(F.desc("revenue"), "cart_size_category")


def top_abandonment_reasons(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent reasons among abandoned records, breaking ties lexicographically."""
    abandoned_with_reason = records.filter(
        F.col("abandoned") & F.col("abandonment_reason").isNotNull()
    )
    sort_order = (F.desc("carts"), F.asc("abandonment_reason"))
    top_reasons = (
        summarize(abandoned_with_reason, "abandonment_reason", carts=m.rows())
        .orderBy(*sort_order)
        .limit(top_n)
    )
    return top_reasons.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("reason_rank"), "*"
    )


def format_overview(records: DataFrame) -> DataFrame:
    """Return one display row with the record count and formatted abandonment rate, revenue and lost revenue."""

    def format_dollar_total(col_name: str) -> Column:
        return F.concat(F.lit("$"), F.format_number(m.total(col_name), 2))

    return summarize(
        records,
        total_carts=m.rows(),
        abandonment_text=_format_abandonment_rate(),
        revenue_text=format_dollar_total("revenue"),
        lost_revenue_text=format_dollar_total("potential_revenue"),
    )


def _format_abandonment_rate() -> Column:
    return F.concat(
        percentage(F.count_if("abandoned"), m.rows(), ONE_DECIMAL_RATE_TYPE), F.lit("%")
    )
