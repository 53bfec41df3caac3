"""Enrichment of raw carts with catalog prices, shopper details, revenue split and risk scores."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions import rules, times
from cartflow.functions.numbers import ratio
from cartflow.operators.aggregate import max_row_per_key, alias_columns, summarize
from cartflow.operators.assertions import DataError
from cartflow.operators.lookup import Lookup
from cartflow.schemas import MONEY_TYPE
from cartflow.session import run_concurrently

# The precision fits any cart total but is low enough that dividing by an int keeps 17 decimal places.
# At that scale, the quotient rounds to the same cents as the exact result.
EXACT_TOTAL_TYPE = "decimal(27,6)"


def build_price_lookup(products: DataFrame) -> Lookup:
    """Build a lookup of list price, discounted price and category by product id. Expects one row per product."""
    prices = products.select(
        "product_id",
        F.zeroifnull("price").alias("list_price"),
        rules.discounted_price("price", "discount_percentage").alias("unit_price"),
        rules.fill_unknown("category").alias("category"),
    )
    return Lookup(prices, ["product_id"])


def build_shopper_lookup(users: DataFrame) -> Lookup:
    """Build a lookup of name, age and gender by user id. Expects one row per user."""
    has_name = F.coalesce("first_name", "last_name").isNotNull()
    user_columns = alias_columns(
        user_name=F.when(has_name, F.concat_ws(" ", "first_name", "last_name")),
        user_age=F.col("age").cast("double"),
        user_gender=F.col("gender"),
    )
    return Lookup(users.select("user_id", *user_columns), ["user_id"])


def current_catalog(product_feed: DataFrame) -> Lookup:
    """Build the price lookup from each product's latest feed entry."""
    order_by = ["entry_no", "price", "discount_percentage", "category"]
    return build_price_lookup(max_row_per_key(product_feed, ["product_id"], order_by))


def current_shoppers(user_feed: DataFrame) -> Lookup:
    """Build the shopper lookup from each user's latest feed entry."""
    order_by = ["entry_no", "first_name", "last_name", "age", "gender"]
    return build_shopper_lookup(max_row_per_key(user_feed, ["user_id"], order_by))


def build_required_lookups(
    product_feed: DataFrame, user_feed: DataFrame
) -> tuple[Lookup, Lookup]:
    """Build the catalog and shopper lookups. Raise on an empty feed, which would yield zero-value or guest carts."""
    catalog, shoppers = run_concurrently(
        product_feed.sparkSession,
        partial(current_catalog, product_feed),
        partial(current_shoppers, user_feed),
    )
    for name, lookup in (("product", catalog), ("user", shoppers)):
        if lookup.size == 0:
            raise DataError(f"The {name} feed is empty.")
    return catalog, shoppers


def _line_quantity(priced_line: Column) -> Column:
    return F.coalesce(priced_line["element"]["quantity"], F.lit(0))


def exact_total(priced_lines: Column, price_field: str = "unit_price") -> Column:
    """Return the unrounded sum of ``price_field`` times quantity over the matched line items."""
    return F.aggregate(
        priced_lines,
        F.lit(0).cast(EXACT_TOTAL_TYPE),
        lambda acc, line: (
            acc + line["match"][price_field] * _line_quantity(line)
        ).cast(EXACT_TOTAL_TYPE),
    )


def _array_mode(values: Column) -> Column:
    """Return the most frequent string in an array, breaking ties by the smallest value."""
    ranked = F.transform(
        F.array_distinct(values),
        lambda value: F.struct(
            F.size(F.array_remove(values, value)).alias("others"), value.alias("text")
        ),
    )
    return F.array_min(ranked)["text"]


def with_cart_valuation(carts: DataFrame, catalog: Lookup) -> DataFrame:
    """Add each cart's value, unit count, average price, size band, primary category and ``exact_total``.

    Line items missing from the catalog are skipped, but the cart is kept.
    """
    lines = F.col("priced_lines")
    total = F.col("exact_total")
    units = F.col("product_count")
    quantity_sum = F.aggregate(
        lines, F.lit(0).cast("bigint"), lambda acc, line: acc + _line_quantity(line)
    )
    return (
        catalog.match_elements(
            carts, "products", lambda line: [line["id"]], "priced_lines"
        )
        .withColumns(
            {
                "exact_total": exact_total(lines),
                "product_count": quantity_sum.cast("int"),
                "primary_category": rules.fill_unknown(
                    _array_mode(lines["match"]["category"])
                ),
            }
        )
        .withColumns(
            {
                "cart_value": total.cast(MONEY_TYPE),
                "avg_product_price": F.when(units > 0, total / units)
                .otherwise(0)
                .cast(MONEY_TYPE),
                "cart_size_category": rules.assign_band(total, rules.CART_SIZE_BANDS),
            }
        )
        .drop("priced_lines")
    )


def with_risk_score(priced_carts: DataFrame) -> DataFrame:
    """Add rule-based risk flags and a risk score to priced carts."""
    flagged = priced_carts.withColumns(rules.risk_factors(F.col("exact_total")))
    return flagged.withColumn("risk_score", rules.risk_score())


def enrich(
    carts: DataFrame,
    catalog: Lookup,
    shoppers: Lookup,
    event_time: Column | None = None,
) -> DataFrame:
    """Add all record fields to raw carts. The event time defaults to the batch time truncated to seconds."""
    abandoned = F.col("abandoned")
    value = F.col("cart_value")
    if event_time is None:
        event_time = times.truncate_to_second(F.col("batch_time"))
    return with_cart_valuation(shoppers.join(carts), catalog).withColumns(
        {
            "user_name": rules.fill_unknown("user_name"),
            "event_timestamp": event_time,
            "abandonment_reason": F.when(abandoned, F.col("abandonment_reason")),
            "revenue": F.when(abandoned, 0).otherwise(value),
            "potential_revenue": F.when(abandoned, value).otherwise(0),
        }
    )


def risk_rule_calibration(carts: DataFrame, catalog: Lookup) -> DataFrame:
    """Compare predicted and observed abandonment for each combination of risk flags."""
    scored = with_risk_score(
        with_cart_valuation(carts.filter(F.col("abandoned").isNotNull()), catalog)
    )
    risk = F.col("risk_score")
    abandoned = m.abandoned_carts()
    completed = m.completed_carts()
    squared_error = abandoned * F.pow(1 - risk, 2) + completed * F.pow(risk, 2)
    return summarize(
        scored,
        *rules.RISK_WEIGHTS,
        "risk_score",
        carts=m.rows(),
        abandoned_carts=abandoned,
        observed_rate=ratio(abandoned, m.rows()),
        brier_score=ratio(squared_error, m.rows()),
        expected_lost_revenue=(risk * F.sum("cart_value")).cast("decimal(38,4)"),
        actual_lost_revenue=m.total(F.when(F.col("abandoned"), F.col("cart_value"))),
    )
