"""Product analytics: lost revenue, price history and market basket analysis."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions.numbers import percentage
from cartflow.functions.rules import (
    DISCOUNT_BANDS,
    assign_band,
    band_rank,
    is_abandoned,
)
from cartflow.operators.aggregate import (
    max_row_per_key,
    alias_columns,
    union_by_name,
    summarize,
)
from cartflow.operators.components import connected_components
from cartflow.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from cartflow.operators.lookup import Lookup
from cartflow.operators.running import max_before, min_after, with_running_aggregates
from cartflow.plans.enrichment import exact_total
from cartflow.schemas import MONEY_TYPE, MONEY_TOTAL_TYPE
from cartflow.session import checkpoint

MIN_SHARED_BASKETS = 3
# Minimum support: a bundle must appear in at least 1/N of abandoned baskets.
BUNDLE_SUPPORT_DIVISOR = 1000
MAX_BUNDLE_SIZE = 4
# Linking two products requires a Jaccard similarity of at least 1/N between their sets of baskets.
LINK_THRESHOLD_DIVISOR = 10


def top_lost_products(
    raw_carts: DataFrame, catalog: Lookup, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by lost revenue in each category.

    Units are aggregated per product before the price lookup, so the join is one-to-one.
    """
    quantity = F.zeroifnull("quantity")
    product_units = summarize(
        raw_carts.select("abandoned", F.inline("products")),
        F.col("id").alias("product_id"),
        carted_units=F.sum(quantity),
        abandoned_units=F.sum(F.when(F.col("abandoned"), quantity)),
    )
    priced_products = catalog.join(
        product_units.filter(F.col("abandoned_units").isNotNull()), "inner"
    )
    with_lost_revenue = priced_products.withColumn(
        "lost_revenue",
        (F.col("unit_price") * F.col("abandoned_units")).cast(MONEY_TOTAL_TYPE),
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("lost_revenue"), "product_id")
    )
    ranked = with_lost_revenue.select(
        "category", rank.alias("product_rank"), *product_units.columns, "lost_revenue"
    )
    return ranked.filter(F.col("product_rank") <= top_n)


def discount_depth_conversion(raw_carts: DataFrame, catalog: Lookup) -> DataFrame:
    """Aggregate abandonment and discount cost by discount band (percentage off the cart's list value).

    Carts without a known outcome or a positive list value cannot be classified and are excluded.
    """
    carts_with_outcome = raw_carts.dropna(subset="abandoned").select(
        "abandoned", "products"
    )
    lines = F.col("lines")
    list_value = F.col("list_value")
    priced_carts = catalog.match_elements(
        carts_with_outcome, "products", lambda line: [line["id"]], "lines"
    ).withColumns(
        {"list_value": exact_total(lines, "list_price"), "paid": exact_total(lines)}
    )
    discount_band = F.when(
        list_value > 0,
        assign_band(F.expr("100 * (list_value - paid) div list_value"), DISCOUNT_BANDS),
    )
    is_completed = ~F.col("abandoned")
    band_metrics = summarize(
        priced_carts,
        discount_band.alias("discount_depth"),
        total_carts=F.count_if(list_value > 0),
        abandoned_carts=m.abandoned_carts(),
        abandonment_rate=m.abandonment_rate(),
        revenue=m.total(F.when(is_completed, F.col("paid"))),
        discount_given=m.total(F.when(is_completed, list_value - F.col("paid"))),
    )
    # Filter after aggregating: a cart-level predicate would be pushed below the lookup and price each cart twice.
    return band_metrics.filter("total_carts > 0").orderBy(
        band_rank(F.col("discount_depth"), DISCOUNT_BANDS)
    )


def product_price_history(price_snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's discounted price.

    Snapshots with an unchanged price are dropped. Null prices are ignored rather than treated as changes.
    """
    priced_snapshots = price_snapshots.dropna(subset=["product_id", "price"])
    order_cols = ["payload_id", "entry_position", "discounted_price"]
    deduplicated = checkpoint(
        max_row_per_key(priced_snapshots, ["product_id", "fetched_at"], order_cols)
    )
    previous = max_before(F.struct("fetched_at", "discounted_price"))
    with_previous = with_running_aggregates(
        deduplicated, "product_id", ["fetched_at"], previous=previous
    )
    price_changes = checkpoint(
        with_previous.filter(
            "discounted_price IS DISTINCT FROM previous.discounted_price"
        )
    )
    return with_running_aggregates(
        price_changes,
        "product_id",
        ["fetched_at"],
        valid_to=min_after(F.col("fetched_at")),
    ).selectExpr(
        "product_id",
        "fetched_at AS valid_from",
        "valid_to",
        "discounted_price",
        "discounted_price - previous.discounted_price AS price_change",
    )


def backfill_cart_prices(raw_carts: DataFrame, price_history: DataFrame) -> DataFrame:
    """Price each raw cart using the latest prices fetched as of its batch time.

    The as-of join runs once per product and batch, not per line item: lookup keys are unioned with
    the product's price snapshots and sorted by time, and each takes the latest preceding snapshot.
    """
    lookup_keys = raw_carts.select(
        F.explode("products.id").alias("product_id"), F.col("batch_time").alias("time")
    )
    price_snapshots = summarize(
        price_history,
        "product_id",
        F.col("fetched_at").alias("time"),
        fetch=F.max(
            F.struct("fetched_at", "payload_id", "entry_position", "discounted_price")
        ),
    )
    timeline = union_by_name([lookup_keys.distinct(), price_snapshots]).filter(
        F.col("product_id").isNotNull()
    )
    forward_filled = with_running_aggregates(
        checkpoint(timeline.withColumn("is_request", F.col("fetch").isNull())),
        "product_id",
        ["time", "is_request"],
        known=max_before(F.col("fetch")),
    )
    as_of_prices = forward_filled.filter("is_request AND known IS NOT NULL").selectExpr(
        "product_id", "time", "known.discounted_price AS unit_price"
    )
    priced_carts = Lookup(as_of_prices, ["product_id", "time"]).match_elements(
        raw_carts.select("cart_id", "batch_time", "products"),
        array="products",
        keys_of=lambda line: [line["id"], F.col("batch_time")],
        output="priced",
        in_place=False,
    )
    return priced_carts.select(
        "cart_id",
        "batch_time",
        *alias_columns(
            priced_lines=F.size("priced"),
            unpriced_lines=F.zeroifnull(F.array_size("products")) - F.size("priced"),
            cart_value=exact_total(F.col("priced")).cast(MONEY_TYPE),
        ),
    )


def build_baskets(raw_carts: DataFrame) -> DataFrame:
    """Collect the distinct products of each non-empty cart, flagging it if any of its rows is abandoned.

    Products are deduplicated before the shuffle, so basket size is bounded by the number of distinct product ids.
    """
    line_items = raw_carts.select(
        "cart_id", "abandoned", F.explode_outer("products.id").alias("product_id")
    )
    return summarize(
        line_items,
        F.col("cart_id").alias("basket_id"),
        items=F.sort_array(F.collect_set("product_id")),
        flagged=F.bool_or(is_abandoned()),
    ).filter(F.size("items") > 0)


def product_pair_abandonment(raw_carts: DataFrame) -> DataFrame:
    """Compute lift and abandonment rate for frequently co-occurring product pairs."""
    all_baskets = checkpoint(build_baskets(raw_carts))
    pair_count = F.col("baskets")
    return find_frequent_pairs(all_baskets, MIN_SHARED_BASKETS).select(
        *alias_columns(
            product_a=F.col("item_a"),
            product_b=F.col("item_b"),
            baskets=pair_count,
            abandoned_baskets=F.col("flagged_baskets"),
            abandonment_rate=percentage(F.col("flagged_baskets"), pair_count),
            lift=pair_count.cast("double")
            * all_baskets.count()
            / (F.col("baskets_a").cast("double") * F.col("baskets_b")),
        )
    )


def frequent_abandoned_bundles(raw_carts: DataFrame) -> DataFrame:
    """Find frequent itemsets of two to four products in abandoned baskets."""
    abandoned_baskets = checkpoint(build_baskets(raw_carts).filter("flagged"))
    basket_count = abandoned_baskets.count()
    min_baskets = max(
        MIN_SHARED_BASKETS, math.ceil(basket_count / BUNDLE_SUPPORT_DIVISOR)
    )
    return find_frequent_itemsets(
        abandoned_baskets, min_baskets, MAX_BUNDLE_SIZE
    ).select(
        *alias_columns(
            product_ids=F.col("items"),
            bundle_size=F.size("items"),
            abandoned_baskets=F.col("baskets"),
            support=F.col("baskets") / basket_count,
        )
    )


def product_affinity_groups(raw_carts: DataFrame) -> DataFrame:
    """Group products by connected component in the graph of strongly co-occurring pairs."""
    all_baskets = checkpoint(build_baskets(raw_carts))
    pair_count = F.col("baskets")
    meets_threshold = (
        pair_count * LINK_THRESHOLD_DIVISOR
        >= F.col("baskets_a") + F.col("baskets_b") - pair_count
    )
    edges = checkpoint(
        find_frequent_pairs(all_baskets, MIN_SHARED_BASKETS)
        .filter(meets_threshold)
        .select("item_a", "item_b")
    )
    node_rows = union_by_name(
        [
            all_baskets.select(F.explode("items").alias("node")),
            edges.select(
                F.explode(F.array("item_a", "item_b")).alias("node"),
                F.lit(True).alias("is_link"),
            ),
            connected_components(edges),
        ]
    )
    products = checkpoint(
        summarize(
            node_rows,
            F.col("node").alias("product_id"),
            group_id=F.min(F.least("node", "component")),
            links=F.count("is_link"),
        )
    )
    group_sizes = Lookup(
        summarize(products, "group_id", group_size=m.rows()), ["group_id"]
    )
    return group_sizes.join(products).select(
        "product_id", "group_id", "group_size", "links"
    )
