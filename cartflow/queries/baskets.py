"""Queries on raw carts and line items: valuation, risk, catalog checks and market basket analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartflow.functions.rules import RISK_WEIGHTS
from cartflow.models.recommendations import recommend_products
from cartflow.operators.lookup import Lookup
from cartflow.plans import audits, enrichment, products
from cartflow.schemas import RECORD_SCHEMA, conform_to_schema
from cartflow.session import new_scratch_path
from cartflow.sources.pages import parse_product_entries
from cartflow.sources.tables import read_table

FEED_TABLES = ("shop_products", "shop_users")

# Train/test cutoff: the recommender is trained on carts before this time and evaluated on the rest.
RECOMMENDATIONS_AS_OF = datetime(2025, 6, 28)


def _read_raw_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_carts")


def _read_catalog(spark: SparkSession, data_dir: str) -> Lookup:
    return enrichment.current_catalog(read_table(spark, data_dir, "shop_products"))


def cart_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw cart's value, units, average price, size band and primary category from the catalog."""
    return enrichment.with_cart_valuation(
        _read_raw_carts(spark, data_dir), _read_catalog(spark, data_dir)
    ).select(
        "cart_id",
        "batch_time",
        "cart_value",
        "product_count",
        "avg_product_price",
        "cart_size_category",
        "primary_category",
    )


def enriched_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw cart with prices, shopper attributes and revenue split by outcome."""
    lookups = enrichment.build_required_lookups(
        *(read_table(spark, data_dir, name) for name in FEED_TABLES)
    )
    return conform_to_schema(
        enrichment.enrich(_read_raw_carts(spark, data_dir), *lookups), RECORD_SCHEMA
    )


def abandonment_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw cart's rule-based abandonment risk score from its value, units and device."""
    priced_carts = enrichment.with_cart_valuation(
        _read_raw_carts(spark, data_dir), _read_catalog(spark, data_dir)
    )
    return enrichment.with_risk_score(priced_carts).select(
        "cart_id", "batch_time", *RISK_WEIGHTS, "risk_score"
    )


def risk_rule_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule-based risk scores with observed outcomes, by cart count and lost revenue."""
    return enrichment.risk_rule_calibration(
        _read_raw_carts(spark, data_dir), _read_catalog(spark, data_dir)
    )


def cart_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw carts whose declared line and unit totals do not match their line items."""
    return audits.cart_totals_check(_read_raw_carts(spark, data_dir))


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and user IDs that are referenced by carts but missing from the feeds."""
    feeds = (read_table(spark, data_dir, name) for name in FEED_TABLES)
    return audits.unmatched_references(_read_raw_carts(spark, data_dir), *feeds)


def discount_depth_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cart abandonment and discount cost by discount depth."""
    return products.discount_depth_conversion(
        _read_raw_carts(spark, data_dir), _read_catalog(spark, data_dir)
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product price history from the saved API pages, with validity periods and price changes."""
    return products.product_price_history(
        parse_product_entries(read_table(spark, data_dir, "api_payloads"))
    )


def backfill_cart_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each raw cart using the prices known as of its batch time."""
    price_history = parse_product_entries(read_table(spark, data_dir, "api_payloads"))
    return products.backfill_cart_prices(
        _read_raw_carts(spark, data_dir), price_history
    )


def top_lost_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by revenue lost to abandoned carts."""
    return products.top_lost_products(
        _read_raw_carts(spark, data_dir), _read_catalog(spark, data_dir)
    )


def product_pair_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association strength and abandonment rate for product pairs that co-occur in carts."""
    return products.product_pair_abandonment(_read_raw_carts(spark, data_dir))


def frequent_abandoned_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in abandoned carts as candidates for bundle offers."""
    return products.frequent_abandoned_bundles(_read_raw_carts(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of products that frequently co-occur in carts."""
    return products.product_affinity_groups(_read_raw_carts(spark, data_dir))


def recovery_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products per shopper for follow-up emails, using a model trained on cart contents."""
    carts = _read_raw_carts(spark, data_dir)
    catalog = _read_catalog(spark, data_dir)
    evaluation_path = f"{new_scratch_path(spark, 'suggestions')}/evaluation.json"
    return recommend_products(
        carts, catalog, RECOMMENDATIONS_AS_OF, evaluation_path
    ).suggestions
