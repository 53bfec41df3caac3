"""Business rule definitions and the column expressions that apply them."""

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
OTHER = "Other"
UNCATEGORIZED = "Uncategorized"
GUEST_NAME = "Guest User"
COMPLETED = "Completed Cart"

# Keywords for each abandonment category. Order matters: the first category that matches the reason is used.
REASON_KEYWORDS = {
    "Price/Cost Related": ("price", "cost"),
    "Checkout Issues": ("checkout", "complicated"),
    "Just Browsing": ("browsing",),
    "Comparison Shopping": ("compare",),
    "Security/Payment Concerns": ("security", "payment"),
    "Account Issues": ("account",),
}

# Reporting groups and the catalog categories that belong to them.
CATEGORY_GROUPS = {
    "Electronics": ("smartphones", "laptops", "tablets", "mobile-accessories"),
    "Fashion & Beauty": (
        "mens-shirts",
        "mens-shoes",
        "mens-watches",
        "womens-bags",
        "womens-dresses",
        "womens-jewellery",
        "womens-shoes",
        "womens-watches",
        "tops",
        "sunglasses",
        "beauty",
        "fragrances",
        "skin-care",
    ),
    "Groceries": ("groceries",),
    "Home & Kitchen": ("kitchen-accessories", "home-decoration", "furniture"),
    "Automotive": ("vehicle", "motorcycle"),
}

# Follow-up action for each abandonment category, with a default for unlisted categories.
FOLLOW_UP_ACTIONS = {
    "Price/Cost Related": "Offer discount coupons or free shipping",
    "Checkout Issues": "Simplify checkout process",
    "Security/Payment Concerns": "Add trust badges and security info",
    "Just Browsing": "Send reminder emails with cart",
}
DEFAULT_FOLLOW_UP_ACTION = "Generic follow-up email"

# Band labels mapped to exclusive upper bounds, in ascending order. The last band is unbounded.
type Bands = dict[str, int | None]
CART_SIZE_BANDS: Bands = {
    "Small": 100,
    "Medium": 300,
    "Large": 600,
    "Extra Large": None,
}
AGE_GROUPS: Bands = {"18-24": 25, "25-34": 35, "35-44": 45, "45+": None}
DISCOUNT_BANDS: Bands = {
    "under 5%": 5,
    "5-10%": 10,
    "10-15%": 15,
    "15-20%": 20,
    "20%+": None,
}
SESSION_DURATION_BANDS: Bands = {
    "0-5 mins": 6,
    "6-15 mins": 16,
    "16-30 mins": 31,
    "30+ mins": None,
}

# Rule-based abandonment risk: a base score plus a weight for each applicable factor, capped at MAX_RISK.
BASE_RISK = Decimal("0.30")
RISK_WEIGHTS = {
    "high_value": Decimal("0.20"),
    "many_units": Decimal("0.15"),
    "on_mobile": Decimal("0.15"),
}
MAX_RISK = Decimal("0.95")
HIGH_VALUE_THRESHOLD = 500
HIGH_QUANTITY_THRESHOLD = 5


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs, falling back to ``default``."""
    first_case, *remaining_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), remaining_cases, F.when(*first_case)
    ).otherwise(default)


def fill_unknown(column: Column | str) -> Column:
    """Replace nulls with 'Unknown'."""
    return F.coalesce(column, F.lit(UNKNOWN))


def is_known(column: Column) -> Column:
    """Check whether a value is neither null nor 'Unknown' (case-insensitive). Never returns null."""
    return column.isNotNull() & (F.lower(column) != UNKNOWN.lower())


def is_positive(column_name: str) -> Column:
    """Check whether a column is positive. Never returns null and supports Parquet predicate pushdown."""
    return F.col(column_name).isNotNull() & (F.col(column_name) > 0)


def is_abandoned() -> Column:
    """Check whether a cart was abandoned. A null flag is treated as completed."""
    return F.col("abandoned").eqNullSafe(True)


def is_valid_cart() -> Column:
    """Check whether a cart has a positive value, quantity and line item count. Reports include only valid carts."""
    return (
        is_positive("cart_value")
        & is_positive("product_count")
        & is_positive("total_products")
    )


def assign_band(value: Column, bands: Bands) -> Column:
    """Return the label of the value's band. Nulls fall into the last band."""
    *bounded_bands, (last_label, _) = bands.items()
    return first_match(
        ((value < upper_bound, label) for label, upper_bound in bounded_bands),
        last_label,
    )


def band_rank(label: Column, bands: Bands) -> Column:
    """Return the 1-based position of a band label (case-insensitive), or 0 if it is not found."""
    return F.array_position(F.lit([name.lower() for name in bands]), F.lower(label))


def reason_category(reason: Column) -> Column:
    """Map a free-text reason to an abandonment category by keyword."""
    reason_lower = F.lower(reason)
    cases = (
        (reduce(or_, map(reason_lower.contains, keywords)), name)
        for name, keywords in REASON_KEYWORDS.items()
    )
    return first_match(cases, OTHER)


def category_name(category: Column) -> Column:
    """Return the product category for reporting, replacing null or unknown values with 'Uncategorized'."""
    return F.when(is_known(category), category).otherwise(UNCATEGORIZED)


def category_group(category: Column) -> Column:
    """Map a product category to its reporting group."""
    category_lower = F.lower(category)
    cases = [
        (category_lower.isin(*categories), group)
        for group, categories in CATEGORY_GROUPS.items()
    ]
    return first_match([(~is_known(category), UNCATEGORIZED), *cases], OTHER)


def follow_up_action(abandonment_category: Column) -> Column:
    """Return the recommended follow-up action for an abandonment category."""
    cases = (
        (abandonment_category == category, action)
        for category, action in FOLLOW_UP_ACTIONS.items()
    )
    return first_match(cases, DEFAULT_FOLLOW_UP_ACTION)


def discounted_price(price: Column | str, discount_percentage: Column | str) -> Column:
    """Return the exact unit price after discount. A null price or discount is treated as 0."""
    price_multiplier = (100 - F.zeroifnull(discount_percentage)) * Decimal("0.01")
    return (F.zeroifnull(price) * price_multiplier).cast("decimal(18,6)")


def risk_factors(cart_total: Column) -> dict[str, Column]:
    """Return a cart's risk factor flags, keyed by column name. The flags are never null."""
    return {
        "high_value": (cart_total > HIGH_VALUE_THRESHOLD).eqNullSafe(True),
        "many_units": (F.col("product_count") > HIGH_QUANTITY_THRESHOLD).eqNullSafe(
            True
        ),
        "on_mobile": F.col("device_type").eqNullSafe("Mobile"),
    }


def risk_score() -> Column:
    """Compute the abandonment risk score. Requires the flag columns from ``risk_factors``."""
    weights = (
        F.when(F.col(factor), weight).otherwise(0)
        for factor, weight in RISK_WEIGHTS.items()
    )
    return F.least(sum(weights, F.lit(BASE_RISK)), F.lit(MAX_RISK)).cast("decimal(3,2)")
