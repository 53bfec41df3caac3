"""Parse saved shop API response pages into typed rows.

A page is a row of payload_id, endpoint, fetched_at and body. Its entries are in the array whose
key matches the endpoint name. A null, truncated or error response body yields no entries, and
values that cannot be cast to their column type become null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions import rules
from cartflow.functions.strict_json import parse_entries, strict_cast
from cartflow.operators.aggregate import max_row_per_key, min_row_per_key, alias_columns

# Field mappings for each entry type: column name -> (JSON field name, data type).
type Fields = dict[str, tuple[str, str]]
PRODUCT_FIELDS: Fields = {
    "product_id": ("id", "bigint"),
    "price": ("price", "decimal(10,2)"),
    "discount_percentage": ("discountPercentage", "decimal(5,2)"),
    "category": ("category", "string"),
}
USER_FIELDS: Fields = {
    "user_id": ("id", "bigint"),
    "first_name": ("firstName", "string"),
    "last_name": ("lastName", "string"),
    "age": ("age", "int"),
    "gender": ("gender", "string"),
}
CART_FIELDS: Fields = {
    "cart_id": ("id", "bigint"),
    "user_id": ("userId", "bigint"),
    "products": ("products", "array<variant>"),
    "total_products": ("totalProducts", "int"),
    "total_quantity": ("totalQuantity", "int"),
    "device_type": ("deviceType", "string"),
    "session_duration_minutes": ("sessionDurationMinutes", "int"),
    "abandoned": ("abandoned", "boolean"),
    "abandonment_reason": ("abandonmentReason", "string"),
    "hours_ago": ("hoursAgo", "decimal(32,24)"),
}
LINE_FIELDS: Fields = {"id": ("id", "bigint"), "quantity": ("quantity", "int")}

FETCH_ORDER = ("fetched_at", "payload_id", "entry_position")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that were saved as files such as products.json or carts_2.json, fetched when last modified."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup="true", pathGlobFilter="*.json")
        .load(folder)
    )
    return files.select(
        *alias_columns(
            payload_id=F.xxhash64("path"),
            endpoint=F.regexp_extract("path", "/([a-z]*)[^/]*$", 1),
            fetched_at=F.convert_timezone(None, F.lit("UTC"), "modificationTime"),
            body=F.col("content").cast("string"),
        )
    )


def _extract_typed_columns(entry: Column, fields: Fields) -> list[Column]:
    return [
        strict_cast(
            F.try_variant_get(entry, f"$.{json_name}", "variant"), data_type
        ).alias(name)
        for name, (json_name, data_type) in fields.items()
    ]


def _parse_entries(pages: DataFrame, endpoint: str, fields: Fields) -> DataFrame:
    """Parse an endpoint's pages into typed entries, rebalancing before casting to avoid skew from large pages."""
    entries = parse_entries(pages.sparkSession, F.col("body"), endpoint)
    return (
        pages.filter(F.col("endpoint") == endpoint)
        .select(
            "payload_id", "fetched_at", F.posexplode(entries).alias("index", "entry")
        )
        .hint("rebalance")
        .select(
            "payload_id",
            F.expr("index + 1 AS entry_position"),
            "fetched_at",
            *_extract_typed_columns(F.col("entry"), fields),
        )
    )


def parse_product_entries(pages: DataFrame) -> DataFrame:
    """Return the catalog's price history: every fetched product entry with its discounted price."""
    return _parse_entries(pages, "products", PRODUCT_FIELDS).withColumns(
        {
            "category": rules.fill_unknown("category"),
            "discounted_price": rules.discounted_price("price", "discount_percentage"),
        }
    )


def parse_user_entries(pages: DataFrame) -> DataFrame:
    """Return every fetched user entry."""
    return _parse_entries(pages, "users", USER_FIELDS)


def parse_cart_entries(pages: DataFrame) -> DataFrame:
    """Return every fetched cart in the raw cart schema, with ``hours_ago`` instead of ``batch_time``."""
    line_items = F.transform(
        "products", lambda item: F.struct(*_extract_typed_columns(item, LINE_FIELDS))
    )
    return _parse_entries(pages, "carts", CART_FIELDS).withColumn(
        "products", line_items
    )


def get_earliest_entries(entries: DataFrame, key: str) -> DataFrame:
    """Return the earliest fetched entry for each non-null ``key``."""
    value_columns = [
        name for name in entries.columns if name not in (key, *FETCH_ORDER)
    ]
    return min_row_per_key(
        entries.dropna(subset=key), [key], [*FETCH_ORDER, *value_columns]
    )


def get_latest_users(pages: DataFrame) -> DataFrame:
    """Return each user's latest entry and entry count. Nulls are not filled from older entries."""
    entries = parse_user_entries(pages).dropna(subset="user_id")
    latest = max_row_per_key(
        entries, ["user_id"], [*FETCH_ORDER, *USER_FIELDS], entries=m.rows()
    )
    return latest.select(*USER_FIELDS, "fetched_at", "entries")


def parse_cart_lines(pages: DataFrame) -> DataFrame:
    """Explode fetched carts into one row per line item. A cart with no items yields one row with position 0."""
    line_items = parse_cart_entries(pages).select(
        "*", F.posexplode_outer("products").alias("index", "line")
    )
    return line_items.selectExpr(
        "payload_id",
        "entry_position AS cart_position",
        "coalesce(index + 1, 0) AS line_position",
        "cart_id",
        "user_id",
        "line.id AS product_id",
        "coalesce(line.quantity, 0) AS quantity",
    )
