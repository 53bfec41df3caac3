"""Schemas for the inputs, the cart record and the seven standard warehouse tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

type Columns = dict[str, str]

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
RATE_TYPE = "decimal(5,2)"
MEAN_TYPE = "decimal(10,2)"


@dataclass(frozen=True)
class Table:
    """A warehouse table, partitioned by period if ``time`` (a SQL expression over its columns) is set."""

    name: str
    columns: Columns
    time: str | None = None

    def unsplit(self) -> "Table":
        """Return an unpartitioned version of this table, so unsorted rows can be written without a shuffle."""
        return Table(self.name, self.columns)


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select only the declared columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


# A raw cart as received from the storefront.
RAW_CART_SCHEMA: Columns = {
    "cart_id": "bigint",
    "user_id": "bigint",
    "products": "array<struct<id:bigint,quantity:int>>",
    "total_products": "int",
    "total_quantity": "int",
    "device_type": "string",
    "session_duration_minutes": "int",
    "abandoned": "boolean",
    "abandonment_reason": "string",
    "batch_time": "timestamp_ntz",
}

# The feeds add an entry for every change; the highest entry_no per id is the current version.
PRODUCT_FEED_SCHEMA: Columns = {
    "entry_no": "bigint",
    "product_id": "bigint",
    "price": "decimal(10,2)",
    "discount_percentage": "decimal(5,2)",
    "category": "string",
}
USER_FEED_SCHEMA: Columns = {
    "entry_no": "bigint",
    "user_id": "bigint",
    "first_name": "string",
    "last_name": "string",
    "age": "int",
    "gender": "string",
}

# A landed file and a shop API response page, each stored with its full raw body.
LANDED_FILE_SCHEMA: Columns = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "body": "string",
}
API_PAGE_SCHEMA: Columns = {
    "payload_id": "bigint",
    "endpoint": "string",
    "fetched_at": "timestamp_ntz",
    "body": "string",
}

# An enriched cart record, written by the producer and read by all downstream layers.
RECORD_SCHEMA: Columns = {
    "cart_id": "bigint",
    "user_id": "bigint",
    "total_products": "int",
    "total_quantity": "int",
    "cart_value": MONEY_TYPE,
    "product_count": "int",
    "avg_product_price": MONEY_TYPE,
    "user_name": "string",
    "user_age": "double",
    "user_gender": "string",
    "device_type": "string",
    "session_duration_minutes": "int",
    "event_timestamp": "timestamp_ntz",
    "abandoned": "boolean",
    "abandonment_reason": "string",
    "cart_size_category": "string",
    "primary_category": "string",
    "revenue": MONEY_TYPE,
    "potential_revenue": MONEY_TYPE,
}

# An input record of the streaming jobs.
DELIVERED_RECORD_SCHEMA: Columns = RECORD_SCHEMA | {
    "staging_load_date": "timestamp_ntz",
    "batch_id": "bigint",
}

# Maximum length, in characters, of each string field in a batch file.
MAX_TEXT_LENGTHS = {
    "user_name": 100,
    "user_gender": 20,
    "device_type": 50,
    "abandonment_reason": 255,
    "cart_size_category": 50,
    "primary_category": 100,
}

# Legacy name for event_timestamp, used by the initial load and older producers.
LEGACY_TIMESTAMP_FIELD = "timestamp"

# Fall back to the first load time for stored carts with no event time.
CART_TIME_EXPR = "coalesce(event_timestamp, first_loaded_at)"

LOAD_TRACKING_COLUMNS: Columns = {
    "first_loaded_at": "timestamp_ntz",
    "last_updated_at": "timestamp_ntz",
}

STAGING = Table("cart_events", RECORD_SCHEMA | {"staging_load_date": "timestamp_ntz"})

MAIN = Table(
    "main_cart_events", RECORD_SCHEMA | LOAD_TRACKING_COLUMNS, time=CART_TIME_EXPR
)

CLEANED = Table(
    "cleaned_carts",
    {
        "cart_id": "bigint",
        "user_id": "bigint",
        "user_name": "string",
        "user_age": "int",
        "user_gender": "string",
        "is_registered_user": "boolean",
        "total_products": "int",
        "total_quantity": "int",
        "cart_value": MONEY_TYPE,
        "product_count": "int",
        "avg_product_price": MONEY_TYPE,
        "device_type": "string",
        "session_duration_minutes": "int",
        "event_timestamp": "timestamp_ntz",
        "transaction_date": "date",
        "transaction_hour": "int",
        "day_of_week": "string",
        "is_weekend": "boolean",
        "abandoned": "boolean",
        "abandonment_reason": "string",
        "abandonment_category": "string",
        "cart_size_category": "string",
        "primary_category": "string",
        "category_group": "string",
        "revenue": MONEY_TYPE,
        "potential_revenue": MONEY_TYPE,
        "has_valid_data": "boolean",
        "data_quality_score": "int",
        "load_date": "timestamp_ntz",
    },
    time="transaction_date",
)

DAILY_SUMMARY = Table(
    "daily_summary",
    {
        "summary_date": "date",
        "total_carts": "bigint",
        "total_completed_carts": "bigint",
        "total_abandoned_carts": "bigint",
        "abandonment_rate": RATE_TYPE,
        "completion_rate": RATE_TYPE,
        "total_revenue": MONEY_TYPE,
        "total_potential_revenue": MONEY_TYPE,
        "lost_revenue": MONEY_TYPE,
        "avg_cart_value": MONEY_TYPE,
        "avg_completed_cart_value": MONEY_TYPE,
        "total_users": "bigint",
        "registered_user_carts": "bigint",
        "guest_user_carts": "bigint",
        "avg_session_duration": MEAN_TYPE,
        "avg_products_per_cart": MEAN_TYPE,
        "load_date": "timestamp_ntz",
    },
    time="summary_date",
)

CATEGORY_PERFORMANCE = Table(
    "category_performance",
    {
        "category_group": "string",
        "primary_category": "string",
        "total_carts": "bigint",
        "completed_carts": "bigint",
        "abandoned_carts": "bigint",
        "abandonment_rate": RATE_TYPE,
        "total_revenue": MONEY_TYPE,
        "potential_revenue": MONEY_TYPE,
        "lost_revenue": MONEY_TYPE,
        "revenue_per_completed_cart": MONEY_TYPE,
        "avg_products_per_cart": MEAN_TYPE,
        "avg_product_price": MONEY_TYPE,
        "avg_session_duration": MEAN_TYPE,
        "load_date": "timestamp_ntz",
    },
)

ABANDONMENT_ANALYSIS = Table(
    "abandonment_analysis",
    {
        "abandonment_category": "string",
        "total_abandoned_carts": "bigint",
        "percentage_of_abandonments": RATE_TYPE,
        "total_lost_revenue": MONEY_TYPE,
        "avg_lost_cart_value": MONEY_TYPE,
        "avg_products_in_cart": MEAN_TYPE,
        "avg_session_duration": MEAN_TYPE,
        "mobile_count": "bigint",
        "desktop_count": "bigint",
        "tablet_count": "bigint",
        "registered_user_carts": "bigint",
        "guest_user_carts": "bigint",
        "load_date": "timestamp_ntz",
    },
)

RUN_LOG = Table(
    "run_log",
    {
        "run_id": "bigint",
        "run_time": "timestamp_ntz",
        "staging_rows": "bigint",
        "main_rows_before": "bigint",
        "main_rows_after": "bigint",
        "inserted_or_updated_rows": "bigint",
        "cleaned_rows": "bigint",
        "daily_summary_rows": "bigint",
        "category_rows": "bigint",
        "abandonment_rows": "bigint",
        "status": "string",
        "message": "string",
    },
)

# Run log statuses for a completed merge and a completed refresh.
STATUS_MERGED = "UPSERT_COMPLETED"
STATUS_REFRESHED = "REFRESH_COMPLETED"

ANALYTICS_TABLES = (CLEANED, DAILY_SUMMARY, CATEGORY_PERFORMANCE, ABANDONMENT_ANALYSIS)
STANDARD_TABLES = (STAGING, MAIN, *ANALYTICS_TABLES, RUN_LOG)

# Schemas of the input tables in a data folder.
INPUT_SCHEMAS: dict[str, Columns] = {
    "raw_carts": RAW_CART_SCHEMA,
    "shop_products": PRODUCT_FEED_SCHEMA,
    "shop_users": USER_FEED_SCHEMA,
    "api_payloads": API_PAGE_SCHEMA,
    "landed_files": LANDED_FILE_SCHEMA,
    "cart_events": DELIVERED_RECORD_SCHEMA,
    "main_cart_events": MAIN.columns,
    "run_log": RUN_LOG.columns,
}
