"""Deduplicate staged cart records and upsert them into the main table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions.rules import first_match
from cartflow.functions.times import timestamp_ntz_literal
from cartflow.operators.aggregate import max_row_per_key, alias_columns
from cartflow.schemas import MAIN, RECORD_SCHEMA, STAGING, conform_to_schema

# Sort key for selecting the latest record. The remaining record fields act as tie-breakers, so the
# result is deterministic regardless of input row order.
RECENCY_COLUMNS = (
    "event_timestamp",
    "staging_load_date",
    *(name for name in RECORD_SCHEMA if name != "event_timestamp"),
)

UPDATED_FIELDS = tuple(name for name in RECORD_SCHEMA if name != "cart_id")


def drop_null_cart_ids(records: DataFrame) -> DataFrame:
    """Drop records with a null ``cart_id``."""
    return records.filter(F.col("cart_id").isNotNull())


def main_to_staging(main: DataFrame) -> DataFrame:
    """Rename ``last_updated_at`` to ``staging_load_date`` so stored and staged records can be compared."""
    return main.withColumnRenamed("last_updated_at", "staging_load_date")


def get_latest_records(
    staged: DataFrame, keys: Sequence[str] = ("cart_id",)
) -> DataFrame:
    """Return the latest staged record per key, with the key's delivery count and first and last load times."""
    return max_row_per_key(
        staged,
        keys,
        RECENCY_COLUMNS,
        deliveries=m.rows(),
        first_staged_at=F.min("staging_load_date"),
        last_staged_at=F.max("staging_load_date"),
    )


def latest_event_per_cart(staged: DataFrame) -> DataFrame:
    """Deduplicate staged rows, keeping the latest event for each cart."""
    return get_latest_records(drop_null_cart_ids(staged)).select(*STAGING.columns)


def dedup_by_batch(staged: DataFrame) -> DataFrame:
    """Deduplicate within each batch, keeping the latest record per ``batch_id`` and ``cart_id``."""
    latest = get_latest_records(drop_null_cart_ids(staged), ["batch_id", "cart_id"])
    return latest.select(
        "batch_id", *RECORD_SCHEMA, "deliveries", "first_staged_at", "last_staged_at"
    )


def _join_main_and_staged(main: DataFrame, latest: DataFrame) -> DataFrame:
    """Full outer join on ``cart_id``, returning nullable ``stored`` and ``staged`` structs.

    Both sides are unique on the join key, so skew in the staged data does not affect the join.
    """
    record = F.struct(*RECENCY_COLUMNS)
    stored = main_to_staging(main).select(
        "cart_id", record.alias("stored"), "first_loaded_at"
    )
    return stored.join(
        latest.select("cart_id", record.alias("staged"), "first_staged_at"),
        "cart_id",
        "full",
    )


def _to_main_schema(
    joined: DataFrame, selected_record: Column, first_loaded_at: Column
) -> DataFrame:
    merged = joined.select(
        *alias_columns(winner=selected_record, first_loaded_at=first_loaded_at)
    ).select("winner.*", "first_loaded_at")
    return conform_to_schema(
        merged.withColumnRenamed("staging_load_date", "last_updated_at"), MAIN.columns
    )


def staged_wins(main: DataFrame, latest: DataFrame, run_time: datetime) -> DataFrame:
    """Upsert the output of ``get_latest_records`` into ``main``, overwriting matches regardless of event time.

    Use this when staging holds the full history, as it does after reloading every batch file.
    """
    run_timestamp = timestamp_ntz_literal(run_time)
    joined = _join_main_and_staged(
        main, latest.withColumn("staging_load_date", run_timestamp)
    )
    return _to_main_schema(
        joined,
        F.coalesce("staged", "stored"),
        F.coalesce("first_loaded_at", run_timestamp),
    )


def newest_wins(main: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert ``latest`` into ``main``, keeping the more recent of each cart's stored and staged records.

    Use this for incremental loads, where staging holds only new records. The merge takes only a max and
    a min per cart, so it is idempotent and independent of how deliveries are batched or ordered.
    """
    joined = _join_main_and_staged(main, latest)
    return _to_main_schema(
        joined,
        F.greatest("staged", "stored"),
        F.least("first_loaded_at", "first_staged_at"),
    )


def build_change_feed(main: DataFrame, staged: DataFrame) -> DataFrame:
    """Preview the merge action for each staged cart, flagging stale events that would overwrite newer ones."""
    old = F.col("stored")
    new = F.col("staged")
    changed_fields = F.col("changed_fields")
    field_diffs = (
        F.expr(f"if(staged.{name} <=> stored.{name}, NULL, '{name}')")
        for name in UPDATED_FIELDS
    )
    old_time = old["event_timestamp"]
    new_time = new["event_timestamp"]

    def compute_delta(col_name: str) -> Column:
        return (F.zeroifnull(new[col_name]) - F.zeroifnull(old[col_name])).cast(
            "decimal(19,2)"
        )

    return (
        _join_main_and_staged(main, get_latest_records(drop_null_cart_ids(staged)))
        .filter(new.isNotNull())
        .withColumn(
            "changed_fields",
            F.when(old.isNull(), F.array()).otherwise(
                F.array_compact(F.array(*field_diffs))
            ),
        )
        .select(
            "cart_id",
            *alias_columns(
                action=first_match(
                    [(old.isNull(), "insert"), (F.size(changed_fields) > 0, "update")],
                    "unchanged",
                ),
                changed_fields=changed_fields,
                is_stale=old_time.isNotNull()
                & (new_time.isNull() | (new_time < old_time)),
                revenue_change=compute_delta("revenue"),
                potential_revenue_change=compute_delta("potential_revenue"),
            ),
        )
    )
