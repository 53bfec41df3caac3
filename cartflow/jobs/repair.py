"""Repair job that backfills shopper details on carts loaded before their user appeared in the user feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.rules import is_known
from cartflow.functions.times import timestamp_ntz_literal
from cartflow.jobs.refresh import refresh_analytics
from cartflow.operators.assertions import DataError, require_key
from cartflow.operators.lookup import Lookup
from cartflow.plans.enrichment import current_shoppers
from cartflow.schemas import MAIN
from cartflow.session import checkpoint
from cartflow.sources.warehouse import Transaction


def repair_guest_carts(
    tx: Transaction, user_feed: DataFrame, run_time: datetime
) -> int:
    """Backfill name, age and gender on guest carts from the feed, refresh analytics, and return the repair count.

    Only period partitions that contain a repaired cart are rewritten. Carts that already have a
    user name are not updated, even if the feed differs, so a rerun repairs nothing.
    """
    if tx.columns(MAIN) != MAIN.columns:
        raise DataError(
            "The stored main table has other columns than declared; migrate it first."
        )
    shopper_lookup = current_shoppers(user_feed)
    has_name = is_known(F.col("user_name"))
    guest_carts = tx.read(MAIN).filter(~has_name).drop(*shopper_lookup.values)
    matched_carts = shopper_lookup.join(guest_carts, "inner").filter(has_name)
    repaired = checkpoint(
        matched_carts.withColumn("last_updated_at", timestamp_ntz_literal(run_time))
    )
    repaired_keys = Lookup(repaired.select("cart_id"), ["cart_id"])
    if repaired_keys.size:
        tx.replace_keys(MAIN, repaired_keys, repaired)
    require_key(tx.read(MAIN), "cart_id")
    refresh_analytics(tx, run_time)
    return repaired_keys.size
