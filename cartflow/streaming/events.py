"""Deduplicate events so each is counted exactly once, regardless of redelivery or late arrival."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions import rules
from cartflow.functions.times import truncate_to_interval
from cartflow.operators.aggregate import union_by_name, summarize
from cartflow.operators.lookup import Lookup
from cartflow.plans.merging import drop_null_cart_ids
from cartflow.schemas import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    RECORD_SCHEMA,
    Table,
    conform_to_schema,
)
from cartflow.sources.exports import LOSSLESS_JSON_OPTIONS
from cartflow.sources.warehouse import Transaction

EVENT_ID_COLUMNS = {"event_id": "binary"}
HOURLY_KEY_COLUMNS = {"hour_start": "timestamp_ntz", "device_type": "string"}
OUTCOME_COLUMNS = {
    "abandoned": "boolean",
    "revenue": MONEY_TYPE,
    "potential_revenue": MONEY_TYPE,
}
METRIC_COLUMNS = {
    "events": "bigint",
    "abandoned_events": "bigint",
    "revenue": MONEY_TOTAL_TYPE,
    "lost_revenue": MONEY_TOTAL_TYPE,
}

EVENT_HISTORY = Table(
    "event_history",
    EVENT_ID_COLUMNS | {"batch_id": "bigint"} | RECORD_SCHEMA,
    time="event_timestamp",
)
COUNTED_EVENTS = Table(
    "counted_events",
    EVENT_ID_COLUMNS | {"cart_id": "bigint"} | HOURLY_KEY_COLUMNS | OUTCOME_COLUMNS,
    time="hour_start",
)
HOURLY_ABANDONMENT = Table(
    "hourly_abandonment", HOURLY_KEY_COLUMNS | METRIC_COLUMNS, time="hour_start"
)


def extend_history(tx: Transaction, staged: DataFrame) -> None:
    """Append a batch's new events to the history. Identical records with different batch IDs are distinct events."""
    _append_new_events(
        tx, EVENT_HISTORY, _with_event_id(staged, ["batch_id", *RECORD_SCHEMA])
    )


def update_hourly_abandonment(tx: Transaction, staged: DataFrame) -> None:
    """Add a batch's new valid events to the hourly metrics by event time, however late they arrive."""
    event_time = F.col("event_timestamp")
    events = _with_event_id(
        staged.filter(event_time.isNotNull() & rules.is_valid_cart()),
        list(RECORD_SCHEMA),
    ).withColumns(
        {
            "hour_start": truncate_to_interval(event_time, timedelta(hours=1)),
            "device_type": rules.fill_unknown("device_type"),
            "abandoned": rules.is_abandoned(),
        }
    )
    new_events = _append_new_events(tx, COUNTED_EVENTS, events)
    increments = summarize(
        new_events,
        *HOURLY_KEY_COLUMNS,
        events=m.rows(),
        abandoned_events=m.abandoned_carts(),
        revenue=m.won_revenue(),
        lost_revenue=m.lost_revenue(),
    )
    periods = tx.periods_of(COUNTED_EVENTS, new_events)
    sum_exprs = {name: F.sum(name) for name in METRIC_COLUMNS}
    totals = summarize(
        union_by_name([tx.read(HOURLY_ABANDONMENT, periods), increments]),
        *HOURLY_KEY_COLUMNS,
        **sum_exprs,
    )
    tx.replace(HOURLY_ABANDONMENT, totals, periods)


def _with_event_id(staged: DataFrame, hash_columns: Sequence[str]) -> DataFrame:
    """Drop records with a null cart ID and add ``event_id``, a SHA-256 digest of ``hash_columns``."""
    event_id = F.unhex(
        F.sha2(F.to_json(F.struct(*hash_columns), LOSSLESS_JSON_OPTIONS), 256)
    )
    return drop_null_cart_ids(staged).withColumn("event_id", event_id)


def _append_new_events(tx: Transaction, table: Table, events: DataFrame) -> DataFrame:
    """Deduplicate events, then append and return those not already in the table.

    Duplicates share a timestamp and cart ID, so only the batch's partitions are read. For a small
    batch, only the event IDs of its carts are shuffled. Duplicates are dropped before that shuffle.
    """
    existing = tx.read(table, tx.periods_of(table, events))
    existing_ids = Lookup.of_keys(events, "cart_id").narrow(existing).select("event_id")
    deduplicated = conform_to_schema(events, table.columns).dropDuplicates(["event_id"])
    return tx.append(
        table, deduplicated.join(existing_ids.hint("merge"), "event_id", "left_anti")
    )
