"""Incremental sessionization of user events into visits, which late events can extend or merge.

Events in the same 30-minute tumbling window (a slot) always belong to the same visit. Each batch is
pre-aggregated by slot, and stored visits are more than 30 minutes apart, so the window function that
merges them sees fewer than 100 rows per user per day, even for a user with a third of all events.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions.rules import is_abandoned
from cartflow.functions.times import interval, truncate_to_interval
from cartflow.operators.aggregate import union_by_name, summarize
from cartflow.operators.lookup import Lookup
from cartflow.schemas import Table
from cartflow.session import checkpoint
from cartflow.sources.warehouse import Transaction

FIELDS = ("user_id", "cart_id", "event_timestamp", "abandoned")
SESSION_GAP = timedelta(minutes=30)
# Progress key for an upper bound on the duration of any stored visit, in seconds.
LONGEST_VISIT_KEY = "longest_visit_seconds"

INTERVAL_COLUMNS = {"visit_start": "timestamp_ntz", "visit_end": "timestamp_ntz"}
VISITS = Table(
    "user_visits",
    {"user_id": "bigint"}
    | INTERVAL_COLUMNS
    | {"carts": "bigint", "purchased": "boolean"},
    time="visit_end",
)
ACTIVITY = Table(
    "visit_activity",
    {"user_id": "bigint", "slot": "timestamp_ntz", "cart_id": "bigint"}
    | INTERVAL_COLUMNS
    | {"purchased": "boolean"},
    time="slot",
)


def _slot_start(time_column: str) -> Column:
    return truncate_to_interval(F.col(time_column), SESSION_GAP)


def update_visits(tx: Transaction, staged: DataFrame) -> None:
    """Merge a batch into the stored visits, rewriting only the affected partitions."""
    events = staged.dropna(subset=["user_id", "cart_id", "event_timestamp"])
    activity = tx.append(
        ACTIVITY,
        summarize(
            events,
            "user_id",
            _slot_start("event_timestamp").alias("slot"),
            "cart_id",
            visit_start=F.min("event_timestamp"),
            visit_end=F.max("event_timestamp"),
            purchased=F.bool_or(~is_abandoned()),
        ),
    )
    slots = checkpoint(
        summarize(activity, "user_id", "slot", **_visit_aggregates()).drop("slot")
    )
    # An event can only affect a visit that ends at most one session gap before it, or a gap plus the visit's duration after it.
    gap = interval(SESSION_GAP)
    max_duration = interval(timedelta(seconds=_get_max_visit_seconds(tx)))
    visit_end_ranges = slots.select(
        F.col("visit_start") - gap, F.col("visit_end") + gap + max_duration
    )
    periods = tx.periods_spanned(VISITS, visit_end_ranges)
    existing_visits = Lookup.of_keys(slots, "user_id").narrow(tx.read(VISITS, periods))

    affected_visits = checkpoint(
        _sessionize_affected_visits(union_by_name([existing_visits, slots]))
    )
    stale_keys = affected_visits.select(
        "user_id", F.explode("replaced_ends").alias("visit_end")
    )
    updated_visits = _count_carts(tx, affected_visits.drop("replaced_ends"))
    tx.replace_keys(
        VISITS, Lookup(stale_keys, stale_keys.columns), updated_visits, periods
    )
    tx.progress[LONGEST_VISIT_KEY] = max(
        _get_max_visit_seconds(tx), _compute_max_visit_seconds(affected_visits)
    )


def _get_max_visit_seconds(tx: Transaction) -> int:
    return (
        tx.progress[LONGEST_VISIT_KEY]
        if LONGEST_VISIT_KEY in tx.progress
        else _compute_max_visit_seconds(tx.read(VISITS))
    )


def _compute_max_visit_seconds(visits: DataFrame) -> int:
    return visits.selectExpr(
        "coalesce(max(bigint(visit_end - visit_start)), 0) + 1"
    ).first()[0]


def _visit_aggregates() -> dict[str, Column]:
    return {
        "visit_start": F.min("visit_start"),
        "visit_end": F.max("visit_end"),
        "purchased": F.bool_or("purchased"),
    }


def _sessionize_affected_visits(intervals: DataFrame) -> DataFrame:
    """Merge each user's intervals within the session gap, keeping visits that contain a new interval (null ``carts``)."""
    user_window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    previous_max_end = F.max("visit_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = intervals.withColumn(
        "follows_pause", F.col("visit_start") > previous_max_end + interval(SESSION_GAP)
    ).withColumn("visit", F.count_if("follows_pause").over(user_window))
    is_stored = F.col("carts").isNotNull()
    replaced_ends = F.collect_list(F.when(is_stored, F.col("visit_end")))
    aggregates = _visit_aggregates() | {
        "replaced_ends": replaced_ends,
        "is_new": F.some(~is_stored),
    }
    visits = summarize(sessionized, "user_id", "visit", **aggregates)
    return visits.filter("is_new").drop("visit", "is_new")


def _count_carts(tx: Transaction, visits: DataFrame) -> DataFrame:
    periods = tx.periods_spanned(ACTIVITY, visits.select(*INTERVAL_COLUMNS))
    activity = tx.read(ACTIVITY, periods).select("user_id", "slot", "cart_id")
    slots = F.sequence(
        _slot_start("visit_start"), _slot_start("visit_end"), interval(SESSION_GAP)
    )
    visit_activity = Lookup(
        visits.withColumn("slot", F.explode(slots)), ["user_id", "slot"]
    ).join(activity, "inner")
    return summarize(
        visit_activity,
        "user_id",
        *INTERVAL_COLUMNS,
        "purchased",
        carts=F.count_distinct("cart_id")
    )
