"""Reminders for carts that were abandoned and not purchased within 24 hours.

A late event can move a cart's first abandonment arbitrarily far back, so purchase state cannot
expire. However, a 24-hour window covers the end of one calendar day and the start of the next, so
only each day's first and last purchase are needed. This keeps state small even for a stuck cart.

Each batch looks up its carts in one narrow table. From the daily state and reminder tables, it
reads only the partitions that overlap a new, rescheduled or cancelled reminder.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.rules import is_abandoned
from cartflow.functions.times import interval, timestamp_ntz_literal
from cartflow.operators.aggregate import alias_columns, summarize
from cartflow.operators.lookup import Lookup
from cartflow.schemas import MONEY_TYPE, Table
from cartflow.session import checkpoint
from cartflow.sources.warehouse import Snapshot, Transaction

INPUT_FIELDS = ("cart_id", "event_timestamp", "abandoned", "potential_revenue")
REMINDER_DELAY = timedelta(hours=24)
ABANDONMENT_TYPE = f"struct<time:timestamp_ntz,negated_value:{MONEY_TYPE}>"

# A cart gets an additional row only when a late event changes its first abandonment.
FIRST_ABANDONMENTS = Table(
    "first_abandonments",
    {"cart_id": "bigint", "abandonment": ABANDONMENT_TYPE},
    "abandonment.time",
)
CART_DAYS = Table(
    "cart_days",
    {
        "cart_id": "bigint",
        "day": "date",
        "abandonment": ABANDONMENT_TYPE,
        "first_purchase": "timestamp_ntz",
        "last_purchase": "timestamp_ntz",
    },
    time="day",
)
REMINDERS = Table(
    "cart_reminders",
    {
        "cart_id": "bigint",
        "abandoned_at": "timestamp_ntz",
        "due_at": "timestamp_ntz",
        "value_at_stake": MONEY_TYPE,
    },
    time="due_at",
)


def update_reminders(tx: Transaction, staged: DataFrame) -> None:
    """Create, reschedule or cancel reminders for a batch's carts. Reminders not yet due are also stored."""
    event_time = F.col("event_timestamp")
    abandoned = is_abandoned()
    events = staged.dropna(subset=["cart_id", "event_timestamp"]).select(
        "cart_id",
        *alias_columns(
            day=event_time.cast("date"),
            # Negate the value so min() picks the earliest abandonment, breaking ties by highest value.
            abandonment=F.when(
                abandoned, F.struct(event_time, -F.zeroifnull("potential_revenue"))
            ),
            first_purchase=F.when(~abandoned, event_time),
            last_purchase=F.when(~abandoned, event_time),
        ),
    )
    if tx.create(FIRST_ABANDONMENTS) and tx.folders(CART_DAYS):
        tx.append(FIRST_ABANDONMENTS, _get_first_abandonments(tx.read(CART_DAYS)))
    batch_cart_days = tx.append(CART_DAYS, _aggregate_cart_days(events))
    abandonment_history = Lookup.of_keys(batch_cart_days, "cart_id").narrow(
        tx.read(FIRST_ABANDONMENTS)
    )
    previous_abandonments = checkpoint(_get_first_abandonments(abandonment_history))

    joined = _get_first_abandonments(batch_cart_days).join(
        previous_abandonments.toDF("cart_id", "earlier"), "cart_id", "left"
    )
    changed_abandonments = tx.append(
        FIRST_ABANDONMENTS, joined.filter("earlier IS NULL OR abandonment < earlier")
    )
    candidates = _build_reminders(changed_abandonments)
    cart_days_in_range = tx.read(
        CART_DAYS,
        tx.periods_spanned(CART_DAYS, candidates.select("abandoned_at", "due_at")),
    )
    new_reminders = candidates.join(
        _find_cancelled_reminders(candidates, cart_days_in_range),
        "cart_id",
        "left_anti",
    )

    old_reminders = _build_reminders(previous_abandonments)
    stale_keys = Lookup.of_keys(
        old_reminders.join(changed_abandonments, "cart_id", "left_semi").union(
            _find_cancelled_reminders(old_reminders, batch_cart_days)
        ),
        "cart_id",
        "due_at",
    )
    tx.replace_keys(
        REMINDERS,
        stale_keys,
        new_reminders,
        within=tx.periods_of(REMINDERS, stale_keys.table),
    )


def get_due_reminders(snapshot: Snapshot, now: datetime) -> DataFrame:
    """Return the stored reminders due at or before ``now``."""
    return snapshot.read(REMINDERS).filter(
        F.col("due_at") <= timestamp_ntz_literal(now)
    )


def _aggregate_cart_days(events: DataFrame) -> DataFrame:
    return summarize(
        events,
        "cart_id",
        "day",
        abandonment=F.min("abandonment"),
        first_purchase=F.min("first_purchase"),
        last_purchase=F.max("last_purchase"),
    )


def _get_first_abandonments(df: DataFrame) -> DataFrame:
    return summarize(
        df.dropna(subset="abandonment"), "cart_id", abandonment=F.min("abandonment")
    )


def _build_reminders(first_abandonments: DataFrame) -> DataFrame:
    abandoned_at = F.col("abandonment.time")
    cart_value = -F.col("abandonment.negated_value")
    columns = alias_columns(
        abandoned_at=abandoned_at,
        due_at=abandoned_at + interval(REMINDER_DELAY),
        value_at_stake=cart_value,
    )
    return first_abandonments.select("cart_id", *columns)


def _find_cancelled_reminders(reminders: DataFrame, cart_days: DataFrame) -> DataFrame:
    """Return reminders with a purchase in their 24-hour window, joining each to only the two days it overlaps."""
    reminder_days = reminders.withColumn(
        "day", F.expr("explode(array(date(abandoned_at), date(due_at)))")
    )
    purchases = cart_days.dropna(subset="first_purchase").drop("abandonment")
    purchased_in_window = "first_purchase BETWEEN abandoned_at AND due_at OR last_purchase BETWEEN abandoned_at AND due_at"
    return (
        reminder_days.join(purchases, ["cart_id", "day"])
        .filter(purchased_in_window)
        .select(*reminders.columns)
    )
