"""History the main table does not retain: previous cart versions, cart id collisions and late arrivals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions.rules import first_match
from cartflow.functions.times import interval, whole_minutes
from cartflow.operators.aggregate import (
    max_row_per_key,
    alias_columns,
    union_by_name,
    summarize,
)
from cartflow.operators.lookup import Lookup
from cartflow.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from cartflow.plans.merging import RECENCY_COLUMNS, main_to_staging
from cartflow.schemas import MONEY_TOTAL_TYPE, STAGING
from cartflow.session import checkpoint

ON_TIME_THRESHOLD = timedelta(hours=2)
LATE_THRESHOLD = timedelta(hours=24)


def _union_staged_and_main(
    staged: DataFrame, main: DataFrame, required_column: str
) -> DataFrame:
    """Union staging and main records, keeping those with a non-null cart id and ``required_column``."""
    sources = {False: staged, True: main_to_staging(main)}
    combined = union_by_name(
        rows.select(*STAGING.columns, F.lit(in_main).alias("in_main"))
        for in_main, rows in sources.items()
    )
    return combined.filter(
        F.col("cart_id").isNotNull() & F.col(required_column).isNotNull()
    )


def _recency_columns_through(last_column: str) -> tuple[str, ...]:
    """Return the recency sort columns through ``last_column``. Later tiebreakers cannot affect their values."""
    return RECENCY_COLUMNS[: RECENCY_COLUMNS.index(last_column) + 1]


def cart_id_collisions(staged: DataFrame, main: DataFrame) -> DataFrame:
    """Find cart ids shared by multiple users, with the user a merge retains and the cart value it overwrites.

    Collisions are rare, so they are detected from the two id columns alone before any records are ranked.
    """
    combined = _union_staged_and_main(staged, main, "user_id")
    order_by = _recency_columns_through("cart_value")
    collisions = summarize(
        combined, "cart_id", is_shared=F.min("user_id") < F.max("user_id")
    ).filter("is_shared")
    candidates = Lookup(collisions.select("cart_id"), ["cart_id"]).narrow(combined)
    latest_per_user = max_row_per_key(
        candidates, ["cart_id", "user_id"], order_by, in_main=F.max("in_main")
    )
    latest_record = F.max(F.struct(*order_by))
    return summarize(
        latest_per_user,
        "cart_id",
        user_ids=F.sort_array(F.collect_list("user_id")),
        in_main=F.max("in_main"),
        surviving_user_id=latest_record["user_id"],
        overwritten_value=(
            m.total("cart_value") - F.zeroifnull(latest_record["cart_value"])
        ).cast(MONEY_TOTAL_TYPE),
    ).filter(F.size("user_ids") > 1)


def cart_version_history(staged: DataFrame, main: DataFrame) -> DataFrame:
    """Build an SCD Type 2 cart history with each version's validity interval and abandonment status transition."""
    combined = _union_staged_and_main(staged, main, "event_timestamp")
    versions = max_row_per_key(
        combined, ["cart_id", "event_timestamp"], _recency_columns_through("abandoned")
    ).selectExpr(
        "cart_id",
        "event_timestamp AS valid_from",
        "user_id",
        "cart_value",
        "abandoned <=> true AS abandoned",
    )
    history = with_running_aggregates(
        checkpoint(versions),
        "cart_id",
        ["valid_from"],
        earlier_versions=sum_before(F.lit(1)),
        previous=max_before(F.struct("valid_from", "abandoned")),
        valid_to=min_after(F.col("valid_from")),
    )
    was_abandoned = F.col("previous.abandoned")
    abandoned = F.col("abandoned")
    transition = first_match(
        [
            (was_abandoned.isNull(), "first"),
            (was_abandoned == abandoned, "same"),
            (abandoned, "lapsed"),
        ],
        "recovered",
    )
    return history.select(
        "cart_id",
        (F.zeroifnull("earlier_versions") + 1).alias("version_no"),
        "valid_from",
        "valid_to",
        "user_id",
        "cart_value",
        "abandoned",
        transition.alias("transition"),
    )


def late_arrival_profile(staged: DataFrame) -> DataFrame:
    """Summarize arrival delays per load day and count records already superseded by an earlier load."""
    arrivals = checkpoint(
        summarize(
            staged, "cart_id", "staging_load_date", "event_timestamp", copies=m.rows()
        )
    )
    event_time = F.col("event_timestamp")
    has_key_and_time = F.col("cart_id").isNotNull() & event_time.isNotNull()
    # Events sort ascending within a load, so a newer event in a preceding row must come from an earlier load.
    ordered = with_running_aggregates(
        arrivals.filter(has_key_and_time),
        "cart_id",
        ["staging_load_date", "event_timestamp"],
        newest_known=max_before(event_time),
    )
    delay = F.col("staging_load_date") - event_time
    zero_delay, on_time_limit, late_limit = map(
        interval, (timedelta(0), ON_TIME_THRESHOLD, LATE_THRESHOLD)
    )
    arrival_conditions = {
        "untimed_rows": event_time.isNull(),
        "early_rows": delay < zero_delay,
        "on_time_rows": delay.between(zero_delay, on_time_limit),
        "late_rows": (delay > on_time_limit) & (delay <= late_limit),
        "very_late_rows": delay > late_limit,
        "outdated_rows": F.col("newest_known") > event_time,
    }
    return summarize(
        union_by_name([ordered, arrivals.filter(~has_key_and_time)]),
        *alias_columns(load_day=F.col("staging_load_date").cast("date")),
        staged_rows=F.sum("copies"),
        **{
            name: F.sum(F.when(condition, F.col("copies")).otherwise(0))
            for name, condition in arrival_conditions.items()
        },
        max_delay_minutes=whole_minutes(F.max(delay)),
    )
