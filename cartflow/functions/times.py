"""Date and time helpers for timezone-naive timestamps.

Cart timestamps have no time zone. ``date_trunc`` and ``date_format`` convert such values through the
session time zone and shift any that fall into a DST gap, so these helpers avoid both functions.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how load timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def calendar_day(day: date) -> Column:
    """Create a date literal. Unlike ``lit``, this also supports sentinel dates such as 0001-01-01."""
    return F.lit(day.isoformat()).cast("date")


def interval(length: timedelta) -> Column:
    """Create an interval literal, rounded down to whole seconds."""
    return F.expr(f"INTERVAL {length // timedelta(seconds=1)} SECONDS")


def truncate_to_second(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), timestamp) % 1
    )


def truncate_to_interval(timestamp: Column, length: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket of ``length`` (whole minutes), aligned to midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    bucket_start = minute_of_day - minute_of_day % (length // timedelta(minutes=1))
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        mins=bucket_start
    )


def whole_minutes(elapsed: Column) -> Column:
    """Convert an interval to minutes, rounded down."""
    return F.floor(elapsed.cast("decimal(20,6)") / 60).cast("bigint")


def format_file_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss."""
    return F.translate(F.substring_index(timestamp.cast("string"), ".", 1), " -:", "_")


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday index (0 = Monday)."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)


def is_weekend(weekday: Column) -> Column:
    """Check whether a weekday index (0 = Monday) is Saturday or Sunday."""
    return weekday >= WEEKDAYS.index("Saturday")
