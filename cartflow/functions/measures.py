"""Aggregate measures shared by summaries and reports.

For pre-aggregated input, ``weight`` is the number of carts that each row represents.
"""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from cartflow.functions.numbers import percentage, rounded_divide, ratio
from cartflow.schemas import MONEY_TOTAL_TYPE


def rows() -> Column:
    """Count all rows."""
    return F.expr("count(*)")


def count_where(condition: Column, weight: Column | None = None) -> Column:
    """Count the rows that match the condition. The result is null only for empty input."""
    return F.sum(F.when(condition, 1 if weight is None else weight).otherwise(0))


def abandoned_carts(weight: Column | None = None) -> Column:
    """Count abandoned carts."""
    return count_where(F.col("abandoned"), weight)


def completed_carts(weight: Column | None = None) -> Column:
    """Count completed carts."""
    return count_where(~F.col("abandoned"), weight)


def registered_carts(weight: Column | None = None) -> Column:
    """Count carts from registered users."""
    return count_where(F.col("is_registered_user"), weight)


def guest_carts(weight: Column | None = None) -> Column:
    """Count carts from guest users."""
    return count_where(~F.col("is_registered_user"), weight)


def abandonment_rate(weight: Column | None = None) -> Column:
    """Return abandoned carts as a percentage of all carts."""
    return percentage(
        abandoned_carts(weight), rows() if weight is None else F.sum(weight)
    )


def conversion_rate(weight: Column | None = None) -> Column:
    """Return completed carts as a percentage of all carts."""
    return percentage(
        completed_carts(weight), rows() if weight is None else F.sum(weight)
    )


def percent_of_total(measure: Column) -> Column:
    """Return a group's percentage of the grand total. The window is unpartitioned, so use only with few groups."""
    return percentage(measure, F.sum(measure).over(Window.partitionBy()))


def total(amount: Column | str, data_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Return the exact sum of a monetary column, or 0 if it has no non-null values."""
    return F.zeroifnull(F.sum(amount)).cast(data_type)


def won_revenue(data_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Sum revenue for completed carts only. This differs from a plain sum if abandoned carts also have revenue."""
    return total(F.when(~F.col("abandoned"), F.col("revenue")), data_type)


def lost_revenue(data_type: str = MONEY_TOTAL_TYPE) -> Column:
    """Sum potential revenue for abandoned carts only."""
    return total(F.when(F.col("abandoned"), F.col("potential_revenue")), data_type)


def mean(value: Column | str, weight: Column | None = None) -> Column:
    """Return the unrounded mean. It is computed from an exact sum, so it does not depend on row order."""
    return ratio(F.sum(value), F.count(value) if weight is None else F.sum(weight))


def rounded_mean(
    value: Column | str, data_type: str, weight: Column | None = None
) -> Column:
    """Return the exact mean, rounded once to the given decimal type."""
    return rounded_divide(
        F.sum(value), F.count(value) if weight is None else F.sum(weight), data_type
    )
