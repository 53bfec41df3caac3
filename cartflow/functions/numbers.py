"""Division helpers with exact decimal rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartflow.schemas import RATE_TYPE


def rounded_divide(dividend: Column, divisor: Column, data_type: str) -> Column:
    """Divide and round once, half away from zero, to a decimal type with scale 1 or 2.

    Spark's decimal division also rounds, and double rounding can be off by a cent in large groups.
    Truncating the quotient to three decimal places instead never crosses a rounding boundary. The
    result is null if the divisor is zero or the value overflows the type.
    """
    scaled = dividend * Decimal(1000)
    thousandths = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return (thousandths * Decimal("0.001")).try_cast(data_type)


def percentage(part: Column, whole: Column, data_type: str = RATE_TYPE) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded once to ``data_type``."""
    return rounded_divide(part * 100, whole, data_type)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the divisor is zero."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))
