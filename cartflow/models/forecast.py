"""Revenue forecasts from a linear trend with day-of-week seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.operators.aggregate import alias_columns, summarize
from cartflow.plans.cleaning import filter_valid_carts

# Separating the trend from the weekday levels requires at least two observations of each weekday.
MIN_HISTORY_DAYS = 14
DAYS_PER_WEEK = 7


def forecast_daily_revenue(cleaned: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast daily revenue and lost revenue per category group for ``horizon_days`` days.

    The latest day with carts may be incomplete, so it is excluded from the history and is the first
    forecast day. The least-squares fit needs no solver: after subtracting each weekday's mean, the
    slope is that of a simple regression. Days without carts need no gap filling: they add nothing
    to the revenue sums, and the sums over day indices have closed forms.
    """
    daily = summarize(
        filter_valid_carts(cleaned),
        "category_group",
        "transaction_date",
        won=F.sum("revenue"),
        lost=F.sum("potential_revenue"),
    )
    first_day, last_day = (
        agg_func("transaction_date").over(Window.partitionBy())
        for agg_func in (F.min, F.max)
    )
    day = F.col("day")
    history_days = F.col("history_days")
    indexed = daily.withColumns(
        {
            "first_day": first_day,
            "day": F.datediff("transaction_date", first_day),
            "history_days": F.datediff(last_day, first_day),
        }
    )

    def weekday_count(day_index: Column) -> Column:
        """Count the days in the history that fall on the same weekday as ``day_index``."""
        return (
            F.floor((history_days - 1 - day_index % DAYS_PER_WEEK) / DAYS_PER_WEEK)
            + 1.0
        )

    offset = day - day % DAYS_PER_WEEK - DAYS_PER_WEEK * (weekday_count(day) - 1) / 2
    sum_squared_offsets = sum(
        DAYS_PER_WEEK**2 * (weekday_count(F.lit(n)) ** 3 - weekday_count(F.lit(n))) / 12
        for n in range(DAYS_PER_WEEK)
    )

    def regression_sums(name: str) -> Column:
        value = F.when(day < history_days, F.col(name)).otherwise(0)
        by_weekday = (
            F.sum(F.when(day % DAYS_PER_WEEK == n, value).otherwise(0)).cast("double")
            for n in range(DAYS_PER_WEEK)
        )
        return F.struct(
            *alias_columns(
                by_weekday=F.array(*by_weekday), by_offset=F.sum(offset * value)
            )
        )

    def predict(name: str) -> Column:
        level = F.col(name)["by_weekday"][day % DAYS_PER_WEEK] / weekday_count(day)
        return level + offset * F.col(name)["by_offset"] / sum_squared_offsets

    eligible = indexed.filter(history_days >= MIN_HISTORY_DAYS)
    stats = summarize(
        eligible,
        "category_group",
        "first_day",
        history_days,
        won=regression_sums("won"),
        lost=regression_sums("lost"),
    )
    return stats.withColumn(
        "day", F.explode(F.sequence(history_days, history_days + horizon_days - 1))
    ).select(
        "category_group",
        *alias_columns(
            forecast_date=F.col("first_day") + day,
            history_days=history_days,
            forecast_revenue=predict("won"),
            forecast_lost_revenue=predict("lost"),
        ),
    )
