"""Gap filling for daily time series.

Window functions run only over the dates that have data. The missing dates, which can number in the
millions because of a single outlier date, are generated last and distributed across the cluster.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.operators.aggregate import summarize
from cartflow.operators.skew import get_shuffle_partitions

DAYS_PER_CHUNK = 1024


def pad_calendar(daily: DataFrame, date_col: str, num_days: int) -> DataFrame:
    """Zero-fill gaps for ``num_days`` after each date, up to the latest date. Rows with the same date are summed."""
    last_day = F.max(date_col).over(Window.partitionBy())
    ranges = daily.withColumn("_until", F.least(F.col(date_col) + num_days, last_day))
    exploded = ranges.withColumn("_day", F.explode(F.sequence(date_col, "_until")))
    is_source_date = F.col("_day") == F.col(date_col)
    measures = {
        name: F.zeroifnull(F.sum(F.when(is_source_date, F.col(name))))
        for name in daily.columns
        if name != date_col
    }
    return summarize(exploded, F.col("_day").alias(date_col), **measures)


def forward_fill_dates(daily: DataFrame, date_col: str) -> DataFrame:
    """Fill each date missing from ``daily`` with a copy of the preceding row."""
    end_date = F.coalesce(F.lead(date_col).over(Window.orderBy(date_col)) - 1, date_col)
    chunk_starts = F.sequence(
        date_col, "_until", F.expr(f"INTERVAL {DAYS_PER_CHUNK} DAYS")
    )
    chunks = daily.withColumn("_until", end_date).withColumn(
        date_col, F.explode(chunk_starts)
    )
    dates = F.sequence(
        date_col, F.least("_until", F.col(date_col) + (DAYS_PER_CHUNK - 1))
    )
    return (
        chunks.repartition(get_shuffle_partitions(daily), date_col)
        .withColumn(date_col, F.explode(dates))
        .drop("_until")
    )
