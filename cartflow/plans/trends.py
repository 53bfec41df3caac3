"""Time-series and cube aggregations for the dashboard.

Each view first aggregates the carts to one row per day, hour or cube cell. Window functions run
over these aggregates, so their input scales with the date range rather than the number of carts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions import times
from cartflow.functions.numbers import percentage, ratio
from cartflow.operators.aggregate import alias_columns, union_by_name, summarize
from cartflow.operators.calendar import pad_calendar, forward_fill_dates
from cartflow.operators.skew import repartition_by_row_limit
from cartflow.plans.cleaning import filter_valid_carts

GAP_WINDOW_DAYS = 7

# A day is a spike if it exceeds its trailing baseline by more than this many standard deviations.
SPIKE_DEVIATIONS = 3
BASELINE_DAYS = 28
MIN_DAY_CARTS = 20
MIN_BASELINE_CARTS = 100
SPIKE_TOLERANCE = 1e-6

CUBE_DIMENSIONS = ("month_start", "device_type", "category_group", "is_registered_user")


def daily_revenue_gap(cleaned_carts: DataFrame) -> DataFrame:
    """Compute realized and lost revenue per calendar day, with a rolling seven-day rate and a running total."""
    daily_totals = summarize(
        filter_valid_carts(cleaned_carts),
        "transaction_date",
        revenue=m.total("revenue"),
        revenue_gap=m.total("potential_revenue"),
    )
    # Metrics stop changing after a week without carts, so the rest of a longer gap can be forward-filled.
    padded_totals = pad_calendar(daily_totals, "transaction_date", GAP_WINDOW_DAYS)
    gap = F.col("revenue_gap")
    possible_revenue = F.col("revenue") + gap
    date_window = Window.orderBy("transaction_date")
    rolling_window = date_window.rowsBetween(1 - GAP_WINDOW_DAYS, 0)
    metrics = padded_totals.withColumns(
        {
            "possible_revenue": possible_revenue,
            "gap_7d": F.sum(gap).over(rolling_window),
            "gap_percentage_7d": 100
            * ratio(
                F.sum(gap).over(rolling_window),
                F.sum(possible_revenue).over(rolling_window),
            ),
            "cumulative_gap": F.sum(gap).over(
                date_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    return forward_fill_dates(metrics, "transaction_date")


def dashboard_cube(cleaned_carts: DataFrame) -> DataFrame:
    """Aggregate dashboard measures for every combination of dimensions; null marks a rolled-up dimension."""
    carts = filter_valid_carts(cleaned_carts).withColumn(
        "month_start", F.trunc("transaction_date", "month")
    )
    additive_measures = {
        "carts": m.rows(),
        "abandoned": m.abandoned_carts(),
        "won": m.won_revenue(),
        "lost": m.lost_revenue(),
    }
    cells = summarize(carts, *CUBE_DIMENSIONS, **additive_measures)
    subtotals = cells.cube(*CUBE_DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in additive_measures)
    )
    return summarize(
        union_by_name([subtotals, _cube_distinct_users(carts)]),
        *CUBE_DIMENSIONS,
        total_carts=F.sum("carts"),
        abandoned_carts=F.sum("abandoned"),
        abandonment_rate=percentage(F.sum("abandoned"), F.sum("carts")),
        total_revenue=m.total("won"),
        lost_revenue=m.total("lost"),
        unique_users=F.zeroifnull(F.sum("users")),
    )


def _cube_distinct_users(carts: DataFrame) -> DataFrame:
    """Compute the exact distinct user count for each cube cell and subtotal.

    A plain cube would shuffle sixteen rows per user and cell. Repartitioning by user first lets the
    grouping sets be expanded and deduplicated within each partition. Partitions are sized for the expanded rows.
    """
    grouping_set_count = 2 ** len(CUBE_DIMENSIONS)
    user_carts = carts.dropna(subset="user_id").select("user_id", *CUBE_DIMENSIONS)
    user_cells = repartition_by_row_limit(
        user_carts.distinct(), "user_id", grouping_set_count * user_carts.count()
    )
    expanded_cells = user_cells.withColumn(
        "subset", F.explode(F.lit(list(range(grouping_set_count))))
    )
    dimensions = (
        F.when(F.getbit("subset", F.lit(bit)) == 1, F.col(name)).alias(name)
        for bit, name in enumerate(CUBE_DIMENSIONS)
    )
    return summarize(
        expanded_cells.select("user_id", *dimensions).distinct(),
        *CUBE_DIMENSIONS,
        users=m.rows(),
    )


def weekday_hour_conversion(cleaned_carts: DataFrame) -> DataFrame:
    """Compute conversion and lost revenue for all 168 hours of the week, including hours with no carts."""
    hour_of_week = (
        F.weekday("transaction_date") * 24 + F.col("transaction_hour")
    ).alias("hour_of_week")
    carts = filter_valid_carts(cleaned_carts).select(
        hour_of_week, "abandoned", "potential_revenue"
    )
    hour_spine = cleaned_carts.sparkSession.range(7 * 24, numPartitions=1).toDF(
        "hour_of_week"
    )
    total = F.count("abandoned")
    completed = F.count_if(~F.col("abandoned"))
    measures = {
        "total_carts": total,
        "completed_carts": completed,
        "conversion_rate": percentage(completed, total),
        "lost_revenue": m.lost_revenue(),
    }
    weekday = F.expr("int(hour_of_week div 24)")
    return summarize(
        union_by_name([carts, hour_spine]), "hour_of_week", **measures
    ).select(
        *alias_columns(
            day_of_week=times.weekday_name(weekday),
            transaction_hour=F.expr("int(hour_of_week % 24)"),
            is_weekend=times.is_weekend(weekday),
        ),
        *measures,
    )


def abandonment_spike_alerts(cleaned_carts: DataFrame) -> DataFrame:
    """Flag days when a device's abandoned cart count exceeds the upper control limit of its trailing baseline."""
    daily_counts = summarize(
        filter_valid_carts(cleaned_carts),
        "transaction_date",
        "device_type",
        total_carts=m.rows(),
        abandoned_carts=m.abandoned_carts(),
    )
    baseline_window = (
        Window.partitionBy("device_type")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    cart_count = F.col("total_carts")
    rate = F.col("baseline_rate")
    is_spike = (
        (cart_count >= MIN_DAY_CARTS)
        & (F.col("baseline_carts") >= MIN_BASELINE_CARTS)
        & (F.col("abandoned_carts") - F.col("upper_limit") > SPIKE_TOLERANCE)
    )
    return (
        daily_counts.withColumn(
            "baseline_carts", F.zeroifnull(F.sum(cart_count).over(baseline_window))
        )
        .withColumn(
            "baseline_rate",
            ratio(
                F.sum("abandoned_carts").over(baseline_window),
                F.sum(cart_count).over(baseline_window),
            ),
        )
        .withColumn(
            "upper_limit",
            cart_count * rate
            + SPIKE_DEVIATIONS * F.sqrt(cart_count * rate * (1 - rate)),
        )
        .withColumn("is_spike", is_spike)
    )
