"""Approximate aggregations using mergeable sketches, each in one pass with a fixed-size shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.operators.aggregate import summarize
from cartflow.plans.cleaning import filter_valid_carts

# 2^14 registers take 16 kB at most and have a standard error of 0.8%.
USER_SKETCH_BITS = 14

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of an estimated percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Halfway between the share that must be reported, 0.5%, and the share that must not, 0.4%.
HEAVY_USER_SHARE = 0.0045
# A frequent-items sketch that tracks this many users has a count error below 0.025% of all rows.
TRACKED_USERS = 10_000
# Per-partition sketches are first merged into this many groups, so no single task has to merge them all.
SKETCH_MERGE_GROUPS = 512


def daily_user_sketches(cleaned: DataFrame) -> DataFrame:
    """Return the valid cart count and a HyperLogLog sketch of those carts' user ids for each day."""
    user_sketch = F.hll_sketch_agg("user_id", USER_SKETCH_BITS)
    return summarize(
        filter_valid_carts(cleaned),
        "transaction_date",
        carts=m.rows(),
        users=user_sketch,
    )


def unique_users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into cart counts and estimated distinct users per day, week, month and overall."""
    day = F.col("transaction_date")
    starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = sketches.withColumns(starts).unpivot(
        sketches.columns, list(starts), "grain", "start"
    )
    return summarize(
        periods,
        "grain",
        "start",
        period_start=F.coalesce("start", F.min(day)),
        total_carts=F.sum("carts"),
        approx_users=F.hll_sketch_estimate(F.hll_union_agg("users")),
    ).drop("start")


def cart_value_quantiles(cleaned: DataFrame) -> DataFrame:
    """Estimate cart value percentiles by category group and abandonment status."""
    estimates = F.percentile_approx(
        "cart_value", [p / 100 for p in PERCENTILES], PERCENTILE_ACCURACY
    )
    return summarize(
        filter_valid_carts(cleaned),
        "category_group",
        "abandoned",
        total_carts=m.rows(),
        **{f"p{p}": estimates[index] for index, p in enumerate(PERCENTILES)},
    )


def find_heavy_users(staged: DataFrame) -> DataFrame:
    """Return users with a large share of staged records (heavy hitters), with estimated row counts."""
    sketches = summarize(
        staged.filter(F.col("user_id").isNotNull()).withColumn(
            "group", F.spark_partition_id() % SKETCH_MERGE_GROUPS
        ),
        "group",
        sketch=F.expr(f"approx_top_k_accumulate(user_id, {TRACKED_USERS})"),
        records=m.rows(),
    )
    # Spark fails when combining zero sketches. Group by a constant so empty partitions have no group to combine.
    merged = summarize(
        sketches,
        F.lit("all"),
        sketch=F.expr(f"approx_top_k_combine(sketch, {TRACKED_USERS})"),
        total_rows=F.sum("records"),
    )
    top_users = F.expr(
        f"approx_top_k_estimate(sketch, {math.ceil(1 / HEAVY_USER_SHARE)})"
    )
    estimates = merged.select(
        F.inline(top_users).alias("user_id", "approx_rows"), "total_rows"
    )
    return estimates.filter(
        F.col("approx_rows") >= F.col("total_rows") * HEAVY_USER_SHARE
    )
