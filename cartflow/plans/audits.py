"""Input and load audits: rule violations, unmatched ids, missing rows and incomplete runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions import rules
from cartflow.functions.times import whole_minutes
from cartflow.operators.aggregate import alias_columns, union_by_name, summarize
from cartflow.operators.lookup import Lookup
from cartflow.operators.running import max_before, min_after, with_running_aggregates
from cartflow.schemas import STATUS_MERGED, STATUS_REFRESHED


def count_layer_rows(**layers: DataFrame) -> DataFrame:
    """Return a single row with each layer's row count, in a column named after its keyword argument."""
    counts = union_by_name(
        summarize(rows, **{name: m.rows()}) for name, rows in layers.items()
    )
    return summarize(counts, **{name: F.max(name) for name in layers})


def staging_rule_violations(staged: DataFrame) -> DataFrame:
    """Count the staged rows that violate each validation rule. A row can violate several rules."""
    abandoned = F.col("abandoned")
    value = F.col("cart_value")
    revenue = F.col("revenue")
    potential = F.col("potential_revenue")
    is_complete = (
        abandoned.isNotNull()
        & value.isNotNull()
        & revenue.isNotNull()
        & potential.isNotNull()
    )
    is_valid_split = F.when(abandoned, (revenue == 0) & (potential == value)).otherwise(
        (revenue == value) & (potential == 0)
    )
    row_rules = {
        "null_key": F.col("cart_id").isNull(),
        "no_event_time": F.col("event_timestamp").isNull(),
        "not_valid": ~rules.is_valid_cart(),
        "reason_on_completed": ~abandoned & F.col("abandonment_reason").isNotNull(),
        "count_above_quantity": F.col("product_count") > F.col("total_quantity"),
        "revenue_split": is_complete & ~is_valid_split,
    }
    per_cart = summarize(
        staged,
        "cart_id",
        copies=m.rows(),
        repeated_key=F.when(F.count("cart_id") > 1, m.rows()),
        **{name: F.count_if(is_violated) for name, is_violated in row_rules.items()},
    )
    rule_names = [*row_rules, "repeated_key"]
    totals = summarize(
        per_cart,
        checked_rows=F.zeroifnull(F.sum("copies")),
        **{name: F.zeroifnull(F.sum(name)) for name in rule_names},
    )
    by_rule = totals.unpivot("checked_rows", rule_names, "rule_name", "violating_rows")
    return by_rule.select("rule_name", "violating_rows", "checked_rows")


def cart_totals_check(raw_carts: DataFrame) -> DataFrame:
    """Return raw carts whose declared line count or total quantity does not match their line items."""
    quantity_sum = F.aggregate(
        "products.quantity",
        F.lit(0).cast("bigint"),
        lambda acc, q: acc + F.coalesce(q, F.lit(0)),
    )
    cart_totals = raw_carts.select(
        "cart_id",
        "batch_time",
        "total_products",
        F.zeroifnull(F.array_size("products.quantity")).alias("line_count"),
        "total_quantity",
        F.zeroifnull(quantity_sum).alias("line_quantity"),
    )
    count_matches = F.col("total_products").eqNullSafe(F.col("line_count"))
    quantity_matches = F.col("total_quantity").eqNullSafe(F.col("line_quantity"))
    mismatch = rules.first_match(
        [(count_matches, "quantity"), (quantity_matches, "products")], "both"
    )
    return cart_totals.filter(~(count_matches & quantity_matches)).withColumn(
        "mismatch", mismatch
    )


def unmatched_references(
    raw_carts: DataFrame, product_feed: DataFrame, user_feed: DataFrame
) -> DataFrame:
    """Find product and user ids referenced by carts but missing from the feeds. Enrichment skips these ids."""
    reference_types = {
        "product": (F.explode("products.id"), product_feed.select("product_id")),
        "user": (F.col("user_id"), user_feed.select("user_id")),
    }
    unmatched = []
    for kind, (foreign_key, feed) in reference_types.items():
        feed_ids = Lookup(feed.toDF("missing_id").distinct(), ["missing_id"])
        references = raw_carts.select(
            "cart_id",
            "batch_time",
            *alias_columns(kind=F.lit(kind), missing_id=foreign_key),
        )
        unmatched.append(
            feed_ids.join(
                references.filter(F.col("missing_id").isNotNull()), "left_anti"
            )
        )
    return summarize(
        union_by_name(unmatched),
        "kind",
        "missing_id",
        mentions=m.rows(),
        carts=F.count_distinct("cart_id"),
        first_batch=F.min("batch_time"),
        last_batch=F.max("batch_time"),
    )


def recent_runs(run_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest run log entries, newest first."""
    return run_log.orderBy(F.desc("run_id")).limit(limit)


def run_log_audit(run_log: DataFrame) -> DataFrame:
    """Reconcile each logged merge with its refresh, reporting row count changes and time since the previous merge."""
    is_merge = F.col("status") == STATUS_MERGED
    steps = with_running_aggregates(
        run_log.filter(F.col("status").isin(STATUS_MERGED, STATUS_REFRESHED)).drop(
            "message"
        ),
        None,
        ["run_id"],
        previous=max_before(
            F.when(is_merge, F.struct("run_id", "run_time", "main_rows_after"))
        ),
        next=min_after(F.struct("run_id", "status", "cleaned_rows")),
    )
    is_refreshed = F.col("next.status").eqNullSafe(STATUS_REFRESHED)
    before = F.col("main_rows_before")
    after = F.col("main_rows_after")
    affected = F.col("inserted_or_updated_rows")
    return steps.filter(is_merge).select(
        "run_id",
        *alias_columns(
            refresh_run_id=F.when(is_refreshed, F.col("next.run_id")),
            inserted_rows=after - before,
            updated_rows=affected - (after - before),
            dropped_rows=F.col("staging_rows") - affected,
            vanished_rows=F.col("previous.main_rows_after") - before,
            minutes_since_previous=whole_minutes(
                F.col("run_time") - F.col("previous.run_time")
            ),
            finding=rules.first_match(
                [
                    (~is_refreshed, "no_refresh"),
                    (F.col("next.cleaned_rows") == after, "ok"),
                ],
                "count_mismatch",
            ),
        ),
    )


def compare_daily_summaries(past: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two daily summary snapshots, labeling each day 'added', 'removed', 'restated' or 'same'."""
    metrics = {
        "carts": F.col("total_carts"),
        "revenue": F.col("total_revenue"),
        "lost_revenue": F.col("lost_revenue"),
    }
    metrics_struct = F.struct(*alias_columns(**metrics))
    snapshots = {"past": past, "current": current}
    earlier, later = (
        summary.select("summary_date", metrics_struct.alias(name))
        for name, summary in snapshots.items()
    )
    change_rules = [
        (F.isnull("past"), "added"),
        (F.isnull("current"), "removed"),
        (F.expr("past = current"), "same"),
    ]
    return earlier.join(later, "summary_date", "full").select(
        "summary_date",
        *(
            F.col(snapshot)[name].alias(f"{snapshot}_{name}")
            for snapshot in snapshots
            for name in metrics
        ),
        rules.first_match(change_rules, "restated").alias("change"),
    )
