"""Skew-aware running aggregates that avoid sorting a hot key in a single task.

A window partitioned by shopper or cart sends all rows of a shared account or a stuck cart to one
task. To avoid this, rows with hot keys are range-partitioned into slices. The window runs within
each slice, and the result is combined with partial aggregates from the other slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartflow.operators.aggregate import summarize
from cartflow.operators.skew import hot_key_condition, get_shuffle_partitions
from cartflow.session import checkpoint

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding or following rows, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool

    def frame(self, partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        """Build the window spec. Look-ahead aggregates sort descending because Spark rescans shrinking frames."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Define a sum over all preceding rows, which is null if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(a + b, a, b), looks_ahead=False
    )


def max_before(value: Column) -> RunningAggregate:
    """Define a maximum over all preceding rows. Acts as ``lag`` for a struct starting with the sort columns."""
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=False)


def min_after(value: Column) -> RunningAggregate:
    """Define a minimum over all following rows. Acts as ``lead`` for a struct starting with the sort columns."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    key: str | None,
    order_by: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates per ``key``, or over all rows if ``key`` is None.

    ``order_by`` must uniquely identify each row within a key. ``rows`` is read up to three times,
    so checkpoint it first if it is expensive to compute.
    """
    if key is None:
        return with_running_aggregates(
            rows.withColumn("_all", F.lit(0)), "_all", order_by, **aggregates
        ).drop("_all")
    is_hot = hot_key_condition(rows, [key])
    if is_hot is None:
        return _aggregate_within_groups(rows, [key], order_by, aggregates)
    non_skewed = _aggregate_within_groups(
        rows.filter(~is_hot), [key], order_by, aggregates
    )
    return non_skewed.unionByName(
        _aggregate_across_slices(rows.filter(is_hot), key, order_by, aggregates)
    )


def _aggregate_within_groups(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(agg.frame(partition_by, order_by))
            for name, agg in aggregates.items()
        }
    )


def _aggregate_across_slices(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    # Spark resamples the range bounds on each execution; the checkpoint keeps slice assignments stable.
    range_partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows), key, *order_by
    )
    sliced = checkpoint(
        range_partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id())
    )

    partials = summarize(
        sliced,
        key,
        SLICE_COLUMN,
        **{name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
    )
    carryover = partials.select(
        F.struct(key, SLICE_COLUMN).alias("_owner"),
        F.struct(
            *(
                agg.aggregate(name).over(agg.frame([key], [SLICE_COLUMN])).alias(name)
                for name, agg in aggregates.items()
            )
        ).alias("_carried"),
    )
    # Safe to broadcast: slices are contiguous ranges, so `carryover` has fewer rows than slices plus hot keys.
    return (
        _aggregate_within_groups(sliced, [key, SLICE_COLUMN], order_by, aggregates)
        .join(F.broadcast(carryover), F.struct(key, SLICE_COLUMN) == F.col("_owner"))
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col("_carried")[name])
                for name, agg in aggregates.items()
            }
        )
        .drop(SLICE_COLUMN, "_owner", "_carried")
    )
