"""Grouped aggregation with named measures, and selection of one row per key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def summarize(rows: DataFrame, /, *keys: Column | str, **measures: Column) -> DataFrame:
    """Group by ``keys`` and aggregate, returning the key columns followed by the measures."""
    return rows.groupBy(*keys).agg(*alias_columns(**measures))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the ``order_by`` columns of the row that sorts highest for each key. Nulls sort lowest.

    This uses an aggregate rather than a ranking window: every task shuffles one row per key
    however hot the key is, and additional ``measures`` are computed in the same pass.
    """
    max_row = F.max(F.struct(*(name for name in order_by if name not in keys)))
    return summarize(rows, *keys, winner=max_row, **measures).select(
        *keys, "winner.*", *measures
    )


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``order_by`` columns of the row that sorts lowest for each key."""
    return summarize(rows, *keys, winner=F.min(F.struct(*order_by))).select(
        *keys, "winner.*"
    )
