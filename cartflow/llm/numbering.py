"""Global row numbering without a single-partition sort."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.session import checkpoint

# monotonically_increasing_id stores the row index within a partition in this many low bits.
ROW_BITS = 33


def long_array(values: Iterable[int]) -> Column:
    """Return a constant ``array<bigint>`` column."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def block_prefix_sum(df: DataFrame, block: Column, value: Column) -> Column:
    """Sum ``value`` over all preceding blocks. Expects zero-based block ids and about as many blocks as tasks."""
    totals = dict(df.groupBy(block).agg(F.sum(value)).collect())
    ordered_totals = (
        totals.get(block_id, 0) for block_id in range(max(totals, default=0))
    )
    return F.get(long_array(accumulate(ordered_totals, initial=0)), block.cast("int"))


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add contiguous, zero-based row numbers ordered by ``order_by``. Tied rows get consecutive numbers.

    The checkpoint fixes the sampled range boundaries and the order of ties, so a retried task sees the same numbers.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_offset = block_prefix_sum(
        indexed_df, F.shiftright(output_col, ROW_BITS), F.lit(1)
    )
    return indexed_df.withColumn(
        output_col, partition_offset + F.col(output_col) % (1 << ROW_BITS)
    )
