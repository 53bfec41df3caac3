"""Partition ordered groups of rows into shards, minimizing the largest shard, using only DataFrame operations.

A capacity is feasible if greedy packing fits all groups into the available shards, and a binary
search finds the smallest feasible capacity. There are too many groups to collect, so the search
runs on a sparse index of their cumulative sizes, with a fixed number of entries per shard. It first
solves a relaxation that allows a cut anywhere between two entries with unindexed groups between them,
which gives a lower bound. If the indexed boundaries achieve that bound, it is optimal. Otherwise
another aggregation refines the index around the cut points.
"""

import heapq
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.corpus import releasing_shuffles, with_row_fields
from cartflow.llm.numbering import long_array, block_prefix_sum, with_row_numbers
from cartflow.operators.aggregate import summarize
from cartflow.operators.skew import get_shuffle_partitions
from cartflow.session import checkpoint

# Per shard, each pass collects at most CELLS_PER_SHARD buckets by splitting up to OPENED_PER_SHARD coarser ones.
CELLS_PER_SHARD = 256
OPENED_PER_SHARD = 8


@releasing_shuffles
def assign_shards(
    rows: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    order_within: Sequence[Column | str] = (),
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and ordered by ``group``.

    Rows with the same ``group`` share a shard and are sorted by ``order_within``. Null is its own group,
    and duplicate rows get consecutive slots. A null or negative ``size`` counts as 0. Among the splits
    with minimum capacity, the most balanced is chosen, so trailing shards are empty only if there are
    too few groups. Other columns pass through; an existing ``shard`` or ``slot`` is overwritten.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    sized = rows.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        group.alias("group"),
        F.struct(F.lit(0), *order_within).alias("within"),
    )
    numbered = with_row_numbers(sized, ["group", "within"], "number")
    boundary_index = _BoundaryIndex(_cumulative_sizes(numbered), shards)
    shard_offsets = long_array(
        boundary_index.first_rows(boundary_index.smallest_capacity())
    )
    sharded = numbered.withColumn(
        "shard", _binary_search_floor(shard_offsets, shards, F.col("number"))
    )
    slot = F.col("number") - F.get(shard_offsets, F.col("shard"))
    return sharded.select(with_row_fields(shard=F.col("shard"), slot=slot)).select(
        "row.*"
    )


def write_shards(sharded: DataFrame, output_path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def _binary_search_floor(ascending: Column, length: int, value: Column) -> Column:
    """Binary search for the last index whose element is at most ``value``."""
    steps = F.lit([1 << bit for bit in reversed(range(length.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: F.when(
            F.get(ascending, idx + step) <= value, idx + step
        ).otherwise(idx),
    )


def _cumulative_sizes(numbered: DataFrame) -> DataFrame:
    """Return the cumulative size and row count at the end of each group."""
    groups = summarize(numbered, "group", size=F.sum("size"), rows=F.max("number") + 1)
    rows_per_block = numbered.count() // get_shuffle_partitions(numbered) + 1
    groups = checkpoint(
        groups.selectExpr("size", "rows", f"rows DIV {rows_per_block} AS block")
    )
    block_running_sum = F.sum("size").over(Window.partitionBy("block").orderBy("rows"))
    cumulative_size = (
        block_prefix_sum(groups, F.col("block"), F.col("size")) + block_running_sum
    )
    return checkpoint(groups.select(cumulative_size.alias("end"), "rows"))


class _BoundaryBucket(NamedTuple):
    """The group boundaries whose cumulative size, shifted right by ``bits``, equals ``number``."""

    bits: int
    number: int


class _BoundaryIndex:
    """A sparse index of group boundaries by cumulative size, with buckets covering the unindexed boundaries."""

    def __init__(self, groups: DataFrame, shards: int):
        self.groups, self.shards = groups, shards
        self.total, total_rows = (
            value or 0 for value in groups.agg(F.max("end"), F.max("rows")).first()
        )
        self.rows_at = {0: 0, self.total: total_rows}
        self.ends = sorted(self.rows_at)
        # Buckets that contain unindexed boundaries, keyed by the preceding indexed boundary.
        self.unseen = (
            {0: _BoundaryBucket(self.total.bit_length(), 0)} if self.total else {}
        )

    def smallest_capacity(self) -> int:
        """Return the minimum possible size of the largest shard."""
        while True:
            lower_bound = bisect_left(
                range(self.total),
                True,
                key=lambda candidate: self._fill(candidate, True)[-1] == self.total,
            )
            if self._fill(lower_bound, hopeful=False)[-1] == self.total:
                return lower_bound
            self._sharpen(around=self._fill(lower_bound, hopeful=True))

    def first_rows(self, capacity: int) -> list[int]:
        """Return each shard's first row number, splitting the remaining size as evenly as the capacity allows."""
        earliest_cuts = [self.total]
        for _ in range(self.shards - 1):
            earliest_cuts.append(
                self.ends[bisect_left(self.ends, earliest_cuts[-1] - capacity)]
            )
        idx = 0
        last_idx = len(self.ends) - 1
        shard_offsets = [0]
        for remaining_shards in reversed(range(1, self.shards)):
            start = self.ends[idx]
            target_cut = start + (self.total - start) / (remaining_shards + 1)
            min_idx = min(
                max(bisect_left(self.ends, earliest_cuts[remaining_shards]), idx + 1),
                last_idx,
            )
            max_idx = min(
                bisect_right(self.ends, start + capacity) - 1,
                last_idx - remaining_shards,
            )
            idx = max(min_idx, min(max_idx, _nearest_index(self.ends, target_cut)))
            shard_offsets.append(self.rows_at[self.ends[idx]])
        return shard_offsets

    def _fill(self, capacity: int, hopeful: bool) -> list[int]:
        """Pack shards greedily and return their cut points. ``hopeful`` allows cuts anywhere in unindexed ranges."""
        cuts = [0]
        for _ in range(self.shards):
            limit = cuts[-1] + capacity
            boundary = self.ends[bisect_right(self.ends, limit) - 1]
            cuts.append(limit if hopeful and boundary in self.unseen else boundary)
        return cuts[1:]

    def _sharpen(self, around: list[int]) -> None:
        """Split the buckets closest to the cut points, and index the first and last boundary of each sub-bucket."""

        def distance_to_nearest_cut(start: int) -> int:
            stop = self.ends[bisect_right(self.ends, start)]
            cut = around[_nearest_index(around, (start + stop) / 2)]
            return max(start - cut, cut - stop)

        bucket_starts = heapq.nsmallest(
            OPENED_PER_SHARD * self.shards, self.unseen, key=distance_to_nearest_cut
        )
        split_bits = (
            CELLS_PER_SHARD * self.shards // len(bucket_starts)
        ).bit_length() - 1
        bucket_ids_by_bits = defaultdict(list)
        for bucket in map(self.unseen.pop, bucket_starts):
            bucket_ids_by_bits[bucket.bits].append(str(bucket.number))
        when_clauses = " ".join(
            f"WHEN shiftright(end, {bits}) IN ({', '.join(bucket_ids)}) THEN {max(bits - split_bits, 0)}"
            for bits, bucket_ids in bucket_ids_by_bits.items()
        )
        selected_groups = self.groups.withColumn(
            "bits", F.expr(f"CASE {when_clauses} END")
        ).filter("bits IS NOT NULL")
        sub_buckets = selected_groups.groupBy(
            "bits", F.expr("shiftright(end, bits)")
        ).agg(F.min("end"), F.min("rows"), F.max("end"), F.max("rows"), F.count("*"))
        for (
            bits,
            bucket_id,
            min_end,
            min_rows,
            max_end,
            max_rows,
            count,
        ) in sub_buckets.collect():
            self.rows_at |= {min_end: min_rows, max_end: max_rows}
            if count > 2 and max_end - min_end > 1:
                self.unseen[min_end] = _BoundaryBucket(bits, bucket_id)
        self.ends = sorted(self.rows_at)


def _nearest_index(ascending: Sequence[int], value: float) -> int:
    """Return the index of the element closest to ``value``."""
    upper_idx = min(bisect_left(ascending, value), len(ascending) - 1)
    return min(
        max(upper_idx - 1, 0), upper_idx, key=lambda idx: abs(ascending[idx] - value)
    )
