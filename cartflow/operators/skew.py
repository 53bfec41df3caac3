"""Partition sizing and hot key detection to limit the number of rows per task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_SETTING = "spark.cartflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

TASK_ROWS_SETTING = "spark.cartflow.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# A hot key has at least as many rows as an average shuffle partition divided by this value.
HOT_KEY_PARTITION_DIVISOR = 4
# Expected number of sampled rows for a key at the hot key threshold.
MIN_SAMPLE_ROWS = 100


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_row_limit(
    rows: DataFrame, key: str, in_memory_rows: int
) -> DataFrame:
    """Repartition ``rows`` by ``key`` for a step that buffers up to ``in_memory_rows`` rows across all tasks.

    Uses one partition per ``spark.cartflow.taskRows`` buffered rows, and at least one per core. Adaptive query
    execution uses compressed bytes instead, a poor memory estimate for narrow rows or rows yet to be expanded.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(
        in_memory_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), key
    )


def hot_key_condition(rows: DataFrame, keys: Sequence[Column | str]) -> Column | None:
    """Return a non-nullable predicate matching rows with hot keys, or None if no key is hot.

    A key is hot if it fills at least a quarter of an average shuffle partition and has at least
    ``spark.cartflow.hotKeyRows`` rows, so there are at most four per partition. Row counts are
    estimated from a sample. Callers only use the result to choose between two exact strategies,
    so a wrong estimate affects performance but not correctness.
    """
    min_rows = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    max_hot_keys = HOT_KEY_PARTITION_DIVISOR * get_shuffle_partitions(rows)
    fraction = MIN_SAMPLE_ROWS / max(min_rows, MIN_SAMPLE_ROWS)
    key_hash = F.xxhash64(*keys)
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
    )
    # The largest count is the rollup's grand total, which has a null key.
    top_counts = dict(
        counts.filter(F.col("count") >= min_rows * fraction)
        .orderBy(F.desc("count"))
        .take(max_hot_keys + 1)
    )
    total = top_counts.pop(None, 0)
    hot_keys = [
        key for key, count in top_counts.items() if count * max_hot_keys >= total
    ]
    return key_hash.isin(hot_keys) if hot_keys else None
