"""Tests for shard assignment, checked against the optimum found by dynamic programming."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartflow.llm import sharding
from cartflow.llm.queries import balanced_shards
from cartflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, sort_rows, random_text
from tests.support import frame, values, write_table

SIZED_ROW_COLUMNS = {"group": "bigint", "size": "bigint", "row": "bigint"}
RNG = random.Random(1)
CASES = {
    "even": ([RNG.randint(50, 150) for _ in range(1500)], 7),
    "heavy tail": ([int(RNG.paretovariate(1.1) * 1000) for _ in range(1500)], 12),
    "one third in one group": ([*[10] * 400, 4000, *[10] * 400], 8),
    "weightless groups": ([0, 0, 5, 0, 5, 5, 0], 3),
    "fewer groups than shards": ([3, 9, 4], 5),
    "one shard": ([3, 9, 4], 1),
}


def compute_optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = best = np.cumsum([0, *sizes])
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best[: n + 1], total - prefix_sums[: n + 1]).min()
            for n, total in enumerate(prefix_sums)
        ]
    return best[-1]


def run_assign_shards(spark, rows: list[tuple], num_shards: int):
    return assign_shards(
        frame(spark, SIZED_ROW_COLUMNS, rows),
        num_shards,
        F.col("size"),
        F.col("group"),
        ["row"],
    )


@pytest.mark.parametrize("sizes, shards", CASES.values(), ids=CASES)
def test_minimizes_max_shard_size(spark, monkeypatch, sizes, shards):
    monkeypatch.setattr(sharding, "CELLS_PER_SHARD", 16)
    monkeypatch.setattr(sharding, "OPENED_PER_SHARD", 2)
    rows = [
        row
        for group, size in enumerate(sizes)
        for row in [(group, size // 2, 0), (group, size - size // 2, 1)]
    ]
    result = values(
        run_assign_shards(spark, rows[::-1], shards),
        "shard",
        "slot",
        "group",
        "size",
        "row",
    )

    assert [row[2:] for row in result] == rows
    assert len({(row[0], row[2]) for row in result}) == len(sizes)
    row_counts = Counter(row[0] for row in result)
    assert sorted(row_counts) == list(range(min(shards, sum(map(bool, sizes)))))
    assert [row[:2] for row in result] == [
        (shard, slot)
        for shard in sorted(row_counts)
        for slot in range(row_counts[shard])
    ]
    max_shard_size = max(
        sum(row[3] for row in result if row[0] == shard) for shard in row_counts
    )
    assert max_shard_size == compute_optimal_max_shard_size(sizes, shards)


def test_assigns_and_writes_rows_with_null_group_or_size(spark, tmp_path):
    result_df = run_assign_shards(
        spark, [(None, 4, 1), (None, 1, 2), (1, None, 3), (1, 5, 4), (2, -9, 5)], 2
    )
    write_shards(result_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "row", "shard", "slot") == [
        (1, 0, 0),
        (2, 0, 1),
        (3, 1, 0),
        (4, 1, 1),
        (5, 1, 2),
    ]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert run_assign_shards(spark, [], 3).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        run_assign_shards(spark, [], 0)


def test_query_assigns_duplicate_texts_to_same_shard(spark, tmp_path):
    rows = (
        [(n, random_text(n % 90, 40)) for n in range(200)]
        + [(200, random_text("long", 50_000))]
        + EDGE_CASE_ROWS
    )
    write_table(spark, tmp_path, "documents", DOCUMENT_SCHEMA, rows)
    result = balanced_shards(spark, str(tmp_path)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(row[:4] for row in result) == sort_rows(
        (n, len(t) + 8, zlib.crc32(t), "bytes") for n, t in encoded
    )
    assert len({(row.text_crc32, row.shard) for row in result}) == len(
        {text for _, text in encoded}
    )
    assert len({(row.shard, row.slot) for row in result}) == len(rows)
    assert {row.shard for row in result} == set(range(24))
