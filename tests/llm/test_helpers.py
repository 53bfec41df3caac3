"""Tests for union-find (checked against brute force), weighted slicing and row numbering."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cartflow.llm.arrays import LocalUnionFind, slice_by_weight
from cartflow.llm.numbering import with_row_numbers
from cartflow.llm.union_find import UnionFind
from tests.llm.corpora import brute_force_components
from tests.support import frame, values

EDGE_COLUMNS = {"a": "bigint", "b": "bigint"}


def compute_expected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    pairs = set(map(frozenset, edges))
    return brute_force_components(
        range(num_nodes), lambda a, b: frozenset((a, b)) in pairs
    )


def test_union_find_merges_chains_stars_and_incremental_edges(spark):
    rng = random.Random(1)
    initial_edges = (
        [(n, n + 1) for n in range(40)]
        + [(99, n) for n in range(50, 99)]
        + [(7, 7), (3, 2)]
    )
    new_edges = [(rng.randrange(90, 200), rng.randrange(90, 200)) for _ in range(60)]
    union_find = UnionFind(frame(spark, EDGE_COLUMNS, initial_edges))
    union_find.unite(frame(spark, EDGE_COLUMNS, new_edges))
    assert values(union_find.find(spark.range(200), "id", "root")) == list(
        enumerate(compute_expected_components(200, initial_edges + new_edges))
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_local_union_find_matches_brute_force(edges):
    union_find = LocalUnionFind(20)
    union_find.link(*np.array(edges).T)
    assert union_find.roots.tolist() == compute_expected_components(20, edges)


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_all_items_with_bounded_weight(weights):
    slices = list(slice_by_weight(np.array(weights, int), 10))
    assert [n for start, end in slices for n in range(start, end)] == list(
        range(len(weights))
    )
    assert all(sum(weights[start : end - 1]) < 10 for start, end in slices)


def test_row_numbers_are_contiguous_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_row_numbers(
        spark.range(1000).selectExpr("id * 7 % 100 AS value"), ["value"], "number"
    )
    assert values(numbered_df, "number", "value") == [(n, n // 10) for n in range(1000)]
