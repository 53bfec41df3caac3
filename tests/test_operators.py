"""Tests for the generic operators, comparing each execution path against brute force."""

import random
from collections import Counter
from datetime import date
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from cartflow.operators import itemsets
from cartflow.operators.assertions import DataError, require_key, require_same_rows
from cartflow.operators.calendar import pad_calendar, forward_fill_dates
from cartflow.operators.components import connected_components
from cartflow.operators.lookup import BROADCAST_SETTING, Lookup
from cartflow.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from cartflow.operators.skew import HOT_KEY_SETTING, hot_key_condition
from cartflow.session import checkpoint
from tests.support import frame, get_physical_plan, values

BASKET_COLUMNS = {"basket_id": "bigint", "items": "array<bigint>", "flagged": "boolean"}


def test_hot_key_detection_respects_row_threshold(spark, configure):
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -7 WHEN 1 THEN id END AS key"
    )
    assert hot_key_condition(df, ["key"]) is None
    configure(HOT_KEY_SETTING, 1000)
    assert values(df.filter(hot_key_condition(df, ["key"])).distinct(), "key") == [
        None,
        -7,
    ]


@pytest.mark.parametrize("key", ["key", None])
@pytest.mark.parametrize("hot_from", [50, 50_000])
def test_running_aggregates_match_brute_force(spark, configure, key, hot_from):
    configure(HOT_KEY_SETTING, hot_from)
    rng = random.Random(2)
    # Keys and times are skewed and most values are null, so some slices have no partial aggregate to carry over.
    rows = [
        (
            rng.choice([7, 7, None, rng.randrange(40)]),
            rng.choice([0, 0, 0, 1]),
            row_id,
            rng.randrange(-9, 99),
        )
        for row_id in range(400)
    ]
    rows = [(*row[:3], row[3] if rng.random() < 0.05 else None) for row in rows]
    value_col = F.col("value")
    result_df = with_running_aggregates(
        frame(spark, dict.fromkeys(["key", "time", "row", "value"], "bigint"), rows),
        key,
        ["time", "row"],
        total=sum_before(value_col),
        high=max_before(value_col),
        low=min_after(value_col),
    )

    def brute_force_aggregates(row):
        partition_rows = [
            other
            for other in rows
            if other[3] is not None and (key is None or other[0] == row[0])
        ]
        preceding = [other[3] for other in partition_rows if other[1:3] < row[1:3]]
        following = [other[3] for other in partition_rows if other[1:3] > row[1:3]]
        return (
            row[2],
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            min(following, default=None),
        )

    assert result_df.columns == ["key", "time", "row", "value", "total", "high", "low"]
    assert values(result_df, "row", "total", "high", "low") == list(
        map(brute_force_aggregates, rows)
    )


def test_running_aggregates_split_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(120_000).selectExpr("7 AS key", "id")
    numbered_df = with_running_aggregates(
        df, "key", ["id"], earlier=sum_before(F.lit(1))
    )
    assert numbered_df.filter("coalesce(earlier, 0) <> id").isEmpty()
    partition_sizes_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("earlier").alias("rows")
    )
    assert max(values(partition_sizes_df, "rows")) < 120_000 / 3


@pytest.fixture(params=["broadcast", "shuffle", "shuffle with hot keys"])
def colors(spark, configure, request) -> Lookup:
    if request.param != "broadcast":
        configure(BROADCAST_SETTING, 10)
    if request.param == "shuffle with hot keys":
        configure(HOT_KEY_SETTING, 3)
    lookup = Lookup(
        frame(
            spark,
            {"id": "bigint", "color": "string"},
            [(1, "red"), (-2, None), (2**40, "tan")],
        ),
        ["id"],
    )
    assert lookup.is_small == (request.param == "broadcast")
    return lookup


def test_lookup_join_preserves_all_rows(spark, colors):
    df = frame(spark, {"id": "bigint"}, [(1,)] * 4 + [(None,)] * 3 + [(2**40,), (9,)])
    assert values(colors.join(df)) == [(None, None)] * 3 + [(1, "red")] * 4 + [
        (9, None),
        (2**40, "tan"),
    ]
    assert values(colors.join(df, "left_anti"), "id") == [None] * 3 + [9]


def test_lookup_matches_array_elements(spark, colors):
    rows = [
        (1, [1, 9, 1, None, -2]),
        (1, [1, 9, 1, None, -2]),
        (2, []),
        (3, None),
        (4, [9]),
    ]
    matched_df = colors.match_elements(
        frame(spark, {"n": "int", "ids": "array<int>"}, rows),
        "ids",
        lambda i: [i],
        "out",
    )
    actual = sorted(
        (row.n, sorted((pair.element, pair.match.color) for pair in row.out))
        for row in matched_df.collect()
    )
    assert actual == [(1, [(-2, None), (1, "red"), (1, "red")])] * 2 + [
        (2, []),
        (3, []),
        (4, []),
    ]


def test_lookup_above_size_threshold_is_not_broadcast(spark, configure):
    configure(BROADCAST_SETTING, 10)
    assert "Broadcast" not in get_physical_plan(
        Lookup(spark.range(100), ["id"]).join(spark.range(1000), "inner")
    )


@pytest.mark.parametrize(("partitions", "hot"), [(2, [-1]), (200, [-2, -1])])
def test_hot_key_threshold_decreases_with_more_partitions(
    spark, configure, partitions, hot
):
    configure(HOT_KEY_SETTING, 5_000)
    configure("spark.sql.shuffle.partitions", partitions)
    df = spark.range(600_000).selectExpr(
        "CASE WHEN id < 200000 THEN -1 WHEN id < 212000 THEN -2 ELSE id END AS key"
    )
    assert values(df.filter(hot_key_condition(df, ["key"])).distinct(), "key") == hot


@pytest.mark.parametrize(
    ("broadcast_bytes", "narrowed"), [(0, list(range(10))), (1000, [2, 5])]
)
def test_lookup_prefilter_preserves_all_matches(
    spark, configure, broadcast_bytes, narrowed
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    lookup = Lookup.of_keys(frame(spark, {"id": "int"}, zip([2, 5, 5, None, 99])), "id")
    assert values(lookup.narrow(spark.range(10)), "id") == narrowed


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(3).sample(range(-500, 500), 300)
    chain = nodes[:250]
    star = nodes[250:290]
    ring = nodes[290:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *pairwise(ring * 2),
    ]
    components_df = connected_components(
        frame(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    assert values(components_df) == sorted(
        (node, min(group)) for group in (chain, star, ring) for node in group
    )


@pytest.fixture
def baskets(monkeypatch) -> list[tuple]:
    """Return small baskets and several above the tile size, including one with hundreds of infrequent items."""
    monkeypatch.setattr(itemsets, "TILE_ITEMS", 5)
    rng = random.Random(4)
    item_lists = [
        rng.sample(range(16), size)
        for size in [1, 2, 3, 4, 5] * 8 + [9, 10, 11, 12, 13]
    ]
    item_lists.append([*range(12), *range(100, 400)])
    return [
        (basket_id, sorted(items), rng.random() < 0.5)
        for basket_id, items in enumerate(item_lists)
    ]


def count_itemsets(baskets: list[tuple], size: int) -> Counter:
    return Counter(
        subset
        for _, items, _ in baskets
        for subset in combinations([i for i in items if i < 100], size)
    )


@pytest.mark.parametrize("min_baskets", [2, 3, 5, 8])
def test_frequent_pairs_match_brute_force(spark, baskets, min_baskets):
    item_counts = count_itemsets(baskets, 1)
    flagged_counts = count_itemsets([basket for basket in baskets if basket[2]], 2)
    expected = [
        (a, b, count, flagged_counts[a, b], item_counts[a,], item_counts[b,])
        for (a, b), count in sorted(count_itemsets(baskets, 2).items())
        if count >= min_baskets
    ]
    assert expected
    assert (
        values(
            itemsets.find_frequent_pairs(
                frame(spark, BASKET_COLUMNS, baskets), min_baskets
            )
        )
        == expected
    )


def test_frequent_itemsets_match_brute_force(spark, baskets):
    counts = (
        count_itemsets(baskets, 2)
        + count_itemsets(baskets, 3)
        + count_itemsets(baskets, 4)
    )
    expected = sorted(
        (list(subset), count) for subset, count in counts.items() if count >= 3
    )
    assert (
        values(
            itemsets.find_frequent_itemsets(frame(spark, BASKET_COLUMNS, baskets), 3, 4)
        )
        == expected
    )


def test_large_baskets_are_not_exploded_into_pairs(spark):
    # Every item is frequent, and exploding the two large baskets would produce ten billion pairs.
    large_df = spark.range(2).selectExpr(
        "-1 - id AS basket_id", "sequence(0L, 99999L) AS items", "true AS flagged"
    )
    small_df = spark.range(50_000).selectExpr(
        "id AS basket_id", "array(2 * id, 2 * id + 1) AS items", "false AS flagged"
    )
    pairs_df = itemsets.find_frequent_pairs(checkpoint(large_df.union(small_df)), 3)
    assert values(pairs_df.groupBy("baskets", "flagged_baskets").count()) == [
        (3, 2, 50_000)
    ]


def test_disjoint_large_baskets_are_only_probed_for_candidate_pairs(spark):
    # Every item is frequent, and exploding the five large baskets would produce a billion pairs.
    large_df = spark.range(5).selectExpr(
        "-1 - id AS basket_id", "sequence(id, 99999L, 5) AS items", "true AS flagged"
    )
    first_item_expr = "id DIV 10 * 10 + id % 5"
    small_df = spark.range(100_000).selectExpr(
        "id", f"array({first_item_expr}, {first_item_expr} + 5)", "false"
    )
    baskets_df = checkpoint(large_df.union(small_df))
    assert values(
        itemsets.find_frequent_pairs(baskets_df, 3)
        .groupBy("baskets", "flagged_baskets")
        .count()
    ) == [(3, 1, 50_000)]
    assert itemsets.find_frequent_itemsets(baskets_df, 3, 4).count() == 50_000


def test_calendar_fills_gaps_between_first_and_last_date(spark):
    sparse_df = frame(
        spark,
        {"day": "date", "n": "int"},
        [(date(2025, 2, 26), 5), (date(2025, 3, 2), 6)],
    )
    assert [
        n
        for _, n in values(forward_fill_dates(pad_calendar(sparse_df, "day", 1), "day"))
    ] == [5, 0, 0, 0, 6]


@pytest.mark.parametrize("ids", [[1, 2, 1], [1, None]])
def test_require_key_rejects_duplicate_or_null_keys(spark, ids):
    with pytest.raises(DataError, match="unique and never null"):
        require_key(frame(spark, {"id": "int"}, zip(ids)), "id")


def test_require_same_rows_checks_duplicate_counts_and_schema(spark):
    df = frame(spark, {"id": "int"}, zip([1, 1, None]))
    require_same_rows(df, frame(spark, {"id": "int"}, zip([None, 1, 1])))
    with pytest.raises(DataError, match="1 rows are missing and 1 are unexpected"):
        require_same_rows(df, frame(spark, {"id": "int"}, zip([1, None, None])))
    with pytest.raises(DataError, match="Expected the columns"):
        require_same_rows(df, frame(spark, {"id": "bigint"}, zip([1, 1, None])))


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_passing"), [(16, 20_001), (8_000, 1_400)]
)
def test_lookup_too_large_to_broadcast_still_prefilters_rows(
    spark, configure, broadcast_bytes, most_passing
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    lookup = Lookup(
        spark.range(-10_000, 10_000, 20).selectExpr("int(id) AS id"), ["id"]
    )
    df = spark.range(-10_000, 10_001).selectExpr("nullif(id, 10000) AS id")
    candidate_ids = values(lookup.narrow(df), "id")
    excluded_ids = values(lookup.ruled_out(df), "id")
    assert not lookup.is_small and len(candidate_ids) <= most_passing
    assert Counter(candidate_ids + excluded_ids) == Counter(values(df, "id"))
    assert values(lookup.matching(df), "id") == list(range(-10_000, 10_000, 20))
    assert "hashpartitioning" not in get_physical_plan(
        lookup.narrow(df)
    ) + get_physical_plan(lookup.ruled_out(df))
