"""Exact frequent itemset mining for baskets of any size.

A basket is a row with ``basket_id``, ``items`` (ascending and distinct) and a boolean ``flagged``.
MLlib's FP-growth is unsuitable: it cannot limit the itemset size, and three baskets that share a
hundred items already contain 2^100 frequent itemsets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.operators.aggregate import alias_columns, union_by_name, summarize
from cartflow.operators.lookup import Lookup
from cartflow.session import checkpoint

# A basket with more items than this is large: its pair matrix is split into tiles of this side length.
TILE_ITEMS = 64
MAX_PROBED_BASKETS = 100


def find_frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that occur in at least ``min_baskets`` baskets.

    Each pair has the support counts ``baskets`` and ``flagged_baskets``, plus ``baskets_a`` and
    ``baskets_b`` for its individual items. The input is read several times; checkpoint it first.

    Pairs are counted inside the task that holds the basket, so only counts are shuffled. A pair can
    be frequent through large baskets alone only if both its items are in ``min_baskets`` of them.
    So only those items are expanded into pairs, in tiles; for the rest, large baskets are only checked
    for the candidate pairs found in small ones. The largest baskets, fewer than ``min_baskets`` of them,
    are never expanded, since a frequent pair must also occur in some other basket.
    """
    is_large = F.size("items") > TILE_ITEMS
    ids_by_size = (
        baskets.filter(is_large)
        .orderBy(F.size("items").desc(), "basket_id")
        .select("basket_id")
    )
    max_probed = min(min_baskets - 1, MAX_PROBED_BASKETS)
    largest_ids = [row[0] for row in ids_by_size.take(max_probed + 1)]
    is_probed = F.col("basket_id").isin(largest_ids[:max_probed])

    occurrences = baskets.select(
        "basket_id",
        "flagged",
        is_large.alias("is_large"),
        F.explode("items").alias("item"),
    )
    item_counts = summarize(
        occurrences,
        "item",
        item_baskets=m.rows(),
        is_expanded=F.count_if("is_large") >= min_baskets,
        probed=F.collect_list(F.when(is_probed, F.struct("basket_id", "flagged"))),
    )
    frequent_items = Lookup(
        item_counts.filter(F.col("item_baskets") >= min_baskets), ["item"]
    )

    pairs = _count_pairs(
        baskets.filter(~is_large).selectExpr(
            "flagged", "items AS left", "items AS right"
        )
    )
    if len(largest_ids) > max_probed:
        small_pairs = checkpoint(pairs)
        unprobed = occurrences.filter(F.col("is_large") & ~is_probed)
        large_occurrences = checkpoint(
            frequent_items.join(unprobed, "inner").drop("probed")
        )
        counts = [
            small_pairs,
            _count_pairs(_build_chunk_pairs(large_occurrences.filter("is_expanded"))),
            _count_candidate_pairs(small_pairs, large_occurrences),
        ]
        pairs = summarize(
            union_by_name(counts),
            "item_a",
            "item_b",
            counted=F.sum("counted"),
            flagged=F.sum("flagged"),
        )

    for side in "ab":
        pairs = frequent_items.join(
            pairs.withColumn("item", F.col(f"item_{side}")), "inner"
        ).drop("is_expanded")
        pairs = pairs.withColumnsRenamed(
            {"item_baskets": f"baskets_{side}", "probed": f"probed_{side}"}
        )
    shared_baskets = F.array_intersect("probed_a", "probed_b")
    return pairs.select(
        "item_a",
        "item_b",
        (F.col("counted") + F.size(shared_baskets)).alias("baskets"),
        (
            F.col("flagged") + F.size(F.array_remove(shared_baskets["flagged"], False))
        ).alias("flagged_baskets"),
        "baskets_a",
        "baskets_b",
    ).filter(F.col("baskets") >= min_baskets)


def _count_pairs(tiles: DataFrame) -> DataFrame:
    co_occurrences = (
        tiles.select("flagged", F.explode("left").alias("item_a"), "right")
        .select("flagged", "item_a", F.explode("right").alias("item_b"))
        .filter("item_a < item_b")
    )
    return summarize(
        co_occurrences,
        "item_a",
        "item_b",
        counted=m.rows(),
        flagged=F.count_if("flagged"),
    )


def _count_candidate_pairs(pairs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Count the support in ``occurrences`` of the candidate pairs that have at least one unexpanded item."""
    partners = pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, partner)"
    )
    co_occurrences = _find_partner_co_occurrences(
        occurrences.filter("NOT is_expanded"), partners, occurrences
    )
    pair_keys = alias_columns(
        item_a=F.least("item", "partner"), item_b=F.greatest("item", "partner")
    )
    deduplicated = co_occurrences.filter("is_expanded OR item < partner")
    return summarize(
        deduplicated, *pair_keys, counted=m.rows(), flagged=F.count_if("flagged")
    )


def _find_partner_co_occurrences(
    query_items: DataFrame, partners: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Join each query item to its partners that occur in the same basket."""
    candidates = query_items.select("basket_id", "item").join(partners, "item")
    return candidates.join(
        occurrences.withColumnRenamed("item", "partner"), ["basket_id", "partner"]
    )


def _build_chunk_pairs(occurrences: DataFrame) -> DataFrame:
    """Hash each basket's items into small chunks and self-join to produce one row per pair of chunks."""
    chunk_counts = Lookup(
        summarize(occurrences, "basket_id", chunks=F.ceil(m.rows() / TILE_ITEMS)),
        ["basket_id"],
    )
    chunked = summarize(
        chunk_counts.join(occurrences, "inner"),
        "basket_id",
        "flagged",
        "chunks",
        F.pmod(F.xxhash64("item"), "chunks").alias("own"),
        items=F.collect_list("item"),
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    left = chunked.selectExpr(
        "basket_id",
        "own AS tile_row",
        "other AS tile_column",
        "items AS left",
        "flagged",
    )
    right = chunked.selectExpr(
        "basket_id", "other AS tile_row", "own AS tile_column", "items AS right"
    )
    return left.join(
        right.hint("merge"), ["basket_id", "tile_row", "tile_column"]
    ).select("flagged", "left", "right")


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return the itemsets of size 2 to ``max_size`` found in at least ``min_baskets`` baskets, as (items, baskets).

    Itemsets grow one item at a time. A basket is projected onto each frequent prefix it contains,
    keeping in ``rest`` its later items that extend the prefix to another frequent itemset. The work
    per basket therefore scales with its number of frequent itemsets, not its length.
    """
    pairs = find_frequent_pairs(baskets, min_baskets)
    levels = [
        checkpoint(
            pairs.selectExpr("array(item_a) AS prefix", "item_b AS item", "baskets")
        )
    ]
    small = baskets.filter(F.size("items").between(3, TILE_ITEMS)).selectExpr(
        "explode(items) AS item", "items AS rest"
    )
    # For large baskets, join each item to its frequent partners to avoid copying the whole basket into every row.
    large_occurrences = baskets.filter(F.size("items") > TILE_ITEMS).selectExpr(
        "basket_id", "explode(items) AS item"
    )
    co_occurrences = _find_partner_co_occurrences(
        large_occurrences,
        levels[0].selectExpr("item AS partner", "prefix[0] AS item"),
        large_occurrences,
    )
    large = summarize(
        co_occurrences,
        "basket_id",
        "item",
        rest=F.sort_array(F.collect_list("partner")),
    )
    projected = union_by_name([small, large]).selectExpr(
        "array(item) AS prefix", "rest"
    )
    for _ in range(2, max_size):
        extensions = summarize(levels[-1], "prefix", extensions=F.collect_list("item"))
        branching_prefixes = Lookup(
            extensions.filter(F.size("extensions") > 1), ["prefix"]
        )
        projected = (
            branching_prefixes.join(projected, "inner")
            .select("prefix", F.array_intersect("rest", "extensions").alias("rest"))
            .select(
                "prefix", "rest", F.posexplode_outer("rest").alias("position", "item")
            )
            .filter(F.col("position") < F.size("rest") - 1)
            .select(
                _extend_prefix().alias("prefix"),
                F.slice("rest", F.col("position") + 2, F.size("rest")).alias("rest"),
            )
        )
        counts = summarize(
            projected.withColumn("item", F.explode("rest")),
            "prefix",
            "item",
            baskets=m.rows(),
        )
        levels.append(checkpoint(counts.filter(F.col("baskets") >= min_baskets)))
    return union_by_name(levels).select(_extend_prefix().alias("items"), "baskets")


def _extend_prefix() -> Column:
    return F.array_append("prefix", F.col("item"))
