"""Product recommendations for follow-up emails, based on popularity and category affinity.

The model is a mixture: a shopper picks a category by their own affinity, smoothed towards the global
prior, and then a product by its popularity within it. Affinity only boosts whole categories, so a
shopper's best products are at the top of the overall ranking or of a category in their history. Using
only those as candidates gives the exact top-k without scoring the full catalog for every shopper.
"""

import json
import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions.times import timestamp_ntz_literal
from cartflow.operators.aggregate import alias_columns, union_by_name, summarize
from cartflow.operators.lookup import Lookup
from cartflow.operators.running import sum_before, with_running_aggregates
from cartflow.operators.skew import repartition_by_row_limit
from cartflow.session import checkpoint
from cartflow.sources.paths import HadoopPath

log = logging.getLogger(__name__)

# Smoothing strength: the global prior has the weight of this many products in a shopper's history.
PRIOR_PRODUCTS = 10
# Key of the ranking of all products. Category ranking keys are lowercase, so none collides with it.
OVERALL_RANKING = "ALL"


class Recommendations(NamedTuple):
    """The recommendations, the returning shoppers in the test period, and how many each method had a hit for."""

    suggestions: DataFrame
    test_users: int
    hits: int
    baseline_hits: int


def recommend_products(
    raw_carts: DataFrame,
    catalog: Lookup,
    as_of: datetime,
    evaluation_path: str,
    top_k: int = 5,
) -> Recommendations:
    """Train on the carts before ``as_of`` and recommend ``top_k`` unseen products to each of their shoppers.

    Later carts are held out and used only to evaluate the model against a popularity baseline.
    The evaluation is written as JSON to ``evaluation_path``, which must not already exist.
    """
    line_items = raw_carts.dropna(subset="user_id").withColumn(
        "product_id", F.explode("products.id")
    )
    matched_items = catalog.join(
        line_items.select("user_id", "product_id", "batch_time"), "inner"
    )
    is_known = F.min("batch_time") < timestamp_ntz_literal(as_of)
    pairs = checkpoint(
        summarize(matched_items, "user_id", "product_id", "category", is_known=is_known)
    )
    known = pairs.filter("is_known")
    known_count = known.count()

    candidates = _generate_candidates(known, known_count, catalog.table, top_k)
    ranked = checkpoint(_select_top_unseen(candidates, known, known_count, top_k))
    metrics = _evaluate(pairs, ranked, top_k)
    evaluation = json.dumps(dict(zip(Recommendations._fields[1:], metrics)))
    if not HadoopPath(raw_carts.sparkSession, evaluation_path).publish_text(evaluation):
        raise FileExistsError(f"There is an evaluation at {evaluation_path} already.")
    log.info(
        "Of %s returning shoppers, the model had a hit for %s and the baseline for %s.",
        *metrics,
    )
    suggestions = ranked.filter(F.col("suggestion_rank") <= top_k).select(
        "user_id", "suggestion_rank", "product_id"
    )
    return Recommendations(suggestions, *metrics)


def _explode_ranking_keys(rows: DataFrame) -> DataFrame:
    """Emit each row twice: keyed by the overall ranking and by its normalized category."""
    return rows.withColumn(
        "ranking",
        F.explode(F.array(F.lit(OVERALL_RANKING), F.lower(F.trim("category")))),
    )


def _build_rankings(known: DataFrame, products: DataFrame) -> Lookup:
    """Build a lookup from ranking and position to the product, its popularity and the ranking's total popularity."""
    popularity = summarize(
        union_by_name([products, known]),
        "product_id",
        "category",
        popularity=F.count("user_id"),
    )
    entries = checkpoint(
        _explode_ranking_keys(popularity).withColumn(
            "unpopularity", -F.col("popularity")
        )
    )
    ranked = with_running_aggregates(
        entries, "ranking", ["unpopularity", "product_id"], place=sum_before(F.lit(1))
    )
    totals = summarize(entries, "ranking", ranking_popularity=F.sum("popularity"))
    rankings = (
        ranked.fillna({"place": 0})
        .join(totals, "ranking")
        .drop("category", "unpopularity")
    )
    return Lookup(rankings, ["ranking", "place"])


def _generate_candidates(
    known: DataFrame, known_count: int, products: DataFrame, top_k: int
) -> DataFrame:
    """Score enough top products from each ranking in a shopper's history to include ``top_k`` unseen ones."""
    affinities = summarize(
        _explode_ranking_keys(known), "user_id", "ranking", owned=m.rows()
    )
    top_positions = affinities.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("owned") + top_k - 1))
    )
    global_prior = F.col("ranking_popularity") / known_count
    lift = F.when(F.col("ranking") == OVERALL_RANKING, 0).otherwise(
        F.col("owned") / (PRIOR_PRODUCTS * global_prior)
    )
    score = F.col("popularity") * (1 + lift)
    return (
        _build_rankings(known, products)
        .join(top_positions, "inner")
        .withColumn("score", score)
    )


def _select_top_unseen(
    candidates: DataFrame, known: DataFrame, known_count: int, top_k: int
) -> DataFrame:
    """Return the unseen products in the model's or the baseline's top-k, deduplicated per shopper."""
    combined = union_by_name([candidates, known]).select(
        "user_id", "product_id", "score", "popularity", "is_known"
    )
    # Each known pair contributes its own row, plus at most top_k + 1 candidates from each of its two rankings.
    max_rows = known_count * (1 + 2 * (top_k + 1))
    deduplicated = summarize(
        repartition_by_row_limit(combined, "user_id", max_rows),
        "user_id",
        "product_id",
        **{name: F.max(name) for name in ("score", "popularity", "is_known")},
    )

    def rank_by(name: str) -> Column:
        return F.row_number().over(
            Window.partitionBy("user_id").orderBy(F.desc(name), "product_id")
        )

    ranks = alias_columns(
        suggestion_rank=rank_by("score"), baseline_rank=rank_by("popularity")
    )
    ranked = deduplicated.filter("is_known IS NULL").select(
        "user_id", "product_id", *ranks
    )
    return ranked.filter(F.least("suggestion_rank", "baseline_rank") <= top_k)


def _evaluate(pairs: DataFrame, ranked: DataFrame, top_k: int) -> tuple[int, int, int]:
    shoppers = summarize(
        pairs.join(ranked, ["user_id", "product_id"], "left"),
        "user_id",
        returned=F.bool_or("is_known") & ~F.bool_and("is_known"),
        hit=F.min("suggestion_rank") <= top_k,
        baseline_hit=F.min("baseline_rank") <= top_k,
    )
    return tuple(
        shoppers.agg(*map(F.count_if, ("returned", "hit", "baseline_hit"))).first()
    )
