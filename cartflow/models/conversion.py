"""The probability that an abandoned cart eventually converts, modeled as an absorbing Markov chain."""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions import rules
from cartflow.functions.times import interval
from cartflow.operators.aggregate import summarize
from cartflow.operators.running import min_after, with_running_aggregates
from cartflow.plans.shoppers import CART_ORDER, RECOVERY_WINDOW
from cartflow.session import checkpoint

CATEGORIES = (*rules.REASON_KEYWORDS, rules.OTHER)
WON = rules.COMPLETED
LOST = "Lost"


def eventual_conversion_by_reason(carts: DataFrame) -> DataFrame:
    """Return transition counts and the eventual conversion probability per abandonment category.

    ``carts`` is the output of ``cleaning.get_shopper_carts``. Spark counts the transitions between
    the seven categories, leaving a system of seven linear equations to solve on the driver.
    """
    with_next_cart = with_running_aggregates(
        carts.select("user_id", *CART_ORDER, "abandonment_category"),
        "user_id",
        CART_ORDER,
        next=min_after(F.struct(*CART_ORDER, "abandonment_category")),
    )
    category = F.col("abandonment_category")
    returned_in_window = F.col("next.cart_time") <= F.col("cart_time") + interval(
        RECOVERY_WINDOW
    )
    target = (
        F.when(returned_in_window, F.col("next.abandonment_category"))
        .otherwise(LOST)
        .alias("target")
    )
    transitions = checkpoint(
        summarize(
            with_next_cart.filter(category != WON), category, target, carts=m.rows()
        )
    )
    probabilities = zip(
        CATEGORIES, _solve_conversion_probabilities(transitions.collect())
    )
    return summarize(
        transitions,
        category,
        moves=F.sum("carts"),
        won_moves=F.sum(F.when(F.col("target") == WON, F.col("carts")).otherwise(0)),
        lost_moves=F.sum(F.when(F.col("target") == LOST, F.col("carts")).otherwise(0)),
        conversion_probability=rules.first_match(
            (category == name, probability) for name, probability in probabilities
        ),
    )


def _solve_conversion_probabilities(transitions: list[Row]) -> list[float]:
    """Solve for the probability of reaching ``WON``. Every cart sequence ends won or lost, so the solution is unique."""
    states = (*CATEGORIES, WON, LOST)
    size = len(CATEGORIES)
    counts = np.zeros((size, len(states)))
    for source, target, cart_count in transitions:
        counts[states.index(source), states.index(target)] = cart_count
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return (
        np.linalg.solve(
            np.eye(size) - probabilities[:, :size], probabilities[:, states.index(WON)]
        )
        .clip(0, 1)
        .tolist()
    )
