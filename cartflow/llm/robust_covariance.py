"""Mahalanobis distances from minimum covariance determinant (MCD) estimates, for many populations at once.

A concentration step, or C-step (Rousseeuw and Van Driessen, 1999), refits an estimate to the closest
half of its rows, which lowers the determinant. Here each step is one aggregation over all rows:
moments are summed per narrow distance bin, and the closest bins are accumulated until they cover half
of the rows. No population is sampled, sorted or collected, regardless of its size. As in the regularized
estimator of Boudt et al. (2020), a ridge term keeps constant features from making the covariance singular.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.operators.aggregate import min_row_per_key, summarize
from cartflow.operators.lookup import Lookup

BINS_PER_LOG_UNIT = 16
# Stop iterating when no log determinant decreases by more than TOLERANCE, or after MAX_ITERATIONS.
TOLERANCE = 0.005
MAX_ITERATIONS = 30
# The raw estimate is inflated when there are many outliers, so it is refitted once to the rows within this quantile.
INLIER_FRACTION = 0.975
# Each model is initialized from both the per-coordinate medians and means, and the better fit is kept.
INITIAL_CENTER_EXPRS = ("median(round(point[{}], 1))", "avg(point[{}])")
MODEL_KEY = ["population", "start"]
MODEL_SCHEMA = "population string, start int, center array<double>, whitening array<double>, log_det double, gain double"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance covering the given fraction of a normal population."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    term = math.exp(shape * math.log(x) - x - math.lgamma(shape + 1))
    total = 0.0
    while total + term > total:
        total, shape = total + term, shape + 1
        term *= x / shape
    return total


def fit_robust_models(points: DataFrame, dimension: int, min_rows: int) -> Lookup:
    """Fit one model per population, consisting of a center and a whitening matrix.

    ``points`` must have ``point``, an array scaled so that a difference of 1 is small, and ``populations``,
    the row's population names from most to least specific. Populations with fewer than ``min_rows`` rows
    are skipped unless they are top-level. ``points`` is scanned once per iteration, so checkpoint it.
    """
    members = points.selectExpr(
        "point",
        "element_at(populations, -1) AS widest",
        "explode(populations) AS population",
    )
    centers = F.array(
        *(
            F.array(*(F.expr(template.format(axis)) for axis in range(dimension)))
            for template in INITIAL_CENTER_EXPRS
        )
    )
    is_needed = F.expr(f"count(*) >= {min_rows} OR any(population = widest)")
    initial_centers = summarize(
        members, "population", centers=centers, is_needed=is_needed
    ).filter("is_needed")
    initial_models = initial_centers.select(
        "population",
        F.posexplode("centers").alias("start", "center"),
        F.from_json(
            F.lit(str(np.eye(dimension).ravel().tolist())), "array<double>"
        ).alias("whitening"),
        F.lit(math.inf).alias("log_det"),
    )

    models = Lookup(initial_models, MODEL_KEY)
    members_per_start = members.withColumn(
        "start", F.explode(F.lit(list(range(len(INITIAL_CENTER_EXPRS)))))
    )
    for _ in range(MAX_ITERATIONS):
        models = Lookup(
            _refit(
                models.join(members_per_start, "inner"),
                dimension,
                0.5,
                _inner_half_weights,
            ),
            MODEL_KEY,
        )
        if not models.table.filter(F.col("gain") > TOLERANCE).count():
            break

    best_models = min_row_per_key(
        models.table, ["population"], ["log_det", "start", "center", "whitening"]
    )
    members_with_model = Lookup(best_models, ["population"]).join(members, "inner")
    inliers = members_with_model.filter(
        _squared_distance(dimension) <= chi_square_quantile(INLIER_FRACTION, dimension)
    )
    reweighted = _refit(
        inliers, dimension, INLIER_FRACTION, lambda counts, _: np.ones_like(counts)
    )
    return Lookup(
        reweighted.select("population", "center", "whitening"), ["population"]
    )


def with_robust_distance(
    points: DataFrame, models: Lookup, dimension: int, levels: int
) -> DataFrame:
    """Add each row's Mahalanobis ``distance``, using the most specific of its ``levels`` populations with a model."""
    scored = points.withColumn("distance", F.lit(None).cast("double"))
    for level in range(levels):
        joined = models.join(
            scored.withColumn("population", F.col("populations")[level])
        )
        distance = F.coalesce("distance", F.sqrt(_squared_distance(dimension)))
        scored = joined.withColumn("distance", distance).drop(
            "population", "center", "whitening"
        )
    return scored


def _squared_distance(dimension: int) -> Column:
    """Return the squared norm of the centered point after applying the lower-triangular ``whitening`` matrix."""

    def build_whitened_expr(row: int) -> str:
        return " + ".join(
            f"whitening[{row * dimension + n}] * (point[{n}] - center[{n}])"
            for n in range(row + 1)
        )

    return F.expr(
        " + ".join(f"pow({build_whitened_expr(row)}, 2)" for row in range(dimension))
    )


def _inner_half_weights(counts: np.ndarray, dimension: int) -> np.ndarray:
    """Return bin weights that select the closest half of the rows. The boundary bin gets a fractional weight."""
    support_size = (counts.sum() + dimension + 1) // 2
    return np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)


def _refit(
    df: DataFrame,
    dimension: int,
    support_fraction: float,
    weight_fn: Callable[[np.ndarray, int], np.ndarray],
) -> DataFrame:
    """Refit each model from its distance bins, weighted to cover the closest ``support_fraction`` of its population."""
    distance_bin = F.floor(
        BINS_PER_LOG_UNIT * F.log(_squared_distance(dimension) + 1e-6)
    ).alias("ring")
    products = [
        f"point[{row}] * point[{column}]"
        for row, column in zip(*np.tril_indices(dimension))
    ]
    terms = ["1D", *(f"point[{axis}]" for axis in range(dimension)), *products]
    moments = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    # Truncating a normal distribution reduces its variance. This factor corrects for that.
    consistency_factor = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, dimension), dimension + 2
    )

    def fit_model(key: tuple, bins: pa.Table) -> pa.Table:
        bin_moments = np.stack(bins.sort_by("ring")["moments"].to_numpy())
        count, *totals = weight_fn(bin_moments[:, 0], dimension) @ bin_moments
        center = np.array(totals[:dimension]) / count
        cross_products = np.zeros((dimension, dimension))
        cross_products[np.tril_indices(dimension)] = totals[dimension:]
        covariance = (
            cross_products + np.tril(cross_products, -1).T
        ) / count - np.outer(center, center)
        cholesky_factor = np.linalg.cholesky(
            consistency_factor * covariance + np.eye(dimension)
        )
        log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
        model = dict(
            zip(MODEL_KEY, key),
            center=center,
            whitening=np.linalg.inv(cholesky_factor).ravel(),
            log_det=log_det,
        )
        model["gain"] = bins["log_det"][0].as_py() - log_det
        return pa.table({name: [value] for name, value in model.items()})

    binned = summarize(
        df, *MODEL_KEY, distance_bin, log_det=F.max("log_det"), moments=moments
    )
    return binned.groupBy(*MODEL_KEY).applyInArrow(fit_model, MODEL_SCHEMA)
