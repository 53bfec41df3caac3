"""Abandonment risk learned from outcomes: refitted weights for the fixed rule, and a model to replace it.

All features are categorical, so one pass aggregates the carts to a count per combination. Fitting
then uses those counts and never rescans the carts, however many iterations it takes.
"""

import json
import logging
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions import rules
from cartflow.operators.aggregate import alias_columns, union_by_name, summarize
from cartflow.plans.cleaning import filter_valid_carts
from cartflow.session import checkpoint
from cartflow.sources.paths import HadoopPath

log = logging.getLogger(__name__)

EVALUATION_FILE = "evaluation.json"

HASHED_FEATURES = 1024
# L2 regularization strength. It does not scale with the data, so its effect shrinks as the cart count grows.
PRIOR_PRECISION = 10.0
FIT_TOLERANCE = 1e-4
PROBABILITY_MARGIN = 1e-6


def fit_risk_factor_weights(cleaned: DataFrame) -> DataFrame:
    """Return each risk factor's fixed weight and its least-squares weight, which is null if the fit is not unique."""
    rule_weights = {"base": rules.BASE_RISK} | rules.RISK_WEIGHTS
    factors = alias_columns(base=F.lit(True), **rules.risk_factors(F.col("cart_value")))
    counts = checkpoint(
        summarize(
            filter_valid_carts(cleaned),
            *factors,
            carts=m.rows(),
            abandoned=m.abandoned_carts(),
        )
    )
    fitted_weights = _least_squares(
        np.array(counts.collect(), dtype=float).reshape(-1, len(rule_weights) + 2)
    )
    rows = (
        F.struct(
            *alias_columns(
                factor=F.lit(factor),
                carts=F.zeroifnull(F.sum(F.when(F.col(factor), F.col("carts")))),
                rule_weight=F.lit(rule_weight).cast("decimal(3,2)"),
                fitted_weight=F.lit(weight).cast("double"),
            )
        )
        for (factor, rule_weight), weight in zip(rule_weights.items(), fitted_weights)
    )
    return summarize(counts, factors=F.array(*rows)).select(F.inline("factors"))


def _least_squares(counts: np.ndarray) -> list[float | None]:
    """Solve for the weights from at most eight rows of (factors..., carts, abandoned carts)."""
    design = counts[:, :-2]
    carts = counts[:, -2]
    abandoned = counts[:, -1]
    num_factors = design.shape[1]
    if len(design) < num_factors or np.linalg.matrix_rank(design) < num_factors:
        return [None] * num_factors
    weight = np.sqrt(carts)
    return np.linalg.lstsq(design * weight[:, None], abandoned / weight)[0].tolist()


class ScoringResult(NamedTuple):
    """The holdout carts with their predicted probabilities, and the mean log losses (None if there are no carts)."""

    scores: DataFrame
    log_loss: float | None
    baseline_log_loss: float | None


def _features() -> dict[str, Column]:
    """Return the features available before checkout. Session length, reason and revenue would leak the label."""
    value = F.col("cart_value")
    flags = rules.risk_factors(value)
    features = {
        "rule_cell": F.concat_ws("/", *flags.values()),
        **flags,
        "value_doublings": F.floor(F.log2(value)),
        "unit_doublings": F.floor(F.log2("product_count")),
        "device": F.lower(F.trim("device_type")),
        "product_group": F.col("category_group"),
        "registered": F.col("is_registered_user"),
    }
    return {name: feature.cast("string") for name, feature in features.items()}


def train(counts: DataFrame) -> PipelineModel:
    """Fit a logistic regression weighted by the ``carts`` count of each combination of features and outcome."""
    # One featureless cart per class keeps the fit defined when the training data has one class or is empty.
    smoothing = counts.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS abandoned", "1L AS carts"
    )
    training_data = union_by_name([counts, smoothing]).withColumn(
        "label", F.col("abandoned").cast("double")
    )
    total_carts = training_data.agg(F.sum("carts")).first()[0]
    hasher = FeatureHasher(
        inputCols=list(_features()), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="carts",
        regParam=PRIOR_PRECISION / total_carts,
        standardization=False,
        tol=FIT_TOLERANCE,
    )
    return Pipeline(stages=[hasher, regression]).fit(training_data)


def score(model: PipelineModel, carts: DataFrame) -> DataFrame:
    """Add ``abandon_probability`` to valid cleaned carts. Unseen feature values have zero weight."""
    predicted = vector_to_array(F.col("probability"))[1]
    clipped = F.greatest(
        F.least(predicted, F.lit(1 - PROBABILITY_MARGIN)), F.lit(PROBABILITY_MARGIN)
    )
    return model.transform(carts.withColumns(_features())).withColumn(
        "abandon_probability", clipped
    )


def train_and_score(
    cleaned: DataFrame, split_date: date, model_path: str
) -> ScoringResult:
    """Train on the valid carts before ``split_date``, save the model, then reload it and score the rest.

    The baseline predicts the smoothed training rate of each combination of the fixed rule's flags.
    Both log losses are written to the model directory.
    """
    is_training = F.col("transaction_date") < split_date
    counts = checkpoint(
        summarize(
            filter_valid_carts(cleaned).filter(is_training),
            *alias_columns(**_features()),
            "abandoned",
            carts=m.rows(),
        )
    )
    train(counts).save(model_path)
    scored = score(
        PipelineModel.load(model_path), filter_valid_carts(cleaned).filter(~is_training)
    )

    smoothed_rate = F.expr("(sum(if(abandoned, carts, 0)) + 1) / (sum(carts) + 2)")
    baseline_rates = F.broadcast(summarize(counts, "rule_cell", baseline=smoothed_rate))
    with_baseline = scored.join(baseline_rates, "rule_cell", "left").fillna(
        {"baseline": 0.5}
    )
    losses = with_baseline.agg(
        _log_loss(F.col("abandon_probability")), _log_loss(F.col("baseline"))
    ).first()
    evaluation = json.dumps(dict(zip(ScoringResult._fields[1:], losses)))
    HadoopPath(cleaned.sparkSession, f"{model_path}/{EVALUATION_FILE}").publish_text(
        evaluation
    )
    log.info(
        "Log loss on the scored carts: %s for the model, %s for the baseline.", *losses
    )
    return ScoringResult(
        scored.select("cart_id", "abandoned", "abandon_probability"), *losses
    )


def _log_loss(probability: Column) -> Column:
    return F.avg(
        -F.log(F.when(F.col("abandoned"), probability).otherwise(1 - probability))
    )
