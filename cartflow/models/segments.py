"""K-means shopper segmentation for recovery campaigns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions.numbers import ratio
from cartflow.operators.aggregate import summarize
from cartflow.session import checkpoint

# K-means has converged once no centroid moves by more than this many standard deviations.
CENTER_TOLERANCE = 0.01


def segment_shoppers(
    carts: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each shopper's cart count, abandonment rate and mean cart value, with a zero-based segment id.

    ``carts`` is the output of ``cleaning.get_shopper_carts``. Count and value are log-transformed so
    that outliers, such as a shared account or one expensive cart, do not form their own segment.
    All three features are standardized to give them equal weight.
    """
    shoppers = checkpoint(
        summarize(
            carts,
            "user_id",
            total_carts=m.rows(),
            abandoned_share=ratio(m.abandoned_carts(), m.rows()),
            avg_cart_value=m.mean("cart_value"),
        )
    )
    features = (F.log("total_carts"), F.col("abandoned_share"), F.log("avg_cart_value"))
    shopper_count, *stats = shoppers.agg(
        m.rows(),
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in features
        )
    ).first()
    if shopper_count == 0:
        return shoppers.withColumn("segment", F.lit(0))
    standardized = [
        (feature - mean) / stddev if varies else F.lit(0.0)
        for feature, (mean, stddev, varies) in zip(features, stats)
    ]
    points = shoppers.withColumn("features", array_to_vector(F.array(*standardized)))
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        tol=CENTER_TOLERANCE,
        predictionCol="segment",
    )
    return kmeans.fit(points).transform(points).drop("features")
