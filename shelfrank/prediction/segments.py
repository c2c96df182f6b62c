"""Behavioral user segmentation with k-means."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.features.view import USER_FEATURES
from shelfrank.prediction.classifier import log_scaled
from shelfrank.sources.scratch import materialize


def segment_users(
    history: DataFrame, as_of: datetime, num_segments: int = 8, seed: int = 42
) -> DataFrame:
    """Assign a ``segment`` to each user with features at ``as_of``, using log-scaled, standardized features."""
    users = materialize(USER_FEATURES.valid_at(history, as_of))
    features = [log_scaled(name) for name in USER_FEATURES.features]
    stats = users.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in features)
    ).first()
    z_scores = [
        f"({x} - {mean!r}D) / {stddev!r}D"
        for x, (mean, stddev, varies) in zip(features, stats)
        if varies
    ]
    if not z_scores:
        return users.selectExpr("user_id", "feature_timestamp", "0 AS segment")
    vectorized_df = users.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(z_scores)})"))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(vectorized_df)
    return model.transform(vectorized_df).select(
        "user_id", "feature_timestamp", "segment"
    )
