"""Purchase propensity prediction from point-in-time user features."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from shelfrank.features.view import USER_FEATURES
from shelfrank.functions.times import timestamp
from shelfrank.prediction.classifier import fit_classifier, log_scaled

HORIZON = timedelta(days=30)


def build_labelled_features(
    history: DataFrame,
    orders: DataFrame,
    cutoff: datetime,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Return user features as of ``cutoff``, with a ``purchased`` label for orders in the following ``horizon``."""
    in_horizon = f"purchase_date >= {timestamp(cutoff)} AND purchase_date < {timestamp(cutoff + horizon)}"
    buyers = (
        orders.filter(in_horizon)
        .select("user_id")
        .distinct()
        .selectExpr("user_id", "true AS purchased")
    )
    return (
        USER_FEATURES.valid_at(history, cutoff)
        .join(buyers, "user_id", "left")
        .fillna({"purchased": False})
    )


def purchase_propensity(
    history: DataFrame,
    orders: DataFrame,
    train_at: datetime,
    score_at: datetime,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Train as of ``train_at``, then predict a purchase ``probability`` for each user with features at ``score_at``."""
    if train_at + horizon > score_at:
        raise ValueError(
            f"labels from {train_at} reach past {score_at}, so the scores would know the future"
        )
    features = [log_scaled(name) for name in USER_FEATURES.features]
    probability = fit_classifier(
        build_labelled_features(history, orders, train_at, horizon),
        features,
        "purchased",
    )
    scoring_df = build_labelled_features(history, orders, score_at, horizon)
    return scoring_df.select(
        "user_id", "feature_timestamp", "purchased", probability.alias("probability")
    )
