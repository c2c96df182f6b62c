"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from shelfrank.sources.scratch import materialize


def log_scaled(column: str) -> str:
    """Return SQL for ln(1 + x) to compress heavy tails. Negative, null and non-finite values map to 0."""
    value = f"CAST({column} AS DOUBLE)"
    return f"IF({value} > 0 AND {value} < double('Infinity'), log1p({value}), 0D)"


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str, ridge: float = 1e-3
) -> Column:
    """Fit a logistic regression for the boolean ``label`` on SQL ``features``, which must be finite and non-null.

    Return the predicted probability as a column expression, so scoring needs neither vectors nor a UDF. If the
    examples contain only one class, skip training and return the smoothed positive rate.
    """
    features_sql = ", ".join(f"CAST({feature} AS DOUBLE)" for feature in features)
    train_df = materialize(
        examples.selectExpr(
            f"array({features_sql}) AS features", f"CAST({label} AS INT) AS label"
        )
    )
    row_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    vectorized_df = train_df.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=ridge, maxIter=50, tol=1e-5).fit(vectorized_df)
    weights = model.coefficients.toArray().tolist()
    terms = " + ".join(
        f"{weight!r}D * CAST({feature} AS DOUBLE)"
        for weight, feature in zip(weights, features)
    )
    return expr(f"1 / (1 + exp(-({model.intercept!r}D + {terms})))")
