"""Fitting and applying the yes-or-no models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.functions.columns import ColumnOrName
from pestle.operators.frames import cached

# Enough to keep the weights finite when a feature separates the outcomes, too little to skew the scores.
RIDGE_PENALTY = 0.005


def log_scale(amount: ColumnOrName) -> Column:
    """ln(1 + x), with null and negative amounts taken as 0."""
    return F.log1p(F.greatest(amount, F.lit(0)))


def fit_logistic_regression(
    training: DataFrame, label: str, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return its predicted probability as a plain expression.

    Null features count as 0, so the probability is never null. If the training rows do not show both
    outcomes there is nothing to learn, and it is their smoothed rate. Being an expression, the model
    scores inside generated code and needs no vectors.
    """
    inputs = [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    examples = training.select(
        F.col(label).cast("double").alias("label"),
        array_to_vector(F.array(*inputs)).alias("features"),
    )
    with cached(examples):
        total, positives = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if positives in (0, total):
            return F.lit((positives + 1) / (total + 2))
        model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(examples)
    log_odds = sum(
        (value * float(weight) for value, weight in zip(inputs, model.coefficients)),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
