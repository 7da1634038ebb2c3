"""Linear models that are fitted by MLlib and returned as plain column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit solvable with constant or collinear features.
_REG_PARAM = 1e-4


def fit_regression(
    examples: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """Return the least-squares prediction of `target`, or 0 without training data. Null features are treated as 0."""
    training = _prepare_training_data(examples, features, target)
    if training.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(training)
    return _weighted_sum(features, model.coefficients.toArray(), model.intercept)


def fit_probability(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that `label` is true, or 0.5 without training data."""
    training = _prepare_training_data(examples, features, label)
    if training.isEmpty():
        return F.lit(0.5)
    model = LogisticRegression(family="binomial", regParam=_REG_PARAM, maxIter=25).fit(
        training
    )
    return 1 / (
        1
        + F.exp(-_weighted_sum(features, model.coefficients.toArray(), model.intercept))
    )


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to [-limit, limit] so that outliers from misplaced decimal points don't distort a fit."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def _to_double_or_zero(feature: Column) -> Column:
    return F.zeroifnull(feature.cast("double"))


def _prepare_training_data(
    examples: DataFrame, features: Sequence[Column], target: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*map(_to_double_or_zero, features)))
    return examples.where(target.isNotNull()).select(
        vector.alias("features"), target.cast("double").alias("label")
    )


def _weighted_sum(
    features: Sequence[Column], weights: Iterable[float], intercept: float
) -> Column:
    return sum(
        (
            _to_double_or_zero(feature) * float(weight)
            for feature, weight in zip(features, weights)
        ),
        F.lit(intercept),
    )
