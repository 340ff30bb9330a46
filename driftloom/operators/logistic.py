"""Logistic regression trained with MLlib, stored as coefficients and scored as an expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftloom.functions.numeric import finite_or_null, relu
from driftloom.operators.scaling import fit_scalers

LOGISTIC_MODEL_SCHEMA = (
    "features array<string>, means array<double>, deviations array<double>, "
    "weights array<double>, bias double"
)
# The optimal bias for a single class is infinite; this gives a probability within 1e-13 of 0 or 1.
MAX_BIAS = 30.0


@dataclass(frozen=True)
class LogisticModel:
    """Weights on standardised features. Missing or infinite values are imputed with the mean."""

    features: Sequence[str]
    means: Sequence[float | None]
    deviations: Sequence[float | None]
    weights: Sequence[float]
    bias: float

    def log_odds(self) -> Column:
        """Return the linear score (logit)."""
        terms = zip(
            self.features, self.means, self.deviations, self.weights, strict=True
        )
        products = (
            weight * _standardize(*scaling_args) for *scaling_args, weight in terms
        )
        return sum(products, F.lit(self.bias))

    def probability(self) -> Column:
        """Return the probability of the positive class, which is never null."""
        return 1 / (1 + F.exp(-self.log_odds()))

    def loss(self, label: str) -> Column:
        """Return a row's cross-entropy, in a form that does not overflow for extreme scores."""
        negative_margin = (1 - 2 * F.col(label)) * self.log_odds()
        return relu(negative_margin) + F.log1p(F.exp(-F.abs(negative_margin)))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float = 0.0,
    tolerance: float = 1e-10,
    iteration_limits: Sequence[int] = (200, 5000),
) -> LogisticModel:
    """Fit a logistic regression model to a 0/1 label, with an optional L2 (ridge) ``penalty``.

    Features that are constant, all null or whose standard deviation overflows get weight 0.
    ``tolerance`` bounds the final change in loss, and its square root bounds the gradient over all
    rows. An unconverged fit is retried with the next iteration limit and early stopping disabled.

    Raises:
        ArithmeticError: If the fit does not converge within the last iteration limit.
    """
    cleaned = df.withColumns({name: finite_or_null(name) for name in features})
    *scalers, label_stats = fit_scalers(
        cleaned, [*features, label], ["standard_population"]
    )
    means = [scaler.center for scaler in scalers]
    deviations = [scaler.spread for scaler in scalers]
    if not label_stats.spread:
        bias = (
            0.0
            if label_stats.center is None
            else math.copysign(MAX_BIAS, label_stats.center - 0.5)
        )
        return LogisticModel(
            list(features), means, deviations, [0.0] * len(features), bias
        )

    vector = array_to_vector(F.array(*map(_standardize, features, means, deviations)))
    training_df = df.select(
        vector.alias("features"), F.col(label).cast("double").alias("label")
    )
    estimator = LogisticRegression(
        regParam=penalty, tol=tolerance, standardization=False
    )
    for max_iter in iteration_limits:
        fitted = estimator.setMaxIter(max_iter).fit(training_df)
        weights = fitted.coefficients.toArray().tolist()
        model = LogisticModel(
            list(features), means, deviations, weights, fitted.intercept
        )
        if (gradient := _max_gradient(df, model, label, penalty)) <= math.sqrt(
            tolerance
        ):
            return model
        estimator.setTol(0.0)
    raise ArithmeticError(
        f"no convergence in {max_iter} iterations: the slope is {gradient:g}"
    )


def _max_gradient(
    df: DataFrame, model: LogisticModel, label: str, penalty: float
) -> float:
    """Return the max norm of the regularised mean loss gradient, which is 0 at the optimum."""
    inputs = [
        *map(_standardize, model.features, model.means, model.deviations),
        F.lit(1.0),
    ]
    residuals = df.withColumn("_error", model.probability() - F.col(label))
    gradients = residuals.agg(*(F.avg(F.col("_error") * x) for x in inputs)).first()
    terms = zip(gradients, [*model.weights, 0.0], strict=True)
    return max(abs(gradient + penalty * weight) for gradient, weight in terms)


def _standardize(feature: str, mean: float | None, deviation: float | None) -> Column:
    if not deviation or not math.isfinite(deviation):
        return F.lit(0.0)
    return F.coalesce((finite_or_null(feature) - mean) / deviation, F.lit(0.0))
