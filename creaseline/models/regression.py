"""Regression models fitted on the full dataset and scored with native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# L2 penalty that keeps coefficients finite on tiny datasets and is negligible on large ones.
_RIDGE = 1e-3
# The logistic equivalent: the precision of a prior on the standardised coefficients and the intercept.
_PRIOR = 0.1
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with an intercept and one weight per feature."""

    intercept: float
    weights: tuple[float, ...]

    def predict(self, features: Sequence[str]) -> Column:
        """Return the linear predictor. ``features`` are SQL expressions in the order used for fitting."""
        terms = (
            F.expr(feature) * weight
            for feature, weight in zip(features, self.weights, strict=True)
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: Sequence[str]) -> Column:
        """Return the predicted probability of a logistic model."""
        return 1 / (1 + F.exp(-self.predict(features)))


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a least-squares regression in a single pass. ``df`` must not be empty."""
    feature_vector = array_to_vector(
        F.expr(f"array({', '.join(f'double({feature})' for feature in features)})")
    )
    training_df = df.select(
        feature_vector.alias("features"), F.expr(f"double({label}) AS label")
    )
    model = LinearRegression(regParam=_RIDGE, solver="normal").fit(training_df)
    return LinearModel(model.intercept, tuple(model.coefficients.toArray().tolist()))


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1",
    max_iterations: int = 100,
) -> LinearModel:
    """Fit a logistic regression on a non-empty ``df``; ``label`` may be the success rate over ``weight`` trials.

    Uses Newton's method with step halving, at one aggregation per iteration. Spark's own Newton solver rescales its
    penalty every iteration, so it can oscillate on small separable datasets. Raises ``ArithmeticError`` if not
    converged within ``max_iterations``.
    """
    feature_exprs = ["1D", *(f"double({feature})" for feature in features)]
    training_df = df.selectExpr(
        f"array({', '.join(feature_exprs)}) AS x",
        f"double({label}) AS y",
        f"double({weight}) AS w",
    )
    weights = np.zeros(len(feature_exprs))
    loss, gradient, hessian = _compute_loss_and_derivatives(training_df, weights)
    # At zero weights, the Hessian gives the features' first and second moments.
    moments = hessian / hessian[0, 0]
    means = moments[0]
    prior_precision = _PRIOR * (
        np.diag(np.maximum(np.diag(moments) - means**2, 0)) + np.outer(means, means)
    )

    step_size = 1.0
    for _ in range(max_iterations):
        penalised_gradient = gradient + prior_precision @ weights
        newton_step = np.linalg.lstsq(
            hessian + prior_precision, penalised_gradient, rcond=None
        )[0]
        if penalised_gradient @ newton_step <= _TOLERANCE * (1 + loss):
            intercept, *coefficients = (weights - newton_step).tolist()
            return LinearModel(intercept, tuple(coefficients))
        trial_weights = weights - step_size * newton_step
        trial_result = _compute_loss_and_derivatives(training_df, trial_weights)
        if (
            trial_result[0] + trial_weights @ prior_precision @ trial_weights / 2
            < loss + weights @ prior_precision @ weights / 2
        ):
            weights, (loss, gradient, hessian), step_size = (
                trial_weights,
                trial_result,
                1.0,
            )
        else:
            step_size /= 2
    raise ArithmeticError(f"no convergence in {max_iterations} iterations")


def _compute_loss_and_derivatives(
    training_df: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss, its gradient and its Hessian."""
    indices = range(len(weights))
    scored_df = (
        training_df.withColumn("b", F.lit(weights.tolist()))
        .withColumn("z", F.expr(" + ".join(f"b[{i}] * x[{i}]" for i in indices)))
        .withColumn("p", F.expr("1 / (1 + exp(-z))"))
    )
    hessian_exprs = (
        f"sum(w * p * (1 - p) * x[{min(i, j)}] * x[{max(i, j)}])"
        for i in indices
        for j in indices
    )
    loss, gradient, hessian = scored_df.selectExpr(
        "sum(w * (greatest(z, 0) + log1p(exp(-abs(z))) - y * z))",
        f"array({', '.join(f'sum(w * (p - y) * x[{i}])' for i in indices)})",
        f"array({', '.join(hessian_exprs)})",
    ).collect()[0]
    return loss, np.array(gradient), np.reshape(hessian, (len(weights),) * 2)
