"""Constant and linear regressors.

A single scan computes the feature co-moments, and all three linear regressors are solved from that
small matrix. Unlike an iterative solver, this needs no further passes over the data and returns
the minimum-norm solution when one-hot encoding makes the features collinear.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipforge.cluster.bounded import create_local_df
from tipforge.functions.sql_text import (
    typed_array_sql,
    literal,
    quoted,
    balanced_sum_sql,
)
from tipforge.ml.model import ConstantModel, RegressionModel
from tipforge.ml.training_set import TrainingSet
from tipforge.operators.profiling import describe
from tipforge.schema import PREDICTION

# Eigenvalues below this fraction of the largest one are treated as exact collinearity.
_COLLINEARITY_TOLERANCE = 1e-11


class LinearModel(RegressionModel):
    """An intercept plus one weight per feature. ``means`` holds the training feature means."""

    kind = "linear"
    importance_method = "absolute_coefficients"
    shap_method = "linear_shap"
    needs_background = True

    def __init__(
        self,
        features: Sequence[str],
        weights: Sequence[float],
        intercept: float,
        means: Sequence[float],
    ):
        super().__init__(features)
        self.weights = list(weights)
        self.intercept = intercept
        self.means = list(means)

    def _predict(self, encoded_df: DataFrame) -> DataFrame:
        pairs = zip(self.weights, self.columns, strict=True)
        terms = [f"{literal(weight)} * {quoted(column)}" for weight, column in pairs]
        return encoded_df.withColumn(
            PREDICTION, F.expr(balanced_sum_sql([literal(self.intercept), *terms]))
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return ``feature`` and ``weight`` columns, including an ``(intercept)`` row."""
        rows = [
            *zip(self.features, self.weights, strict=True),
            ("(intercept)", self.intercept),
        ]
        return create_local_df(spark, rows, "feature string, weight double")

    def importances(self, spark: SparkSession) -> DataFrame:
        rows = zip(self.features, map(abs, self.weights), strict=True)
        return create_local_df(spark, rows, "feature string, importance double")

    def contributions(
        self, encoded_df: DataFrame, background_df: DataFrame | None = None
    ) -> DataFrame:
        """Add linear SHAP values, computed as ``weight * (feature - background mean)``.

        Without ``background_df``, the stored training means are used, which needs no extra scan.
        """
        means = self.means
        if background_df is not None:
            means = background_df.agg(
                *(F.avg(column) for column in self.columns)
            ).first()
        terms = (
            f"{literal(weight)} * ({quoted(column)} - {literal(mean)})"
            for weight, column, mean in zip(
                self.weights, self.columns, means, strict=True
            )
        )
        base_value = self.intercept + float(np.dot(self.weights, means))
        return encoded_df.selectExpr(
            "*",
            f"{literal(base_value)} AS base_value",
            f"{typed_array_sql(terms)} AS shap_values",
        )

    def _save_state(self, folder: str) -> dict:
        return {
            "weights": self.weights,
            "intercept": self.intercept,
            "means": self.means,
        }


@dataclass(frozen=True)
class DummyRegressor:
    """Baseline that predicts the ``mean`` or exact ``median`` of the training labels."""

    strategy: str = "mean"

    def __post_init__(self):
        if self.strategy not in ("mean", "median"):
            raise ValueError(f"Unknown dummy strategy '{self.strategy}'.")

    def fit(self, data: TrainingSet) -> ConstantModel:
        return ConstantModel(
            data.features,
            compute_dummy_predictions(data.frame, data.label)[self.strategy],
        )


def compute_dummy_predictions(train_df: DataFrame, label_col: str) -> dict[str, float]:
    """Return the constant prediction for each dummy strategy."""
    stats = describe(train_df, [label_col]).first()
    if stats is None or stats.value_count == 0:
        raise ValueError("There are no training rows.")
    return {"mean": stats.mean_value, "median": stats.p50}


@dataclass(frozen=True, kw_only=True)
class _LinearRegressor(ABC):
    """Base linear regressor. The intercept is never penalised, and features are not rescaled."""

    fit_intercept: bool = True

    def fit(self, data: TrainingSet) -> LinearModel:
        moments = data.moments()
        row_count = moments.count[0, 0]
        means = moments.mean.diagonal()
        scatter = moments.scatter()
        if not self.fit_intercept:
            scatter = scatter + row_count * np.outer(means, means)
        weights = self._solve(scatter[:-1, :-1], scatter[:-1, -1], row_count)
        intercept = (
            float(means[-1] - weights @ means[:-1]) if self.fit_intercept else 0.0
        )
        return LinearModel(
            data.features, weights.tolist(), intercept, means[:-1].tolist()
        )

    @abstractmethod
    def _solve(
        self, gram: np.ndarray, xty: np.ndarray, row_count: float
    ) -> np.ndarray: ...


@dataclass(frozen=True)
class LeastSquares(_LinearRegressor):
    """Ordinary least squares, using the minimum-norm solution if the fit is not unique."""

    def _solve(self, gram, xty, row_count):
        return _solve_min_norm(gram, xty)


@dataclass(frozen=True)
class Ridge(_LinearRegressor):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared weights."""

    alpha: float = 1.0

    def _solve(self, gram, xty, row_count):
        return _solve_min_norm(gram + self.alpha * np.eye(len(gram)), xty)


@dataclass(frozen=True)
class ElasticNet(_LinearRegressor):
    """Minimises ``mse / 2 + alpha * (l1_ratio * |w| + (1 - l1_ratio) * w^2 / 2)``.

    Solved by coordinate descent with covariance updates (Friedman, Hastie and Tibshirani 2010).
    """

    alpha: float = 1.0
    l1_ratio: float = 0.5
    max_iter: int = 10_000
    tol: float = 1e-10

    def _solve(self, gram, xty, row_count):
        l1_penalty = self.alpha * self.l1_ratio
        hessian = gram / row_count + self.alpha * (1 - self.l1_ratio) * np.eye(
            len(gram)
        )
        weights = np.zeros(len(gram))
        for _ in range(self.max_iter):
            prev_weights = weights.copy()
            for j in np.flatnonzero(gram.diagonal()):
                weights[j] = 0.0
                neg_grad = xty[j] / row_count - hessian[j] @ weights
                weights[j] = (
                    neg_grad - np.clip(neg_grad, -l1_penalty, l1_penalty)
                ) / hessian[j, j]
            if np.abs(weights - prev_weights).max() <= self.tol:
                break
        return weights


def _solve_min_norm(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution ``w`` of ``gram @ w = xty``.

    Collinearity is detected after scaling to a unit diagonal; otherwise a category with only a few
    rows among billions would be mistaken for a linear dependency.
    """
    weights = np.zeros(len(gram))
    active = (xty != 0) | (np.count_nonzero(gram, axis=1) > 1)
    if active.any():
        scale = np.sqrt(gram.diagonal()[active])
        eigvals, eigvecs = np.linalg.eigh(
            gram[np.ix_(active, active)] / np.outer(scale, scale)
        )
        eigvecs = eigvecs / scale[:, None]
        nonzero = eigvals > _COLLINEARITY_TOLERANCE * eigvals.max()
        solution = eigvecs[:, nonzero] @ (
            eigvecs[:, nonzero].T @ xty[active] / eigvals[nonzero]
        )
        null_basis = np.linalg.qr(eigvecs[:, ~nonzero]).Q
        weights[active] = solution - null_basis @ (null_basis.T @ solution)
    return weights
