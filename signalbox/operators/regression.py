"""Ordinary least squares from aggregated moments.

A single aggregation computes the means and covariances of each group of rows. These are sufficient
statistics for fitting any feature subset on any union of groups, so cross-validation needs only
one pass over the data. Only these statistics are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.functions.evaluation import evaluate_once

# Relative singular value cutoff below which standardised features are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature column, on the original feature scale."""

    intercept: float
    coefficients: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the model's prediction as a column expression."""
        terms = (F.col(feature) * coef for feature, coef in self.coefficients.items())
        return sum(terms, F.lit(self.intercept))


@dataclass(frozen=True)
class Moments:
    """Row count, minima, maxima, means and population covariances of a set of numeric columns."""

    columns: tuple[str, ...]
    n: int
    lowest: np.ndarray
    highest: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both datasets."""
        n = self.n + other.n
        self_weight = self.n / n
        other_weight = other.n / n
        delta = other.mean - self.mean
        within_cov = self_weight * self.covariance + other_weight * other.covariance
        return Moments(
            self.columns,
            n,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
            self.mean + other_weight * delta,
            within_cov + self_weight * other_weight * np.outer(delta, delta),
        )

    def fit(self, features: Sequence[str], label: str) -> LinearModel:
        """Fit a least-squares model.

        Constant features get a zero coefficient. Collinear features share their effect, following
        the minimum-norm solution.
        """
        y = self.columns.index(label)
        xs = [
            i
            for i in map(self.columns.index, features)
            if self.lowest[i] < self.highest[i]
        ]
        coefs = np.zeros(len(self.columns))
        if xs:
            scale = np.sqrt(np.diag(self.covariance)[xs])
            correlation = self.covariance[np.ix_(xs, xs)] / np.outer(scale, scale)
            target = self.covariance[xs, y] / scale
            coefs[xs] = (
                np.linalg.lstsq(correlation, target, rcond=_COLLINEARITY_TOLERANCE)[0]
                / scale
            )
        return LinearModel(
            float(self.mean[y] - coefs @ self.mean),
            {
                feature: float(coefs[self.columns.index(feature)])
                for feature in features
            },
        )

    def rmse(self, model: LinearModel, label: str) -> float:
        """Compute the root mean squared error of any linear model from these moments."""
        coefs = {**model.coefficients, label: -1.0}
        residual_coefs = np.array([coefs.get(column, 0.0) for column in self.columns])
        bias = model.intercept + residual_coefs @ self.mean
        return float(
            np.sqrt(
                max(residual_coefs @ self.covariance @ residual_coefs, 0.0) + bias**2
            )
        )


class FoldScore(NamedTuple):
    """The score on a held-out fold of a model trained on the remaining folds."""

    fold: int
    n_train: int
    n_test: int
    rmse: float


def moments_by_fold(
    df: DataFrame, columns: Sequence[str], fold_key: Column, n_folds: int
) -> dict[int, Moments]:
    """Compute moments per fold (``fold_key mod n_folds``), dropping rows with missing values."""
    values = [F.col(column).cast("double") for column in columns]
    upper_indices = np.triu_indices(len(columns))
    example = F.struct(F.pmod(fold_key, F.lit(n_folds)).alias("_fold"), *columns)
    fold_stats = (
        df.select(evaluate_once(example).alias("example"))
        .select("example.*")
        .dropna()
        .groupBy("_fold")
        .agg(
            F.count("*"),
            *(F.array(*map(agg_func, values)) for agg_func in (F.min, F.max, F.avg)),
            F.array(
                *(F.covar_pop(values[i], values[j]) for i, j in zip(*upper_indices))
            ),
        )
    )
    moments = {}
    for fold, n, *vectors, pairwise_covs in fold_stats.collect():
        covariance = np.empty((len(columns), len(columns)))
        covariance[upper_indices] = covariance.T[upper_indices] = pairwise_covs
        moments[fold] = Moments(tuple(columns), n, *map(np.array, vectors), covariance)
    return moments


def fit_linear(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit OLS with an intercept on rows without missing values. Return None if there are none."""
    moments = moments_by_fold(df, [*features, label], F.lit(0), n_folds=1)
    return moments[0].fit(features, label) if moments else None


def cross_validate(
    folds: Mapping[int, Moments], features: Sequence[str], label: str
) -> Iterator[FoldScore]:
    """Score a feature set on each held-out fold, skipping any that leaves no training data."""
    for fold, test_moments in folds.items():
        train_folds = [
            moments for other_fold, moments in folds.items() if other_fold != fold
        ]
        if train_folds:
            train_moments = reduce(Moments.merge, train_folds)
            rmse = test_moments.rmse(train_moments.fit(features, label), label)
            yield FoldScore(fold, train_moments.n, test_moments.n, rmse)


def regression_metrics(label: str, prediction: str) -> list[Column]:
    """Return ``n_rows``, ``rmse`` and ``r2`` aggregates. ``r2`` is null for a constant label."""
    mse = F.avg((F.col(label) - F.col(prediction)) ** 2)
    r2 = 1 - F.try_divide(mse, F.var_pop(label))
    return [
        F.count("*").alias("n_rows"),
        F.sqrt(mse).alias("rmse"),
        F.when(F.min(label) < F.max(label), r2).alias("r2"),
    ]
