"""Least squares from sums that add up: each batch of rows is summarized once, and the model is solved from all summaries.

A summary holds a count, means and covariances. Summaries merge exactly, so the model after any number of batches is
the one that training anew on all their rows would give, without reading old rows again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a feature's own spread below which it counts as determined by the others.
DEPENDENT = 1e-10


class Moments(NamedTuple):
    rows: int
    means: np.ndarray
    covariances: np.ndarray


class LinearFit(NamedTuple):
    """Values that the rows don't determine uniquely are None."""

    intercept: float | None
    coefficients: list[float | None]

    def predict(self, features: Sequence[str]) -> Column:
        if self.intercept is None or None in self.coefficients:
            return F.lit(None).cast("double")
        return sum((F.col(name) * F.lit(weight) for name, weight in zip(features, self.coefficients)), F.lit(self.intercept))


def moments(columns: Sequence[str]) -> list[Column]:
    """Aggregates ``rows``, ``means`` and ``covariances`` (row by row) of the columns, for rows without NULLs."""
    return [
        F.count("*").alias("rows"), F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.covar_pop(F.col(a), F.col(b)) for a in columns for b in columns]).alias("covariances"),
    ]


def merged(summaries: Iterable, total: Moments | None = None) -> Moments | None:
    """``total`` with the rows behind the summaries (Chan et al.); those of no rows don't count."""
    for one in summaries:
        if not one["rows"]:
            continue
        means = np.array(one["means"], dtype=float)
        own = Moments(one["rows"], means, np.array(one["covariances"], dtype=float).reshape(len(means), -1))
        total = own if total is None else added(total, own)
    return total


def added(a: Moments, b: Moments) -> Moments:
    rows = a.rows + b.rows
    share, apart = b.rows / rows, b.means - a.means
    return Moments(rows, a.means + apart * share,
                   a.covariances * (1 - share) + b.covariances * share + np.outer(apart, apart) * share * (1 - share))


def solve(total: Moments | None, features: int, unique: bool = True) -> LinearFit:
    """Ordinary least squares of the last column on the ``features`` before it, with an intercept.

    Without ``unique`` values that the rows leave open are chosen small instead of None, for use in predictions only.
    """
    if total is None:
        return LinearFit(None, [None] * features)
    means, spread = total.means[:-1], np.sqrt(np.diag(total.covariances)[:-1])
    flat = spread <= DEPENDENT * np.maximum(np.abs(means), 1e-300)
    scale = np.where(flat, 1.0, spread)
    related = total.covariances[:-1, :-1] / np.outer(scale, scale)
    related[flat, :] = related[:, flat] = 0
    sizes, axes = np.linalg.eigh(related)
    free = sizes <= DEPENDENT * features
    solid = axes[:, ~free]
    weights = solid @ ((solid.T @ (total.covariances[:-1, -1] / scale)) / sizes[~free]) / scale
    if not unique:
        return LinearFit(float(total.means[-1] - weights @ means), weights.tolist())
    # Along a free axis the weights could change without any change in the predictions.
    loose = axes[:, free] / scale[:, None]
    open_ = (np.abs(axes[:, free]) > 1e-6).any(axis=1)
    shifts = np.abs(means @ loose) > 1e-9 * (np.abs(means) @ np.abs(loose) + 1e-300)
    return LinearFit(None if shifts.any() else float(total.means[-1] - weights @ means),
                     [None if unclear else float(weight) for weight, unclear in zip(weights, open_)])
