"""Means and products of variables, from which models of any union of groups follow without their rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.stats import model_rows


@dataclass(frozen=True)
class Moments:
    """Row count, means and centred sums of products of a response (first) and its predictors."""

    n: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """The moments of both groups' rows together."""
        n = self.n + other.n
        apart = other.means - self.means
        return Moments(n, self.means + apart * other.n / n,
                       self.products + other.products + np.outer(apart, apart) * self.n * other.n / n)

    def coefficients(self) -> np.ndarray | None:
        """Least squares with an intercept, which comes first; none if predictors are constant or collinear."""
        spread = np.sqrt(np.diag(self.products)[1:])
        if not np.all(spread > 0):
            return None
        scaled = self.products[1:, 1:] / np.outer(spread, spread)
        if np.linalg.cond(scaled) > 1e10:
            return None
        slopes = np.linalg.solve(scaled, self.products[1:, 0] / spread) / spread
        return np.concatenate([[self.means[0] - slopes @ self.means[1:]], slopes])

    def squared_error(self, coefficients: np.ndarray) -> float:
        """The sum of squared differences between the response and what the coefficients predict for these rows."""
        weights = np.concatenate([[1.0], -coefficients[1:]])
        bias = weights @ self.means - coefficients[0]
        return max(0.0, float(weights @ self.products @ weights)) + self.n * bias * bias


def grouped_moments(df: DataFrame, models: Sequence[tuple[str, Sequence[str]]], group: str) -> dict[str, dict[object, Moments]]:
    """The moments of each model's complete rows by response and value of ``group``, which must have few values."""
    names = ["y", *(f"x{i}" for i in range(len(models[0][1])))]
    aggregates = [F.count(F.lit(1)).alias("n"), *(F.avg(c).alias(f"m_{c}") for c in names)]
    aggregates += [F.regr_sxy(a, b).alias(f"s_{a}_{b}") for i, a in enumerate(names) for b in names[i:]]
    found: dict[str, dict[object, Moments]] = {response: {} for response, _ in models}
    for row in model_rows(df, models, keep=[group]).groupBy("response", group).agg(*aggregates).collect():
        products = np.zeros((len(names), len(names)))
        for i, a in enumerate(names):
            for j, b in enumerate(names[i:], start=i):
                products[i, j] = products[j, i] = row[f"s_{a}_{b}"]
        found[row["response"]][row[group]] = Moments(row["n"], np.array([row[f"m_{c}"] for c in names]), products)
    return found


def forecasts(groups: dict[object, Moments], least_rows: int = 10) -> list[tuple]:
    """Each group's response predicted by a fit on all groups before it, in the order of their values.

    Gives the group, the rows fitted and predicted, the root mean squared
    error, and that of the mean response of the fitted rows.  A group without
    ``least_rows`` rows before it, or with collinear predictors in them, is
    left out.
    """
    rows, before = [], None
    for group, own in sorted(groups.items()):
        fitted = before.coefficients() if before and before.n >= least_rows else None
        if fitted is not None:
            constant = np.concatenate([before.means[:1], np.zeros(len(fitted) - 1)])
            rows.append((group, before.n, own.n, *(float(np.sqrt(own.squared_error(c) / own.n)) for c in (fitted, constant))))
        before = before + own if before else own
    return rows
