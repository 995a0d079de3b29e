"""Ridge and least-squares regression on a few columns, fitted with a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gablecast.functions.numeric import double_sql, quoted
from gablecast.operators.stages import Fitted, Learner


@dataclass
class LinearModel(Fitted):
    """Predicts ``intercept + sum(weight * column)``, or null if no training rows were valid."""

    intercept: float | None
    weights: dict[str, float]

    def column(self) -> Column:
        if self.intercept is None:
            return F.lit(None).cast("double")
        terms = (
            f"{double_sql(weight)} * {quoted(name)}"
            for name, weight in self.weights.items()
        )
        return F.expr(" + ".join([double_sql(self.intercept), *terms]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", self.column())


@dataclass
class Ridge(Learner):
    """Minimises the sum of squared errors plus ``alpha`` times the sum of squared weights.

    Inputs are not scaled and the intercept is not penalised; ``alpha=0`` gives least squares. Rows
    with a null or non-finite label or feature are ignored, and constant features get weight 0.
    """

    features: Sequence[str]
    label: str = "label"
    alpha: float = 0.0

    def moments(self) -> Column:
        """Build the aggregate expression for ``solve``, so that regressions can share one pass."""
        casts = [f"double({quoted(name)})" for name in (*self.features, self.label)]
        all_finite = " AND ".join(f"abs({expr}) < double('inf')" for expr in casts)
        values = [f"CASE WHEN {all_finite} THEN {expr} END" for expr in casts]
        means = ", ".join(f"avg({value})" for value in values)
        non_constant = ", ".join(f"min({x}) < max({x})" for x in values[:-1])
        *pairs, _ = combinations_with_replacement(values, 2)
        covariances = ", ".join(
            f"var_pop({x})" if x == y else f"covar_pop({x}, {y})" for x, y in pairs
        )
        return F.expr(
            f"struct(count({values[-1]}) AS rows, array({means}) AS means,"
            f" array({non_constant}) AS varying, array({covariances}) AS covariances)"
        )

    def solve(self, moments: Row) -> LinearModel:
        """Solve the normal equations, rescaled so that feature units do not affect conditioning."""
        weights = np.zeros(len(self.features))
        if not moments.rows:
            return LinearModel(None, dict.fromkeys(self.features, 0.0))
        active = np.flatnonzero(moments.varying)
        products = np.zeros((len(weights), len(weights) + 1))
        products[np.triu_indices_from(products)] = moments.rows * np.array(
            moments.covariances
        )
        upper = products[np.ix_(active, active)]
        rhs = products[active, -1]
        lhs = upper + np.triu(upper, 1).T + self.alpha * np.eye(len(active))
        scale = np.sqrt(np.diag(lhs))
        solution = np.linalg.lstsq(lhs / np.outer(scale, scale), rhs / scale)[0]
        weights[active] = solution / scale
        intercept = moments.means[-1] - weights @ moments.means[:-1]
        return LinearModel(float(intercept), dict(zip(self.features, weights.tolist())))

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return fit_linear_models(dataset, [self])[0]


def fit_linear_models(df: DataFrame, regressions: Sequence[Ridge]) -> list[LinearModel]:
    """Fit several regressions in a single pass over the data."""
    moments = df.agg(*(regression.moments() for regression in regressions)).first()
    return [regression.solve(stats) for regression, stats in zip(regressions, moments)]
