"""Term selection, standardisation and ridge regression for the calendar trend.

Calendar terms depend only on the month, so Spark aggregates the rows to a count and a mean per
month. The resulting small weighted regression has the same solution as a fit on all rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablecast.functions.calendar import TERMS, calendar_table, join_calendar
from gablecast.functions.dates import month_start
from gablecast.functions.numeric import double_sql
from gablecast.operators.stages import Fitted, Learner

# A unit-norm term within this distance of the span of earlier terms counts as linearly dependent.
DEPENDENCE_TOLERANCE = 1e-10
# Upper bound on floating-point noise in Fourier terms that are theoretically zero or constant.
_NOISE_TOLERANCE = 1e-12


@dataclass
class CalendarTrend:
    """A linear function of the unscaled terms, optionally clipped to ``bounds``."""

    intercept: float | None
    weights: dict[str, float]
    bounds: Sequence[float] | None = None

    def column(self) -> Column:
        """Return the trend expression over ``calendar_table``; null without training data."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        terms = (
            f"{double_sql(weight)} * {name}" for name, weight in self.weights.items()
        )
        trend = F.expr(" + ".join([double_sql(self.intercept), *terms]))
        if self.bounds is None:
            return trend
        lower_bound, upper_bound = map(F.lit, self.bounds)
        return F.least(F.greatest(trend, lower_bound), upper_bound)


@dataclass
class MonthlySummary:
    """Calendar terms, value count and mean for each month with at least one non-null value."""

    first_month: date | None
    terms: np.ndarray
    counts: np.ndarray
    means: np.ndarray

    def independent_terms(self) -> list[str]:
        """Select the linearly independent terms over these months, in order, by Gram-Schmidt."""
        basis = np.zeros((0, len(self.terms)), np.longdouble)
        selected_terms = []
        for name, term in zip(TERMS, self.terms.T.astype(np.longdouble)):
            if np.abs(term).max(initial=0) < _NOISE_TOLERANCE:
                continue
            residual = term / np.sqrt(term @ term)
            # Orthogonalise twice to remove the rounding error left by the first pass.
            for _ in range(2):
                residual = residual - basis.T @ (basis @ residual)
            residual_norm = np.sqrt(residual @ residual)
            if residual_norm > DEPENDENCE_TOLERANCE:
                basis = np.vstack([basis, residual / residual_norm])
                selected_terms.append(name)
        return selected_terms

    def scaling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's row-weighted mean and population stddev; a zero stddev becomes 1."""
        means = np.average(self.terms, axis=0, weights=self.counts)
        stddevs = np.sqrt(
            np.average((self.terms - means) ** 2, axis=0, weights=self.counts)
        )
        return means, np.where(stddevs < _NOISE_TOLERANCE, 1.0, stddevs)

    def ridge(self, alpha: float, margin: float | None = None) -> CalendarTrend:
        """Fit ridge on the standardised independent terms. An infinite alpha gives the mean.

        If ``margin`` is set, the trend is clipped to its fitted range, extended by that margin.
        """
        if not len(self.counts):
            return CalendarTrend(None, {})
        target_mean = float(np.average(self.means, weights=self.counts))
        names = [name for name in self.independent_terms() if name != "const"]
        if math.isinf(alpha) or not names:
            return CalendarTrend(target_mean, {})
        indices = [list(TERMS).index(name) for name in names]
        term_means, stddevs = (stats[indices] for stats in self.scaling())
        scaled = (self.terms[:, indices] - term_means) / stddevs
        sqrt_counts = np.sqrt(self.counts)
        design = np.vstack(
            [scaled * sqrt_counts[:, None], math.sqrt(alpha) * np.eye(len(indices))]
        )
        targets = np.append(
            (self.means - target_mean) * sqrt_counts, np.zeros(len(indices))
        )
        coefficients = np.linalg.lstsq(design, targets)[0]
        fitted = (target_mean + scaled @ coefficients).tolist()
        weights = coefficients / stddevs
        return CalendarTrend(
            intercept=float(target_mean - weights @ term_means),
            weights=dict(zip(names, weights.tolist())),
            bounds=(
                None if margin is None else [min(fitted) - margin, max(fitted) + margin]
            ),
        )


def summarise_months(df: DataFrame, values: Sequence[Column]) -> list[MonthlySummary]:
    """Aggregate each value by month in one pass, on a shared calendar from the earliest month."""
    aggregates = (F.array(F.count(value), F.avg(value)) for value in values)
    monthly = sorted(df.groupBy(month_start()).agg(*aggregates).collect())
    if not monthly:
        return [
            MonthlySummary(None, np.zeros((0, len(TERMS))), *np.zeros((2, 0)))
        ] * len(values)
    first_month = monthly[0][0]
    calendar = calendar_table(df.sparkSession, first_month).toArrow().to_pandas()
    terms = (
        calendar.set_index("month_start").loc[[row[0] for row in monthly]].to_numpy()
    )
    stats_by_value = np.array([row[1:] for row in monthly], float).transpose(1, 2, 0)
    return [
        MonthlySummary(
            first_month, terms[counts > 0], counts[counts > 0], means[counts > 0]
        )
        for counts, means in stats_by_value
    ]


def training_months(df: DataFrame) -> MonthlySummary:
    """Return a monthly summary that counts every row, regardless of price."""
    return summarise_months(df, [F.lit(0.0)])[0]


@dataclass
class CalendarTerms(Fitted):
    """Adds standardised calendar terms to a DataFrame with a ``month_start`` column."""

    first_month: date | None
    scaling: dict[str, Sequence[float]]

    def unscaled(self, df: DataFrame) -> DataFrame:
        """Add the calendar terms without standardising them."""
        return join_calendar(
            df, self.first_month, {name: F.col(name) for name in self.scaling}
        )

    def scaled_columns(self) -> dict[str, Column]:
        """Return the expressions that standardise the unscaled terms."""
        return {
            name: F.expr(f"({name} - {double_sql(mean)}) / {double_sql(stddev)}")
            for name, (mean, stddev) in self.scaling.items()
        }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return join_calendar(dataset, self.first_month, self.scaled_columns())


@dataclass
class CalendarScaler(Learner):
    """Fits the calendar's first month and the term scaling, weighting months by row count."""

    drop_dependent: bool = True

    def _fit(self, dataset: DataFrame) -> CalendarTerms:
        summary = training_months(dataset)
        names = summary.independent_terms() if self.drop_dependent else list(TERMS)
        if summary.first_month is None:
            return CalendarTerms(None, dict.fromkeys(names, (0.0, 1.0)))
        scaling = dict(zip(TERMS, np.transpose(summary.scaling()).tolist()))
        return CalendarTerms(
            summary.first_month, {name: scaling[name] for name in names}
        )


@dataclass
class CalendarRidgeModel(Fitted):
    """Adds a ``prediction`` column with the trend value for the sale month."""

    first_month: date | None
    trend: CalendarTrend

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dated_df = dataset.withColumn("month_start", month_start())
        return join_calendar(
            dated_df, self.first_month, {"prediction": self.trend.column()}
        )


@dataclass
class CalendarRidge(Learner):
    """Standalone estimator for a ridge regression of ``label`` on the calendar terms."""

    alpha: float

    def _fit(self, dataset: DataFrame) -> CalendarRidgeModel:
        [summary] = summarise_months(dataset, [F.col("label")])
        return CalendarRidgeModel(summary.first_month, summary.ridge(self.alpha))
