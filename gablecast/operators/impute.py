"""Missing-value imputation fitted on training data. NaN and infinities are treated as missing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablecast.functions.numeric import (
    finite,
    finite_or_null,
    floating_columns,
    numeric_columns,
)
from gablecast.operators.linear import LinearModel, Ridge, fit_linear_models
from gablecast.operators.quantiles import medians
from gablecast.operators.stages import Fitted, Learner
from gablecast.schemas import HOME_ATTRIBUTES
from gablecast.session import run_concurrently

# Room counts that are better imputed from floor area than with their mode.
ROOMS_BY_AREA = ("bathrooms", "bedrooms")


def modes(rows: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Compute the mode of each column in a single pass, breaking ties by smallest value."""
    cleaned_df = finite_or_null(rows.select(*columns))
    counts_df = cleaned_df.groupingSets([[name] for name in columns], *columns).agg(
        F.negative(F.count("*")).alias("_rarity")
    )
    mode_exprs = (
        F.min_by(name, F.when(F.isnotnull(name), F.struct("_rarity", name)))
        for name in columns
    )
    return dict(zip(columns, counts_df.agg(*mode_exprs).first()))


def means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the mean of each column, ignoring non-finite values."""
    return dict(
        zip(columns, rows.agg(*(F.avg(finite(name)) for name in columns)).first())
    )


STRATEGIES = {"mode": modes, "mean": means, "median": medians}


@dataclass
class ImputerModel(Fitted):
    """Imputes constant ``values`` first, then applies the linear models in ``lines`` to the result.

    For constant imputation, construct it directly: ``ImputerModel({"floor_area_sqm": 0.0})``.
    """

    values: dict[str, Any] = field(default_factory=dict)
    lines: dict[str, LinearModel] = field(default_factory=dict)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        float_cols = floating_columns(dataset)

        def impute(name: str, replacement: Column) -> Column:
            return F.coalesce(finite(name) if name in float_cols else name, replacement)

        constant_fills = {
            name: impute(name, F.lit(value)) for name, value in self.values.items()
        }
        model_fills = {
            name: impute(name, model.column()) for name, model in self.lines.items()
        }
        # A linear model's prediction is non-finite when its input is NaN or infinite.
        cleaned = {name: finite(name) for name in self.lines}
        for columns in filter(None, (constant_fills, model_fills, cleaned)):
            dataset = dataset.withColumns(columns)
        return dataset


@dataclass
class Imputer(Learner):
    """Computes each column's ``mode``, ``mean`` or exact ``median``, as set in ``strategies``."""

    strategies: Mapping[str, str]

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        columns_by_strategy: dict[str, list[str]] = {}
        for name, strategy in self.strategies.items():
            if strategy not in STRATEGIES:
                raise ValueError(
                    f"unknown strategy {strategy!r}; choose from {list(STRATEGIES)}"
                )
            columns_by_strategy.setdefault(strategy, []).append(name)
        jobs = [
            partial(STRATEGIES[strategy], dataset, columns)
            for strategy, columns in columns_by_strategy.items()
        ]
        fill_values = dict.fromkeys(self.strategies)
        for stats in run_concurrently(dataset.sparkSession, *jobs):
            fill_values.update(stats)
        return ImputerModel(fill_values)


@dataclass
class TypeImputer(Learner):
    """Imputes numeric columns with the median and all other columns with the mode."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        numeric_cols = numeric_columns(dataset)
        strategies = {
            name: "median" if name in numeric_cols else "mode" for name in self.columns
        }
        return Imputer(strategies).fit(dataset)


@dataclass
class RegressionImputer(Learner):
    """Fits a ridge regression of each column on ``feature``, using rows where both are present."""

    columns: Sequence[str] = ROOMS_BY_AREA
    feature: str = "floor_area_sqm"
    alpha: float = 1.0

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        regressions = [Ridge([self.feature], name, self.alpha) for name in self.columns]
        return ImputerModel(
            lines=dict(zip(self.columns, fit_linear_models(dataset, regressions)))
        )


@dataclass
class AttributeImputer(Learner):
    """Imputes all home attributes: room counts from the imputed floor area, the rest by mode."""

    def _fit(self, dataset: DataFrame) -> ImputerModel:
        by_mode = ImputerModel(
            modes(dataset, [c for c in HOME_ATTRIBUTES if c not in ROOMS_BY_AREA])
        )
        by_area = RegressionImputer().fit(by_mode.transform(dataset))
        return ImputerModel(by_mode.values, by_area.lines)
