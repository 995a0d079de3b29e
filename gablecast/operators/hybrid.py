"""Hybrids of a ridge calendar trend and boosted residual trees, alone or as an ensemble.

Trees cannot extrapolate a rising market beyond the training period, and a trend ignores property
attributes. The trend is therefore fitted to ln(1 + price) first, and the trees are trained on its
residuals using all other features.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from datetime import date
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.calendar import TERMS, join_calendar
from gablecast.functions.dates import month_start
from gablecast.functions.numeric import array_mean, constant, is_finite
from gablecast.operators.boosting import (
    BoostingTask,
    Census,
    Forest,
    TreeSettings,
    fit_forests,
    held_out_errors,
    predictions,
)
from gablecast.operators.encode import TableEncoder, TableEncoding
from gablecast.operators.features import SearchedFeatures
from gablecast.operators.matrices import Bundles, Feature, FeatureMatrix, bundle
from gablecast.operators.splits import ALL_ROWS, Scope
from gablecast.operators.stages import Fitted, Learner
from gablecast.operators.trend import CalendarTrend, MonthlySummary, summarise_months
from gablecast.session import run_concurrently
from gablecast.sources.tables import create_small_df

# Predictions are clipped between one penny and an upper bound that keeps sums from overflowing.
LOG_PRICE_RANGE = (math.log1p(0.01), math.log(1e300))

_RESIDUAL_COLUMN = "_residual"
_NUMERIC_ARRAY_COLUMN = "_numbers"


@dataclass(frozen=True)
class HybridSettings:
    """Trend and tree hyperparameters. An infinite ridge penalty gives a trees-only model.

    The trend is a degree-12 polynomial, which diverges within years of the last training month. For
    such horizons, ``trend_leeway`` clips the log trend to within that margin of its training range:
    0.4 allows about 50% above the most expensive month.
    """

    ridge_alpha: float = 0.1
    trees: TreeSettings = TreeSettings()
    trend_leeway: float | None = None

    def __post_init__(self) -> None:
        if not self.ridge_alpha >= 0:
            raise ValueError(f"settings out of range: ridge_alpha={self.ridge_alpha}")
        if not (self.trend_leeway is None or self.trend_leeway >= 0):
            raise ValueError(f"settings out of range: trend_leeway={self.trend_leeway}")

    def override(self, **overrides: Any) -> "HybridSettings":
        """Return a copy with the given overrides. Raise ``ValueError`` for unknown settings."""
        trend_keys = ("ridge_alpha", "trend_leeway")
        known = [*trend_keys, *(setting.name for setting in fields(TreeSettings))]
        unknown = [name for name in overrides if name not in known]
        if unknown:
            raise ValueError(
                f"no such setting: {', '.join(unknown)}; choose from {known}"
            )
        trend_overrides = {
            name: overrides.pop(name) for name in trend_keys if name in overrides
        }
        return replace(self, **trend_overrides, trees=replace(self.trees, **overrides))


# Tuned hyperparameters for the forecast models.
TUNED_SETTINGS = {
    "ridge_alpha": 0.1,
    "max_trees": 2500,
    "max_depth": 7,
    "learning_rate": 0.0884,
    "row_share": 0.91,
    "column_share": 0.86,
    "l1_penalty": 4.23,
    "l2_penalty": 0.009,
}
COMPACT = HybridSettings().override(**TUNED_SETTINGS)
DEEP = COMPACT.override(max_leaves=None, min_leaf_rows=1, seed=43)
ENSEMBLE_MEMBERS = {"compact": COMPACT, "deep": DEEP}


@dataclass
class EnsembleMember:
    """A hybrid fitted on the rows in ``scope``, using the settings identified by ``name``."""

    name: str
    scope: Scope
    settings: HybridSettings
    trend_column: str
    forest: Forest


@dataclass
class HybridInputs(Fitted):
    """Adds a column for each of the ``trends``, plus all inputs to the trees.

    The hundreds of searched feature combinations are computed inside tasks, never as columns. All
    other inputs are also packed into ``bundles``, and only those are carried through the lookup
    joins to the trees.
    """

    first_month: date | None
    trends: dict[str, CalendarTrend]
    encoding: TableEncoding
    searched: SearchedFeatures | None

    def features(self, scope: Scope) -> list[Feature]:
        """Return the features used to train the trees for ``scope``."""
        return [*self.encoding.features(scope), *self._combinations]

    @property
    def bundles(self) -> Bundles:
        """One bundle per string column, plus one for all numeric columns that need no lookup."""
        numeric = [
            *self.encoding.plain_columns,
            *self.encoding.bins.columns,
            *self._combinations,
        ]
        return {
            _NUMERIC_ARRAY_COLUMN: FeatureMatrix(numeric).sources,
            **self.encoding.bundles,
        }

    @property
    def _combinations(self) -> Sequence[Feature]:
        return self.searched.recipe.combinations if self.searched else []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trend_cols = {name: trend.column() for name, trend in self.trends.items()}
        df = self.encoding.bins.transform(
            dataset.withColumn("month_start", month_start())
        )
        df = self.searched.ingredients(df) if self.searched else df
        trend_df = join_calendar(df, self.first_month, trend_cols)
        numeric_array = bundle(self.bundles[_NUMERIC_ARRAY_COLUMN])
        return self.encoding.with_bundles(
            trend_df.withColumn(_NUMERIC_ARRAY_COLUMN, numeric_array)
        )


@dataclass
class HybridModel(Fitted):
    """Combines fitted encoders and ensemble members into a single model.

    Adds ``members``, an array with the ``model``, ``fold``, ``trend_log``, ``residual_log``,
    ``trend_price`` and ``price`` of every member, and ``prediction``, the mean of their prices.
    Other columns are preserved, with string columns encoded if the model was fitted without folds.
    """

    inputs: HybridInputs
    members: Sequence[EnsembleMember]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the number of trees and features used by each member."""
        rows = [
            (m.name, m.scope.held_out_fold, len(m.forest.trees), len(m.forest.features))
            for m in self.members
        ]
        return create_small_df(
            spark, rows, "model string, fold int, trees int, features_used int"
        )

    def out_of_fold(self, dataset: DataFrame) -> DataFrame:
        """Like ``transform``, but score each row only with members that held out its ``fold``."""
        folds = [member.scope.held_out_fold for member in self.members]
        return self._price(dataset, out_of_fold_members(self._components()), folds)

    def transform_with(self, dataset: DataFrame, **columns: Column) -> DataFrame:
        """Like ``transform``, but also add ``columns`` derived from the tree inputs."""
        return self._price(dataset, self._components(), **columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.transform_with(dataset)

    def _components(self) -> Column:
        arrays = {
            "model": constant(
                [member.name for member in self.members], "array<string>"
            ),
            "fold": constant(
                [member.scope.held_out_fold for member in self.members], "array<int>"
            ),
            "trend_log": F.array(*(member.trend_column for member in self.members)),
            "residual_log": F.col("_residuals"),
        }
        return F.arrays_zip(*(values.alias(name) for name, values in arrays.items()))

    def _price(
        self,
        rows: DataFrame,
        components: Column,
        folds: Sequence[int | None] | None = None,
        **extra_cols: Column,
    ) -> DataFrame:
        early_stop_scopes = {member.scope.without_watched() for member in self.members}
        encoded_cols = self.inputs.encoding.encoded_columns
        temp_cols = (
            scope.column(name) for scope in early_stop_scopes for name in encoded_cols
        )
        forests = [member.forest for member in self.members]
        bundles = self.inputs.bundles
        return (
            self.inputs.transform(rows)
            .withColumns(extra_cols)
            .withColumn("_residuals", predictions(forests, folds, bundles))
            .withColumn("members", F.transform(components, _add_price_fields))
            .withColumn("prediction", mean_price(F.col("members")))
            .drop("_residuals", *self.inputs.trends, *temp_cols, *bundles)
        )


def _add_price_fields(entry: Column) -> Column:
    trend = entry["trend_log"]
    lower, upper = LOG_PRICE_RANGE
    residual = F.least(F.greatest(entry["residual_log"], lower - trend), upper - trend)
    return (
        entry.withField("residual_log", residual)
        .withField("trend_price", log_to_price(trend))
        .withField("price", log_to_price(trend + residual))
    )


def log_to_price(log_price: Column) -> Column:
    """Return exp(log_price) - 1, clipped to a finite, positive range. Nulls are preserved."""
    lower, upper = LOG_PRICE_RANGE
    too_low = log_price < lower
    too_high = log_price > upper
    return F.expm1(F.when(too_low, lower).when(too_high, upper).otherwise(log_price))


def mean_price(members: Column) -> Column:
    """Return the arithmetic mean of the members' prices (not their log prices)."""
    return array_mean(members["price"])


def out_of_fold_members(members: Column) -> Column:
    """Return the members that held out the row's ``fold`` during training."""
    return F.filter(members, lambda entry: entry["fold"] == F.col("fold"))


def get_member(name: str) -> Column:
    """Return the ``members`` entry for the named settings, assuming one match per row."""
    return F.get(F.filter("members", lambda entry: entry["model"] == name), 0)


@dataclass
class PreparedTraining:
    """Training rows, fitted encoders and monthly aggregates, reusable across hybrid settings."""

    rows: DataFrame
    row_count: int
    scopes: Sequence[Scope]
    months: Sequence[MonthlySummary]
    inputs: HybridInputs

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        scopes: Sequence[Scope],
        searched: SearchedFeatures | None = None,
    ) -> "PreparedTraining":
        """Fit encoders and compute monthly aggregates for each scope, using only its own rows.

        Every row must have a non-negative price. The same pass also fits encoders that exclude the
        validation prices used for early stopping.
        """
        encoder = TableEncoder(
            list(TERMS), [*scopes, *(s.without_watched() for s in scopes)]
        )
        log_prices = [scope.only(F.log1p("price")) for scope in (*ALL_ROWS, *scopes)]
        encoding, (overall, *scope_summaries) = run_concurrently(
            rows.sparkSession,
            lambda: encoder.fit(rows),
            lambda: summarise_months(rows, log_prices),
        )
        inputs = HybridInputs(overall.first_month, {}, encoding, searched)
        return cls(rows, int(overall.counts.sum()), scopes, scope_summaries, inputs)

    def fit(self, settings: Mapping[str, HybridSettings]) -> HybridModel:
        """Fit one hybrid per combination of scope and settings, sharing the same Spark jobs."""
        if not settings:
            raise ValueError("a model needs at least one member")
        specs = [
            (name, s, config) for s in self.scopes for name, config in settings.items()
        ]
        inputs, train_df, tasks = self._with_trends([spec[1:] for spec in specs])
        members = [
            EnsembleMember(*spec, task.label.removesuffix(_RESIDUAL_COLUMN), forest)
            for spec, task, forest in zip(specs, tasks, fit_forests(train_df, tasks))
        ]
        return HybridModel(inputs, members)

    def held_out_errors(
        self, candidates: Sequence[HybridSettings], at_once: int
    ) -> Iterator[tuple[int, list[float]]]:
        """Yield each candidate's index and its held-out mean absolute price error per scope.

        Trains ``at_once`` candidates concurrently and yields each as soon as its last hybrid
        finishes. Errors are aggregated during training, so no model is assembled, stored or run.
        """
        lower, upper = LOG_PRICE_RANGE

        def compute_abs_errors(prices: np.ndarray, residuals: np.ndarray) -> np.ndarray:
            return np.abs(
                np.expm1((np.log1p(prices) - residuals).clip(lower, upper)) - prices
            )

        n_scopes = len(self.scopes)
        errors = defaultdict(dict)
        _, df, tasks = self._with_trends(
            [(s, c) for c in candidates for s in self.scopes]
        )
        for idx, mae in held_out_errors(
            df, tasks, "price", compute_abs_errors, at_once * n_scopes
        ):
            candidate_idx, scope_idx = divmod(idx, n_scopes)
            errors[candidate_idx][scope_idx] = mae
            if len(errors[candidate_idx]) == n_scopes:
                yield candidate_idx, [errors[candidate_idx][i] for i in range(n_scopes)]

    def _with_trends(
        self, specs: Sequence[tuple[Scope, HybridSettings]]
    ) -> tuple[HybridInputs, DataFrame, list[BoostingTask]]:
        """Fit the trends and return the inputs, rows with residual labels, and boosting tasks."""
        trend_configs = list(
            dict.fromkeys((s.ridge_alpha, s.trend_leeway) for _, s in specs)
        )
        trends, labels, tasks, bundles = {}, {}, [], self.inputs.bundles
        for scope, config in specs:
            trend_config = config.ridge_alpha, config.trend_leeway
            trend_col = scope.column(f"_trend_{trend_configs.index(trend_config)}")
            label = trend_col + _RESIDUAL_COLUMN
            holdout = f"{trend_col}_held_out"
            if trend_col not in trends:
                trends[trend_col] = self.months[self.scopes.index(scope)].ridge(
                    *trend_config
                )
                residual = F.log1p("price") - F.col(trend_col)
                labels[label] = scope.only(residual)
                labels[holdout] = F.when(labels[label].isNull(), residual)
            features, val_features = map(
                self.inputs.features, (scope, scope.without_watched())
            )
            tasks.append(
                BoostingTask(
                    features, label, config.trees, val_features, holdout, bundles
                )
            )
        inputs = replace(self.inputs, trends=trends)
        census = self._census(inputs, labels)
        tasks = [replace(task, census=census) for task in tasks]
        return inputs, inputs.transform(self.rows).withColumns(labels), tasks

    def _census(self, inputs: HybridInputs, labels: dict[str, Column]) -> Census | None:
        """Reuse the target encoder's row counts, if it exists and every row has a finite price."""
        target_encoder = inputs.encoding.means
        n_rows, n_priced = self.rows.agg(
            F.count("*"), F.count_if(is_finite("price"))
        ).first()
        if target_encoder is None or n_priced < n_rows:
            return None
        other_encoders = [
            enc for enc in inputs.encoding.encoders if enc is not target_encoder
        ]
        base_inputs = replace(
            inputs, encoding=replace(inputs.encoding, encoders=other_encoders)
        )
        labelled_df = base_inputs.transform(self.rows).withColumns(labels)
        return Census(
            labelled_df, target_encoder.bundles, target_encoder.tallies(n_rows)
        )


@dataclass
class HybridRegressor(Learner):
    """Fits encoders and one hybrid per combination of named settings and scope.

    A single configuration on all rows gives a standalone model, and several give a voting ensemble.
    With ``out_of_fold_scopes()`` they form a k-fold ensemble whose encoders are refitted per fold.
    The trees use every numeric or string column as a feature, except the calendar terms and those
    returned by ``get_non_feature_columns``.
    """

    settings: Mapping[str, HybridSettings]
    scopes: Sequence[Scope] = ALL_ROWS
    searched: SearchedFeatures | None = None

    def _fit(self, dataset: DataFrame) -> HybridModel:
        return PreparedTraining.of(dataset, self.scopes, self.searched).fit(
            self.settings
        )
