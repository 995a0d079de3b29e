"""Search for non-redundant arithmetic features that correlate with the label.

The thousands of candidates are never materialized as columns. Each task computes them for its own
rows and emits only their sums and cross products, so a search of any size takes a few scans.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.arithmetic import (
    OPERATIONS,
    Combination,
    all_combinations,
    operation_sql,
)
from gablecast.functions.numeric import constant, is_finite, numeric_columns
from gablecast.operators.encode import get_non_feature_columns
from gablecast.operators.matrices import number_array
from gablecast.operators.moments import FeatureMoments
from gablecast.operators.stages import Fitted, Learner
from gablecast.sources.tables import create_small_df

# Candidate thresholds: minimum population standard deviation, minimum absolute correlation with
# the label, and maximum absolute correlation with any other feature.
MIN_DEVIATION = 1e-9
MIN_LABEL_CORRELATION = 0.05
MAX_FEATURE_CORRELATION = 0.95

# The number of candidates compared pairwise in one scan.
CANDIDATES_PER_SCAN = 768
# Size limit for a recipe, which is sent to every executor.
MAX_RECIPE_ENTRIES = 100_000


@dataclass(frozen=True)
class ScreeningResult:
    """A candidate's screening ``verdict``: ``invalid``, ``flat``, ``weak`` or ``kept``."""

    candidate: Combination
    verdict: str
    label_correlation: float | None
    repeats_a_column: bool


def _screen_candidates(
    moments: FeatureMoments, columns: Sequence[str], label: str
) -> list[ScreeningResult]:
    """Screen every combination of the columns independently, in one scan."""
    candidates = all_combinations(columns)
    stats = moments.correlate(candidates, [label, *columns])
    results = []
    for candidate, stddev, (label_corr, *column_corrs) in zip(candidates, *stats):
        if np.isnan(stddev) or stddev < MIN_DEVIATION:
            verdict = "invalid" if np.isnan(stddev) else "flat"
            results.append(ScreeningResult(candidate, verdict, None, False))
        else:
            verdict = "weak" if abs(label_corr) < MIN_LABEL_CORRELATION else "kept"
            results.append(
                ScreeningResult(
                    candidate, verdict, float(label_corr), _is_redundant(column_corrs)
                )
            )
    return results


def _is_redundant(correlations: Sequence[float]) -> bool:
    """Check for a correlation above the limit, ignoring NaNs from columns with missing values."""
    return bool((np.abs(correlations) > MAX_FEATURE_CORRELATION).any())


def _select_non_redundant(
    moments: FeatureMoments, candidates: list[ScreeningResult]
) -> list[ScreeningResult]:
    """Greedily accept candidates in order, skipping those redundant with an accepted one."""
    accepted: list[ScreeningResult] = []
    for start in range(0, len(candidates), CANDIDATES_PER_SCAN):
        batch = candidates[start : start + CANDIDATES_PER_SCAN]
        features = [result.candidate for result in accepted + batch]
        offset = len(accepted)
        _, correlations = moments.correlate(
            features[offset:], features, earlier_only=True
        )
        accepted_mask = np.arange(len(features)) < offset
        for index, (result, feature_corrs) in enumerate(
            zip(batch, correlations), offset
        ):
            if not _is_redundant(feature_corrs[accepted_mask]):
                accepted_mask[index] = True
                accepted.append(result)
    return accepted


@dataclass
class Recipe(Fitted):
    """Adds one column per accepted combination, named like ``bedrooms_*_latitude``."""

    combinations: Sequence[Combination]
    label_correlations: Sequence[float]

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the recipe in order of acceptance, in the schema that ``apply_recipe`` expects."""
        entries = enumerate(zip(self.combinations, self.label_correlations), 1)
        return create_small_df(
            spark,
            [
                (entry_id, *astuple(entry), correlation)
                for entry_id, (entry, correlation) in entries
            ],
            "entry_id long, left_col string, right_col string, op string, price_corr double",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {entry.name: entry.column() for entry in self.combinations}
        )


@dataclass
class CombinationSearch(Learner):
    """Fits a recipe on the rows with a finite label. The order of ``columns`` matters.

    Without ``columns`` all numeric features are combined; fewer than two give an empty recipe.
    The search is faster if ``shared`` lists columns whose values many rows share, such as month.
    """

    columns: Sequence[str] | None = None
    label: str = "price"
    shared: Sequence[str] = ()

    def screen(self, dataset: DataFrame) -> list[ScreeningResult]:
        """Screen each candidate independently and return the results in search order."""
        columns = self._columns(dataset)
        return _screen_candidates(self._moments(dataset, columns), columns, self.label)

    def _fit(self, dataset: DataFrame) -> Recipe:
        columns = self._columns(dataset)
        if len(columns) < 2:
            return Recipe([], [])
        moments = self._moments(dataset, columns)
        screened = _screen_candidates(moments, columns, self.label)
        accepted = _select_non_redundant(
            moments,
            [s for s in screened if s.verdict == "kept" and not s.repeats_a_column],
        )
        return Recipe(
            [s.candidate for s in accepted], [s.label_correlation for s in accepted]
        )

    def _columns(self, dataset: DataFrame) -> Sequence[str]:
        if self.columns is None:
            return numeric_columns(
                dataset, skip=[*get_non_feature_columns(dataset), self.label]
            )
        return self.columns

    def _moments(self, dataset: DataFrame, columns: Sequence[str]) -> FeatureMoments:
        features = [self.label, *columns, *all_combinations(columns)]
        shared_columns = [name for name in columns if name in self.shared]
        return FeatureMoments(
            dataset.filter(is_finite(self.label)), features, shared_columns
        )


def apply_recipe(homes: DataFrame, recipe_df: DataFrame) -> DataFrame:
    """Return ``feature_name`` and ``feature_value`` for each home and stored recipe entry.

    The value is null if the entry's operation is unknown or an operand is not a numeric feature.
    A recipe is just configuration, so it is inlined as a literal to avoid shuffling the homes.
    """
    entries = recipe_df.limit(MAX_RECIPE_ENTRIES + 1).collect()
    if len(entries) > MAX_RECIPE_ENTRIES:
        raise ValueError(f"a recipe may have at most {MAX_RECIPE_ENTRIES} entries")
    columns = numeric_columns(homes, skip=["sale_id"])
    column_indices = {name: index for index, name in enumerate(columns)}
    steps = [
        {
            "entry_id": entry.entry_id,
            "feature_name": Combination(entry.left_col, entry.right_col, entry.op).name,
            "op": entry.op,
            "first": column_indices.get(entry.left_col),
            "second": column_indices.get(entry.right_col),
        }
        for entry in entries
    ]
    step_type = "struct<entry_id: long, feature_name: string, op: string, first: int, second: int>"
    operands = ("get(numbers, first)", "get(numbers, second)")
    cases = " ".join(
        f"WHEN '{op}' THEN {operation_sql(*operands, op)}" for op in OPERATIONS
    )
    return (
        homes.select("sale_id", number_array(columns))
        .select("*", F.inline(constant(steps, f"array<{step_type}>")))
        .selectExpr(
            "sale_id",
            "entry_id",
            "feature_name",
            f"CASE op {cases} END AS feature_value",
        )
    )
