"""Feature correlations aggregated over groups of rows with equal values in shared columns."""

import numpy as np
import pyarrow as pa
import pytest

from gablecast.functions.arithmetic import all_combinations
from gablecast.operators import moments
from gablecast.operators.matrices import FeatureMatrix

COLUMNS = ["area", "month", "is_winter", "trend", "rooms"]
SHARED = ["month", "is_winter", "trend"]
FEATURES = [*COLUMNS, *all_combinations(COLUMNS)]


def homes(num_rows):
    rng = np.random.default_rng(3)
    month = rng.integers(1, 5, num_rows)
    rooms = rng.integers(0, 4, num_rows)
    return np.array(
        [rng.normal(80, 9, num_rows) + month, month, month == 1, month**6, rooms]
    )


@pytest.mark.parametrize("odd_area", [75.0, np.nan, 1e200])
def test_grouped_correlations_match_ungrouped(spark, odd_area):
    values = homes(20_000)
    values[1, :30] = np.arange(30) + 5
    values[0, np.flatnonzero(values[1] == 2)[-1]] = odd_area
    df = spark.createDataFrame(pa.table(list(values), COLUMNS))
    ungrouped, grouped = (
        moments.FeatureMoments(df, FEATURES, shared) for shared in ((), SHARED)
    )
    for args in (FEATURES[5:], COLUMNS), (FEATURES[20:], FEATURES, True):
        for actual, expected in zip(
            grouped.correlate(*args), ungrouped.correlate(*args)
        ):
            np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-11)


def test_multiples_of_shared_columns_are_not_evaluated_per_row(monkeypatch):
    evaluated_features = []
    original_evaluate = FeatureMatrix.work_out

    def evaluate_spy(matrix, sources, features):
        evaluated_features.extend(features)
        return original_evaluate(matrix, sources, features)

    monkeypatch.setattr(FeatureMatrix, "work_out", evaluate_spy)
    matrix = FeatureMatrix(FEATURES)
    totals = np.zeros((len(FEATURES), 4))
    accumulate = moments._make_group_accumulator(
        matrix, dict(enumerate(FEATURES)), [0], SHARED, None
    )
    accumulate(homes(2_000), np.zeros((len(FEATURES), 1)), totals)
    assert (totals[:, 0] == 2_000).all()
    base_features = [
        "1",
        "area",
        "rooms",
        "1 / rooms",
        *all_combinations(["area", "rooms"]),
    ]
    assert len(set(evaluated_features)) == len(base_features)
