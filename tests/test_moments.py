"""Tests for computing correlations of many derived features in a single scan."""

import numpy as np
import pyarrow as pa

from gablecast.operators import moments


def test_earlier_only_computes_lower_triangle_of_correlation_matrix(spark, monkeypatch):
    values = np.random.default_rng(9).normal(size=(30, 500))
    names = [f"x{n}" for n in range(30)]
    stats = moments.FeatureMoments(
        spark.createDataFrame(pa.table(list(values), names)), names
    )
    recorded_sums, original_sums = [], stats._sums
    monkeypatch.setattr(moments, "_FEATURES_AT_ONCE", 4)
    monkeypatch.setattr(
        stats,
        "_sums",
        lambda *args: recorded_sums.append(original_sums(*args)) or recorded_sums[-1],
    )
    stddevs, actual = stats.correlate(names[20:], names, earlier_only=True)
    expected = np.where(np.tri(30, k=-1), np.corrcoef(values), np.nan)[20:]
    assert np.allclose(actual, expected, equal_nan=True)
    assert np.allclose(stddevs, values[20:].std(axis=1))
    assert np.count_nonzero(recorded_sums[0][:, 3:]) < 30 * 30 / 3
