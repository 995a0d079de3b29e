"""Tests for feature value counts and bin assignment."""

import numpy as np
import pytest

from gablecast.operators.boosting.edges import BELOW_ALL_VALUES, BinIndexer, ValueCounts

RNG = np.random.default_rng(3)
COLUMNS = {
    "none": np.zeros(0),
    "flag": np.array([0.0, 1.0]),
    "bell": RNG.normal(51.5, 0.1, 30_000),
    "long tails": RNG.standard_cauchy(30_000) ** 5,
    "tiny": np.arange(9) * 5e-324,
    "huge": np.array([-1.7e308, 1.7e308, -1.6e308, 1.6e308, 0.0]),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_bin_indexer_matches_searchsorted(name):
    all_edges = ValueCounts.of(COLUMNS[name]).cuts(255)
    boundary_values = [
        np.nextafter(all_edges, 0),
        np.nextafter(all_edges, np.inf),
        [np.nan, -BELOW_ALL_VALUES, -0.0],
    ]
    values = np.concatenate([COLUMNS[name], all_edges, *boundary_values])
    for edges in all_edges, all_edges[1:]:
        expected = np.searchsorted(edges, np.fmax(values, BELOW_ALL_VALUES))
        assert np.array_equal(BinIndexer(edges).bins(values), expected)


def test_bin_indexer_rarely_falls_back_to_binary_search(monkeypatch):
    values = COLUMNS["bell"]
    searched = []
    searchsorted = np.searchsorted
    indexer = BinIndexer(ValueCounts.of(values).cuts(127))
    monkeypatch.setattr(
        np, "searchsorted", lambda a, v: searched.extend(v) or searchsorted(a, v)
    )
    indexer.bins(values)
    assert len(searched) < len(values) / 10


@pytest.mark.parametrize("name", ["flag", "bell", "long tails"])
def test_dropping_bits_before_merge_preserves_counts(name):
    first_half, second_half = np.array_split(COLUMNS[name], 2)
    partial_counts = ValueCounts.of(first_half)
    expected = ValueCounts.of(COLUMNS[name])
    actual = partial_counts + ValueCounts.of(second_half, partial_counts.dropped_bits)
    assert actual.dropped_bits == expected.dropped_bits
    assert np.array_equal(
        [actual.cells, actual.counts], [expected.cells, expected.counts]
    )
