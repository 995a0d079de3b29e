"""Test pruned centroid search and learned codebooks against brute-force product quantization."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gablecast.llm import queries
from gablecast.llm.frames import with_group_total
from gablecast.llm.vector_codes import (
    VectorCodes,
    select_pivots,
    nearest_entries,
    pivot_distances,
)
from gablecast.sources.tables import create_small_df
from tests.llm.made_up import add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def compute_squared_distances(subvectors, codebook):
    return np.square(subvectors[..., None, :] - codebook).sum(axis=-1)


def quantize_brute_force(vectors, num_subspaces, num_centroids):
    """Return the codebooks, codes and quantization errors. Vectors must be sorted by ID."""
    scaled = (
        np.floor(256 * np.array(vectors, float))
        .astype(int)
        .reshape(len(vectors), num_subspaces, -1)
    )
    codebooks = scaled[:num_centroids].swapaxes(0, 1).copy()
    for _ in range(2):
        codes = compute_squared_distances(scaled, codebooks).argmin(axis=2)
        for subspace in range(num_subspaces):
            for centroid_id in set(codes[:, subspace]):
                members = scaled[codes[:, subspace] == centroid_id, subspace]
                codebooks[subspace, centroid_id] = members.sum(axis=0) // len(members)
    distances = compute_squared_distances(scaled, codebooks)
    codes = [bytes(code) for code in distances.argmin(axis=2).tolist()]
    return codebooks, codes, distances.min(axis=2).sum(axis=1).tolist()


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 2**32), st.sampled_from([1, 3, 100, 2**27]), st.integers(1, 5))
def test_pruned_search_matches_brute_force_including_ties(seed, scale, dim):
    rng = np.random.default_rng(seed)
    points = rng.integers(-2, 3, (240, dim)) * scale + rng.integers(-1, 2, (240, dim))
    subvectors = points[:200]
    codebook = points[200:230]
    pivots = select_pivots(points[230:], 3)
    actual = nearest_entries(
        subvectors, pivot_distances(subvectors, pivots), codebook, pivots
    )
    assert np.array_equal(
        actual.entries, compute_squared_distances(subvectors, codebook).argmin(axis=1)
    )
    assert np.array_equal(
        actual.errors, compute_squared_distances(subvectors, codebook).min(axis=1)
    )


def test_quantization_handles_edge_case_vectors(spark):
    rng = np.random.default_rng(3)
    valid = [(n // 2, (rng.integers(-3, 3, 6) / 300).tolist(), None) for n in range(40)]
    valid = sorted(valid + valid[:3]) + [(None, [0.0] * 6, 1)]
    invalid = [
        (-n, [1.0] * 5 + [x], 1)
        for n, x in enumerate([None, np.nan, np.inf, -np.inf], 2)
    ]
    rows = [(-1, None, 1), *invalid, (-7, [], 1), (90, [1.0] * 50_000, 1), *valid]
    vectors = add_conflicting_columns(
        create_small_df(spark, rows, SCHEMA).repartition(3)
    )
    compressed = VectorCodes.of(vectors, parts=3, entries=8)
    codebooks, codes, errors = quantize_brute_force([row[1] for row in valid], 3, 8)
    assert np.array_equal(compressed.codebooks, codebooks)
    expected = [
        *zip((row[0] for row in valid), codes, errors),
        (-7, None, None),
        (90, None, None),
    ]
    assert Counter(row[:3] for row in compressed.codes.collect()) == Counter(expected)


def test_small_input_decodes_losslessly_with_zero_padding(spark):
    rows = [(1, [0.5, -0.25, 1.0], 0), (2, [0.0, 2.0, -1.0], 0)]
    compressed = VectorCodes.of(create_small_df(spark, rows, SCHEMA), parts=2)
    decoded = compressed.codes.select(
        "vec_id", compressed.decoded(F.col("code")), "error"
    )
    assert sorted(decoded.collect()) == [
        (n, [*vector, 0.0], 0) for n, vector, _ in rows
    ]


def test_returns_no_codes_without_valid_vectors(spark):
    for rows in [], [(1, None, None)]:
        assert VectorCodes.of(create_small_df(spark, rows, SCHEMA)).codes.count() == 0


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        VectorCodes.of(create_small_df(spark, [(1, [1e30] * 16, 0)], SCHEMA))


def test_group_total_groups_null_keys_and_returns_null_on_overflow(spark, uncoalesced):
    rows = [(n, None if n % 3 else 7, n) for n in range(300)] + [(0, 8, 2**62)] * 2
    df = create_small_df(spark, rows, "id long, key int, sum long")
    totals = with_group_total(df, "key", "sum", "total", F.col("id")).collect()
    assert Counter((row.key, row.total) for row in totals) == {
        (7, 14_850): 100,
        (None, 30_000): 200,
        (8, None): 2,
    }


def test_compressed_embeddings_query_matches_reference(spark, medium_dir):
    table = pd.read_parquet(f"{medium_dir}/embeddings.parquet").sort_values("vec_id")
    codebooks, codes, errors = quantize_brute_force(list(table.embedding), 16, 64)
    actual = (
        queries.compressed_embeddings(spark, medium_dir).orderBy("vec_id").toPandas()
    )
    assert (
        list(actual.code) == [code.hex() for code in codes]
        and list(actual.error) == errors
    )
    label_errors = table.assign(error=errors).groupby("label").error.transform("sum")
    assert list(actual.label_error) == list(label_errors)
    serialized = ",".join(str(value) for value in codebooks.ravel())
    assert set(actual.codebooks_sha256) == {sha256(serialized.encode()).hexdigest()}
    assert actual.evaluations.mean() < 16 * 64 / 10
