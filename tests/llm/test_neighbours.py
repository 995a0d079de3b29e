"""Test approximate nearest-neighbour search against a brute-force search."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from gablecast.llm import queries
from gablecast.llm.binary_codes import SubstringTables
from gablecast.llm.neighbours import HashIndex, filter_valid_vectors
from gablecast.sources.tables import create_small_df
from tests.llm.made_up import add_conflicting_columns


def create_vectors_df(spark, rows):
    return add_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )


@pytest.mark.parametrize("count", [3000, 70_000])
@pytest.mark.parametrize("radius", [0, 3, 9, 22, 64])
def test_probing_finds_exactly_the_codes_within_hamming_radius(count, radius):
    rng = np.random.default_rng(1)
    bit_flips = rng.random((count, 64)) < rng.random((count, 1)) / 2
    codes = np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ np.uint64(
        0x123456789ABCDEF
    )
    tables = SubstringTables(codes, radius)
    for code in codes[:20]:
        expected = np.flatnonzero(np.bitwise_count(codes ^ code) <= radius)
        assert np.array_equal(tables.within_radius(code), expected)


def test_nearest_embeddings_query_recall_and_scores(spark, medium_dir):
    table = pd.read_parquet(f"{medium_dir}/embeddings.parquet")
    vectors = np.stack(table.embedding).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = pd.DataFrame(vectors @ vectors.T, table.vec_id, table.vec_id)
    actual = queries.nearest_embeddings(spark, medium_dir).toPandas()
    hits = 0
    assert set(actual.query_id) == set(table.vec_id[table.vec_id % 50 == 0])
    for query_id, rows in actual.sort_values("rank").groupby("query_id"):
        assert (
            list(rows["rank"]) == [1, 2, 3, 4, 5] and rows.score.is_monotonic_decreasing
        )
        assert list(rows.score) == pytest.approx(
            list(cosines[query_id][rows.vec_id]), abs=1e-12
        )
        hits += rows.vec_id.isin(
            cosines[query_id].drop(query_id).nlargest(5).index
        ).sum()
    assert hits / len(actual) >= 0.9


def test_clustered_vectors_need_only_a_small_radius(spark):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(300, 96)), 10, 0) + rng.normal(
        0, 0.15, (3000, 96)
    )
    vectors = create_vectors_df(spark, list(enumerate(points.tolist())))
    index = HashIndex.build(vectors, 5)
    query_df = vectors.where("vec_id % 50 = 0")
    assert index.radius <= 12 and index.shards > 1
    assert index.measure_recall(query_df, 5) >= 0.9
    assert replace(index, radius=1).search(query_df, 5).count() == 60 * 5


def test_search_handles_edge_case_vectors_and_ties(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (9, [1e300, 0.0]),
        (7, [2.0]),
        (8, [-1e-300, 0.0]),
    ]
    rows += [(1, None), (2, []), (3, [0.0, -0.0]), (4, [1.0, None]), (None, [1.0, 0.0])]
    rows += [(5, [1.0, math.nan]), (6, [1.0, math.inf])]
    vectors = create_vectors_df(spark, rows)
    actual = (
        HashIndex.build(vectors, 5).search(vectors.where("vec_id < 7"), 5).collect()
    )
    assert sorted(map(tuple, actual)) == [
        (0, 1, 7, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 8, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors = create_vectors_df(spark, rows)
    assert HashIndex.build(vectors, 5).search(vectors, 5).count() == 0


def test_bucket_routing_limits_shuffle_and_matches_sharding_by_id(spark):
    rng, shuffle_counts = np.random.default_rng(3), []
    points = np.repeat(rng.normal(size=(200, 96)), 10, 0) + rng.normal(
        0, 0.01, (2000, 96)
    )
    for count in 1000, 2000:
        vectors = create_vectors_df(spark, list(enumerate(points[:count].tolist())))
        index = replace(HashIndex.build(vectors, 5), shards=count // 100, radius=2)
        shuffle_counts.append(
            index._by_bucket(index.vectors.where("vec_id % 4 = 0"), 2).count()
        )
    assert shuffle_counts[1] < 2.1 * shuffle_counts[0]

    skewed_df = create_vectors_df(
        spark, [(2000 + n // 2, points[0].tolist()) for n in range(1000)]
    )
    index = replace(index, vectors=filter_valid_vectors(vectors.union(skewed_df)))
    query_df = index.vectors.where("vec_id % 4 = 0")
    assert index._buckets_move_less(query_df, 2)
    shard_counts = (
        index._by_bucket(query_df.limit(0), 2).groupBy("shard").count().toPandas()
    )
    assert shard_counts["count"].max() < 2 * 3000 / index.shards
    by_id = replace(index, shards=2)._nearest(query_df.distinct(), 5, 2).collect()
    assert sorted(index._nearest(query_df.distinct(), 5, 2).collect()) == sorted(by_id)
    assert len(by_id) >= 0.9 * 5 * query_df.distinct().count()
