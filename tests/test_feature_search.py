"""Tests for combination search against a sequential NumPy reference, and the full feature matrix."""

import numpy as np
import pandas as pd
import pytest

from gablecast.functions.arithmetic import all_combinations
from gablecast.operators import array_sums, combinations
from gablecast.operators.clusters import LocationClusterer
from gablecast.operators.combinations import CombinationSearch
from gablecast.plans import feature_search
from gablecast.sources.tables import unpriced_homes
from tests.comparing import to_pandas_by_id, read_finite_table
from tests.made_up import NAN, create_df, make_sale

ARITHMETIC_OPERATORS = {
    "*": np.multiply,
    "/": lambda a, b: a / (b + 1e-9),
    "-": np.subtract,
    "+": np.add,
}


def compute_candidate_values(candidate, pdf):
    values = ARITHMETIC_OPERATORS[candidate.op](
        pdf[candidate.left_col], pdf[candidate.right_col]
    )
    return values.where(np.isfinite(values))


def run_reference_feature_search(pdf, columns):
    """Map each accepted candidate to its price correlation, using the full correlation matrix."""
    candidates = {
        c: compute_candidate_values(c, pdf) for c in all_combinations(columns)
    }
    valid_candidates = {
        c: v for c, v in candidates.items() if v.notna().all() and v.std(ddof=0) >= 1e-9
    }
    non_null_cols = [name for name in columns if pdf[name].notna().all()]
    combined_pdf = pd.concat(
        [pdf[[*non_null_cols, "price"]], pd.DataFrame(valid_candidates)], axis=1
    )
    corr_matrix = combined_pdf.corr().fillna(0)
    accepted = {}
    for candidate in valid_candidates:
        corrs = corr_matrix[candidate]
        if (
            abs(corrs["price"]) >= 0.05
            and corrs[[*non_null_cols, *accepted]].abs().max() <= 0.95
        ):
            accepted[candidate] = corrs["price"]
    return accepted


def load_search_tables(data_dir):
    sales = read_finite_table(data_dir, "sold_homes").dropna(subset="price")
    medians = sales[list(feature_search.MEASURES)].median()
    for homes in (sales, read_finite_table(data_dir, "unpriced_homes").sort_index()):
        imputed = homes.fillna(medians).astype(
            {"sale_year": float, "sale_month": float}
        )
        yield imputed.assign(
            address_length=imputed.full_address.str.len(),
            rooms=imputed.bedrooms + imputed.living_rooms,
            lat_lon_product=imputed.latitude * imputed.longitude,
            lat_lon_ratio=(imputed.latitude / (imputed.longitude + 1e-9)).replace(
                np.inf, NAN
            ),
        )


def assert_recipe_matches(recipe_df, expected):
    rows = recipe_df.orderBy("recipe_no").collect()
    assert [row[:4] for row in rows] == [
        (recipe_no, c.left_col, c.right_col, c.op)
        for recipe_no, c in enumerate(expected, 1)
    ]
    assert [row.price_corr for row in rows] == pytest.approx(list(expected.values()))


def test_recipe_matches_reference_search(spark, data_dir):
    sales, _ = load_search_tables(data_dir)
    expected = run_reference_feature_search(sales, feature_search.BASE_COLUMNS)
    assert len(expected) > 10
    assert_recipe_matches(feature_search.combo_select(spark, data_dir), expected)


def test_recipe_is_unchanged_with_multiple_scans_and_shuffle_levels(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(combinations, "CANDIDATES_PER_SCAN", 20)
    monkeypatch.setattr(array_sums, "COLLECTED_CELLS", 0)
    monkeypatch.setattr(array_sums, "FAN_IN", 2)
    sales, _ = load_search_tables(small_dir)
    expected = run_reference_feature_search(sales, feature_search.BASE_COLUMNS)
    assert_recipe_matches(feature_search.combo_select(spark, small_dir), expected)


def test_quick_search_applies_selected_features_to_unpriced_homes(spark, data_dir):
    sales, homes = load_search_tables(data_dir)
    expected = list(run_reference_feature_search(sales, feature_search.CORE_COLUMNS))
    actual = to_pandas_by_id(feature_search.combo_search_quick(spark, data_dir))
    assert expected and len(actual) == len(expected) * len(homes)
    for recipe_no, candidate in enumerate(expected, 1):
        feature_pdf = actual[actual.recipe_no == recipe_no]
        assert set(feature_pdf.feature_name) == {candidate.name}
        assert np.allclose(
            feature_pdf.feature_value,
            compute_candidate_values(candidate, homes),
            equal_nan=True,
        )


def test_search_is_empty_for_single_column_missing_label_or_constant_label(spark):
    df = create_df(
        spark,
        [make_sale(n, bedrooms=float(n), bathrooms=float(n % 3)) for n in range(9)],
    )
    assert not CombinationSearch(["bedrooms"]).fit(df).combinations
    assert not CombinationSearch().fit(df.where("price IS NULL")).combinations
    assert not CombinationSearch().fit(df).combinations


def test_full_search_uses_every_feature_group(spark, small_dir):
    recipe = feature_search.combo_search_full(spark, small_dir).toPandas()
    assert sorted(recipe.recipe_no) == list(range(1, len(recipe) + 1))
    assert recipe.price_corr.abs().min() >= 0.05
    used_cols = {*recipe.left_col, *recipe.right_col}
    assert {
        "trend_2",
        "geo_cluster_fine",
        "address_length",
        "rooms",
        "dist_to_heathrow",
    } <= used_cols
    assert not {"sale_id", "price"} & used_cols


def compute_squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_reference_kmeans_cost(points, k, rng):
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < k:
        sq_dists = compute_squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, points[rng.choice(len(points), p=sq_dists / sq_dists.sum())]]
        )
    for _ in range(20):
        cluster_ids = compute_squared_distances(points, centroids).argmin(axis=1)
        centroids = pd.DataFrame(points).groupby(cluster_ids).mean().to_numpy()
    return compute_squared_distances(points, centroids).min(axis=1).sum()


def test_no_empty_clusters_when_point_count_is_close_to_k(spark):
    df = create_df(spark, [make_sale(n, latitude=51 + 10.0**-n) for n in range(11)])
    model = LocationClusterer({"tight": 10}, starts=1).fit(df)
    assert set(to_pandas_by_id(model.transform(df)).geo_cluster_tight) == set(range(10))


def test_clustering_handles_few_or_no_valid_points(spark):
    df = create_df(
        spark,
        [
            make_sale(1),
            make_sale(2),
            make_sale(3, latitude=52.0),
            make_sale(4, longitude=NAN),
        ],
    )
    clusterer = LocationClusterer({"few": 5}, starts=2)
    cluster_ids = to_pandas_by_id(clusterer.fit(df).transform(df)).geo_cluster_few
    assert cluster_ids[1] == cluster_ids[2] != cluster_ids[3] and np.isnan(
        cluster_ids[4]
    )
    empty_model = clusterer.fit(df.where("sale_id = 4"))
    assert to_pandas_by_id(empty_model.transform(df)).geo_cluster_few.isna().all()
