"""Exact quantiles and ranks on both the small-table and large-table code paths."""

from fractions import Fraction

import numpy as np
import pytest

from gablecast.operators.binning import QuantileBinner
from gablecast.operators.quantiles import _row_bound, quantiles
from gablecast.plans import exploration
from gablecast.plans.catalog import all_queries
from tests.comparing import assert_matches_expected_sql, read_finite_table
from tests.made_up import INF, NAN


@pytest.fixture
def sliced(monkeypatch, uncoalesced):
    """Lower the size thresholds to force the large-table code path."""
    monkeypatch.setattr("gablecast.operators.ranking.ONE_TASK_ROWS", 0)
    monkeypatch.setattr("gablecast.operators.quantiles.SORTED_ROWS", 3)
    monkeypatch.setattr("gablecast.operators.quantiles.PARTS_PER_RANGE", 16)


@pytest.mark.parametrize("large", [False, True])
def test_quantiles_match_numpy_for_skewed_null_and_tiny_groups(spark, request, large):
    if large:
        request.getfixturevalue("sliced")
    rng = np.random.default_rng(1)
    groups = {
        "hot": [*rng.normal(size=2000).tolist(), *[0.25] * 1500],
        None: rng.integers(-3, 4, 101).astype(float).tolist(),
        "narrow": rng.normal(51.5, 1e-3, 900).tolist(),
        "extremes": [-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 3e300],
        "pair": [1.0, 2.0],
        "single": [-7.5],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [("hot", NAN), ("hot", None), ("gaps", INF)]
    probabilities = {f"at_{sixths}": Fraction(sixths, 6) for sixths in (0, 2, 3, 6)}
    result_df = quantiles(
        spark.createDataFrame(rows, "name string, x double"),
        "x",
        ["name"],
        probabilities,
    )
    results = {name: stats for name, *stats in result_df.collect()}
    assert set(results) == set(groups)
    for name, values in groups.items():
        expected = [
            len(values),
            np.mean(values),
            *np.quantile(values, [0, 1 / 3, 0.5, 1]),
        ]
        assert results[name] == pytest.approx(expected)


def test_row_bound_detects_large_tables_without_a_full_scan(spark, sliced):
    assert [_row_bound(spark.range(count)) for count in (0, 3, 4)] == [3, 3, INF]
    assert _row_bound(spark.range(10**15).filter("id % 7 > 0")) == INF


@pytest.mark.parametrize(
    "query",
    [
        "segment_prices",
        "price_box_by_type",
        "price_deciles",
        "label_encode",
        "encode_table",
    ],
)
def test_queries_match_expected_sql_on_the_large_table_path(
    spark, awkward_dir, sliced, query
):
    assert_matches_expected_sql(
        all_queries()[query](spark, awkward_dir), query, awkward_dir
    )


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([0.1 * i for i in range(31)], [0, *(i // 3 for i in range(30))]),
        ([5.0] * 8 + [6.0, 7.0, 8.0], [0] * 9 + [1, 2]),
        ([5.0, 5.0], [0, 0]),
    ],
)
def test_price_on_a_decile_edge_falls_in_the_lower_bin(spark, prices, expected):
    df = spark.createDataFrame([(price,) for price in prices], "price double")
    binned_df = QuantileBinner().fit(df).transform(df).orderBy("price")
    assert [row.price_bin for row in binned_df.collect()] == expected


def assert_within_rank_error(estimate, prices, probability, rank_error):
    assert (prices < estimate).sum() <= (probability + rank_error) * len(prices) + 1
    assert (prices <= estimate).sum() >= (probability - rank_error) * len(prices) - 1


def test_approx_deciles_are_within_rank_error(spark, medium_dir):
    prices = read_finite_table(medium_dir, "sold_homes").price.dropna()
    rows = exploration.approx_price_deciles(spark, medium_dir).collect()
    assert [row.pct for row in rows] == [10, 20, 30, 40, 50, 60, 70, 80, 90, 95]
    for row in rows:
        assert row.sale_count == len(prices)
        assert_within_rank_error(row.edge_price, prices, row.pct / 100, 0.001)


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    sales = (
        read_finite_table(data_dir, "sold_homes")
        .dropna(subset="price")
        .fillna({"outcode": "?"})
    )
    groups = dict(list(sales.groupby(["outcode", "sale_year"]).price))
    rows = exploration.approx_district_quartiles(spark, data_dir).fillna("?").collect()
    assert len(rows) == len(groups)
    for outcode, year, count, min_price, *quartiles, max_price in rows:
        prices = groups[outcode, year]
        assert (count, min_price, max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for estimate, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_within_rank_error(estimate, prices, probability, 0.01)
