"""Samples, holdouts and folds: exact sizes, deterministic sampling and no shuffles."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gablecast.operators import splits
from gablecast.plans import error_map, sampling
from gablecast.plans.encoding import price_deciles
from tests.comparing import to_pandas_by_id, read_finite_table


def ids(spark, num_rows):
    return spark.range(num_rows).selectExpr("7 * id - 100 AS sale_id")


@pytest.mark.parametrize("count", [0, 1, 4, 5, 13, 5003])
def test_fold_and_holdout_sizes_are_exact(spark, count):
    rows = splits.with_holdout(splits.with_folds(ids(spark, count))).collect()
    sizes = Counter(row.fold for row in rows)
    assert [sizes[fold] for fold in range(5)] == [
        len(p) for p in np.array_split(range(count), 5)
    ]
    assert sum(row.held_out for row in rows) == math.ceil(count / 4)


def test_multi_pass_fold_assignment_matches_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(splits, "_BITS_PER_PASS", 2)
    folds_df = splits.with_folds(ids(spark, 1003)).orderBy(
        F.expr(splits.hash_sql(splits.SEED))
    )
    expected = np.repeat(range(5), [201, 201, 201, 200, 200]).tolist()
    assert [row.fold for row in folds_df.collect()] == expected


def test_folds_depend_on_seed_but_not_partitioning_or_row_order(spark):
    df = ids(spark, 500)
    shuffled_df = df.orderBy(F.desc("sale_id")).repartition(7)
    folds = to_pandas_by_id(splits.with_folds(df))
    assert folds.equals(to_pandas_by_id(splits.with_folds(shuffled_df)))
    assert not folds.equals(to_pandas_by_id(splits.with_folds(df, seed=43)))


def test_fold_assignment_does_not_shuffle(spark, small_dir, capsys):
    sampling.kfold_assign(spark, small_dir).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_sample_size_above_row_count_is_rejected_or_capped(spark):
    df = ids(spark, 10)
    assert [splits.sample_exact(df, size).count() for size in (0, 3, 10)] == [0, 3, 10]
    assert [splits.sample_at_most(df, size).count() for size in (3, 11)] == [3, 10]
    with pytest.raises(ValueError, match="11 rows from 10"):
        splits.sample_exact(df, 11)


def test_sampling_is_unbiased_across_years_and_districts(spark, medium_dir):
    sales = read_finite_table(medium_dir, "sold_homes")
    sample = to_pandas_by_id(sampling.sample_exact(spark, medium_dir))
    assert len(sample) == 10_000 and sample.index.is_unique
    masks_by_fraction = {
        1 / 2: sales.index.to_series().isin(sample.index),
        1 / 4: to_pandas_by_id(sampling.holdout_split(spark, medium_dir)).held_out,
        1 / 5: to_pandas_by_id(sampling.kfold_assign(spark, medium_dir)).fold == 3,
    }
    for fraction, mask in masks_by_fraction.items():
        for column in ("sale_year", "outcode"):
            groups = mask.groupby(sales[column])
            assert (
                abs(groups.sum() - fraction * groups.size())
                <= 3 * groups.size() ** 0.5 + 1
            ).all()


def test_stratified_folds_are_balanced_within_each_decile_and_overall(spark, data_dir):
    folds = to_pandas_by_id(sampling.stratified_kfold(spark, data_dir))
    assert folds.price_bin.equals(
        to_pandas_by_id(price_deciles(spark, data_dir)).price_bin
    )
    sizes = folds.groupby(["price_bin", "fold"]).size().unstack(fill_value=0)
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert sizes.sum().tolist() == [
        len(part) for part in np.array_split(folds.index, 5)
    ]


def test_map_view_caps_its_points_and_centres_on_them(spark, medium_dir):
    sales = read_finite_table(medium_dir, "sold_homes").query("price > 0")
    view = to_pandas_by_id(error_map.map_view_sample(spark, medium_dir))
    assert len(view) == 3000 and set(view.shown_count) == {3000}
    assert set(view.total_count) == {
        len(sales.dropna(subset=["latitude", "longitude"]))
    }
    assert set(view.property_type) == {"Flat", "Terraced", "Detached"}
    assert np.allclose(
        view[["center_lat", "center_lon"]], view[["latitude", "longitude"]].mean()
    )
    assert np.allclose(view.elevation_val**2, sales.price[view.index])


def test_map_view_returns_all_matches_below_cap_and_none_for_empty_filter(
    spark, awkward_dir
):
    sales = read_finite_table(awkward_dir, "sold_homes").dropna(
        subset=["latitude", "longitude"]
    )
    view = to_pandas_by_id(error_map.map_view_sample(spark, awkward_dir, ["Flat"]))
    assert list(view.index) == list(
        sales.query("price > 0 and property_type == 'Flat'").index
    )
    assert error_map.map_view_sample(spark, awkward_dir, []).isEmpty()
