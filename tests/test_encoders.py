"""Tests for imputation, binning and encoding, including out-of-fold fits and salted joins."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gablecast.functions.numeric import finite_or_null
from gablecast.operators import lookups
from gablecast.operators.binning import EqualWidthBinner
from gablecast.operators.encode import (
    RATING_ORDER,
    OrdinalEncoder,
    TableEncoder,
    TargetEncoder,
)
from gablecast.operators.impute import Imputer, RegressionImputer, TypeImputer
from gablecast.operators.splits import with_folds, out_of_fold_scopes
from gablecast.plans import encoding, quality
from gablecast.sources.tables import training_sales
from tests.comparing import (
    assert_matches_expected_sql,
    to_pandas_by_id,
    read_finite_table,
    read_usable_sales,
)
from tests.made_up import NAN, create_df, make_sale


def table(spark, **columns):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return create_df(
        spark, [make_sale(sale_id, **row) for sale_id, row in enumerate(rows)]
    )


def column(df, name):
    return [row[name] for row in df.orderBy("sale_id").collect()]


def test_imputes_median_for_numbers_and_smallest_mode_for_strings(spark):
    df = table(
        spark,
        bedrooms=[1, 2, 3, 4, NAN],
        tenure=["b", "a", "b", "a", None],
        outcode=[None] * 5,
    )
    model = TypeImputer(["bedrooms", "tenure", "outcode"]).fit(df)
    assert model.values == {"bedrooms": 2.5, "tenure": "a", "outcode": None}
    assert column(model.transform(df), "bedrooms") == [1, 2, 3, 4, 2.5]


def test_imputer_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="unknown strategy"):
        Imputer({"bedrooms": "maximum"}).fit(table(spark, bedrooms=[1]))


def test_ridge_imputation_is_regularized_and_requires_floor_area(spark):
    df = table(spark, floor_area_sqm=[1, 2, 3, 5, NAN], bedrooms=[1, 2, 3, None, None])
    imputed_df = RegressionImputer(["bedrooms"]).fit(df).transform(df)
    assert column(imputed_df, "bedrooms") == pytest.approx([1, 2, 3, 4, None])


def test_unseen_category_falls_back_to_mean_of_category_means(spark):
    train_df = table(
        spark, tenure=[*"aaabc", None], price=[100, 200, 300, 1000, NAN, 7]
    )
    encoded_df = (
        TargetEncoder(["tenure"])
        .fit(train_df)
        .transform(table(spark, tenure=[*"abcz", None]))
    )
    assert column(encoded_df, "tenure") == [200, 1000, 600, 600, 600]


def test_nonstandard_training_ratings_are_ordered_after_standard_ratings(spark):
    model = OrdinalEncoder(["energy_rating"], RATING_ORDER).fit(
        table(spark, energy_rating="xAX")
    )
    encoded_df = model.transform(table(spark, energy_rating=[*"GAXxZ", None]))
    assert column(encoded_df, "energy_rating") == [0, 6, 7, 8, -1, -1]


@pytest.mark.parametrize(
    ("train", "values", "expected"),
    [
        ([0, 10], [-1, -0.005, 1, 1.5, 10, 11, NAN], [None, 0, 0, 1, 9, None, None]),
        ([0, 0], [-0.0011, -0.001, 0, 0.001], [None, 0, 4, 9]),
        ([None, NAN], [1], [None]),
    ],
)
def test_equal_width_bins_are_closed_on_the_right(spark, train, values, expected):
    model = EqualWidthBinner().fit(table(spark, latitude=train))
    assert (
        column(model.transform(table(spark, latitude=values)), "latitude_bin")
        == expected
    )


def test_out_of_fold_encodings_match_refit_without_the_fold(spark, data_dir):
    actual = to_pandas_by_id(encoding.oof_target_encode(spark, data_dir))
    sales = read_usable_sales(data_dir).loc[actual.index].assign(fold=actual.fold)
    for name, crossed_col in {
        "outcode_proptype": "property_type",
        "outcode_tenure": "tenure",
    }.items():
        sales[name] = (
            sales.outcode.fillna("nan") + "_" + sales[crossed_col].fillna("nan")
        )
    assert len(actual) == len(read_usable_sales(data_dir))
    for fold, holdout in sales.groupby("fold"):
        for name in ("outcode", "postcode", "outcode_proptype", "outcode_tenure"):
            means = sales[sales.fold != fold].groupby(name).price.mean()
            expected = holdout[name].map(means).fillna(means.mean())
            assert np.allclose(actual.loc[holdout.index, f"{name}_enc"], expected)


def test_jointly_fitted_encoders_match_separately_fitted_encoders(spark, awkward_dir):
    sales_df = with_folds(finite_or_null(training_sales(spark, awkward_dir)), folds=2)
    rare_rating = F.when(F.col("sale_id") % 50 == 0, F.concat(F.lit("rare"), "sale_id"))
    sales_df = sales_df.withColumn(
        "energy_rating", rare_rating.otherwise(F.col("energy_rating"))
    )
    joint_model = TableEncoder(scopes=out_of_fold_scopes(2)).fit(sales_df)
    for scope in out_of_fold_scopes(2):
        fold_model = TableEncoder().fit(
            sales_df.where(F.col("fold") != scope.held_out_fold)
        )
        expected = to_pandas_by_id(fold_model.transform(sales_df))[
            fold_model.features()
        ]
        actual = to_pandas_by_id(joint_model.transform(sales_df))[
            joint_model.features(scope)
        ]
        pd.testing.assert_frame_equal(
            actual.set_axis(expected.columns, axis=1), expected
        )
    assert not {"sale_id", "price", "fold"} & set(joint_model.features())


@pytest.mark.parametrize("broadcast_bytes", [0, 5_000])
def test_lookups_above_broadcast_threshold_return_same_rows(
    spark, awkward_dir, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    encoded_df = encoding.target_encode(spark, awkward_dir)
    encoded_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert_matches_expected_sql(encoded_df, "target_encode", awkward_dir)


@pytest.mark.parametrize("hot_key", ["'0'", "'never sold'", "NULL"])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, monkeypatch, uncoalesced, hot_key
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    sales_df = spark.range(6000).selectExpr(
        "id AS sale_id", "string(id) AS street", "1D AS price"
    )
    skewed_df = sales_df.withColumn(
        "street", F.expr(f"if(sale_id < 4000, {hot_key}, street)")
    )
    encoded_df = TargetEncoder(["street"]).fit(sales_df).transform(skewed_df)
    partition_sizes = [
        row[1]
        for row in encoded_df.groupBy(F.spark_partition_id()).sum("street").collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2000


def test_estimated_cardinalities_are_within_tolerance(spark, medium_dir):
    sales = read_finite_table(medium_dir, "sold_homes")
    estimates_df = quality.approx_category_cardinality(spark, medium_dir)
    estimates = {row.feature: row for row in estimates_df.collect()}
    assert len(estimates) == 7
    for name in ("full_address", "postcode", "outcode"):
        assert estimates[name].filled_count == sales[name].count()
        assert estimates[name].distinct_estimate == pytest.approx(
            sales[name].nunique(), rel=0.03
        )
