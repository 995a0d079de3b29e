"""Hybrid models and their jobs: holdout accuracy, target leakage and model persistence."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gablecast.functions.calendar import calendar_table
from gablecast.operators import hybrid
from gablecast.operators.hybrid import (
    COMPACT,
    ENSEMBLE_MEMBERS,
    PreparedTraining,
    get_member,
)
from gablecast.operators.price_model import PriceModel, PriceRegressor
from gablecast.operators.splits import ALL_ROWS, is_early_stopping_row, with_folds
from gablecast.operators.trend import summarise_months
from gablecast.plans import error_map
from gablecast.schemas import HOME_SCHEMA
from gablecast.sources.tables import (
    read_table,
    sold_homes,
    training_sales,
    unpriced_homes,
)
from gablecast.streaming.scoring import stream_score_homes
from tests.comparing import to_pandas_by_id, read_finite_table, read_usable_sales
from tests.made_up import create_df, make_sale

SMALL_ENSEMBLE = {
    name: settings.override(max_trees=6) for name, settings in ENSEMBLE_MEMBERS.items()
}
MEDIUM_ENSEMBLE = {
    name: settings.override(max_trees=40) for name, settings in ENSEMBLE_MEMBERS.items()
}


@pytest.fixture(scope="module")
def grown_forests():
    return {}


@pytest.fixture
def forecast_dir(medium_dir, grown_forests, monkeypatch):
    """Return the 20,000-sale data directory, caching forests for jobs that train on all of it."""
    fit_forests = hybrid.fit_forests

    def fit_forests_cached(df, tasks):
        if repr(tasks) not in grown_forests:
            grown_forests[repr(tasks)] = fit_forests(df, tasks)
        return grown_forests[repr(tasks)]

    monkeypatch.setattr(hybrid, "fit_forests", fit_forests_cached)
    return medium_dir


def compute_mae(predictions, prices):
    return abs(predictions - prices).mean()


def assert_valid_prices(predictions):
    assert (np.isfinite(predictions) & (predictions > 0)).all(axis=None)


def assert_plausible_prices(predictions, data_dir):
    """Assert that predictions are near the last year's median price and rise with floor area."""
    sales = read_usable_sales(data_dir)
    homes = read_finite_table(data_dir, "unpriced_homes")
    assert_valid_prices(predictions)
    assert (
        0.5 < predictions.median() / sales.price[sales.sale_year == 2023].median() < 2
    )
    assert np.log(predictions).corr(homes.floor_area_sqm) >= 0.5


def test_out_of_fold_predictions_have_no_target_leakage(spark, awkward_dir):
    def predict_out_of_fold(sales):
        model, train_df = PriceRegressor(SMALL_ENSEMBLE, folds=2).fit_with_rows(sales)
        return to_pandas_by_id(
            model.hybrid.out_of_fold(train_df).select("sale_id", "fold", "prediction")
        )

    sales = with_folds(training_sales(spark, awkward_dir), 2)
    perturbed_df = sales.withColumn(
        "price", F.expr("if(fold = 0, 3 * price + sale_id + 99, price)")
    )
    before = predict_out_of_fold(sales.drop("fold"))
    after = predict_out_of_fold(perturbed_df.drop("fold"))
    assert_valid_prices(before.prediction)
    assert (
        np.isclose(before.prediction, after.prediction, 1e-9) == (before.fold == 0)
    ).all()


def test_validation_prices_do_not_leak_into_early_stopping_encoders(spark):
    sales = create_df(spark, [make_sale(sale_id) for sale_id in range(60)])
    labeled_df = sales.withColumn(
        "price", F.when(is_early_stopping_row(), 1e9).otherwise(100.0)
    )
    training = PreparedTraining.of(labeled_df, ALL_ROWS)
    _, df, [task] = training._with_trends([(ALL_ROWS[0], COMPACT)])
    early_stopping_columns = dict(zip(task.features, task.watching_features))
    assert df.first()[early_stopping_columns["outcode"]] == 100 < df.first().outcode


def test_prediction_depends_only_on_input_row_and_saved_model(
    spark, small_dir, tmp_path
):
    PriceRegressor(SMALL_ENSEMBLE).fit(sold_homes(spark, small_dir)).save(
        f"{tmp_path}/model"
    )
    model = PriceModel.load(f"{tmp_path}/model")
    incomplete_home = {"sale_id": 3, "sale_year": 2100, "sale_month": 12}
    scored_df = model.transform(
        create_df(
            spark, [make_sale(1), make_sale(2), incomplete_home], "unpriced_homes"
        )
    )
    assert all(str(tmp_path) in path for path in scored_df.inputFiles())
    batch_preds = to_pandas_by_id(scored_df).prediction
    single_pred = to_pandas_by_id(
        model.transform(create_df(spark, [make_sale(9)], "unpriced_homes"))
    ).prediction
    assert batch_preds[1] == batch_preds[2] == single_pred[9]
    assert_valid_prices(batch_preds)


def test_trend_matches_ridge_unless_constrained_by_trend_leeway(spark, small_dir):
    sales = training_sales(spark, small_dir)
    settings = SMALL_ENSEMBLE["compact"]
    model = PriceRegressor(
        {"free": settings, "held": settings.override(trend_leeway=0.4)}
    ).fit(sales)
    homes = [make_sale(year, sale_year=year, sale_month=12) for year in (2026, 2100)]
    scored_df = model.transform(create_df(spark, homes, "unpriced_homes")).orderBy(
        "sale_id"
    )
    near_term, long_term = scored_df.select(
        get_member("free")["trend_log"], get_member("held")["price"]
    ).collect()
    [monthly_stats] = summarise_months(sales, [F.log1p("price")])
    month_df = calendar_table(spark, monthly_stats.first_month).where(
        "month_start = '2026-12-01'"
    )
    assert near_term[0] == pytest.approx(
        month_df.select(monthly_stats.ridge(0.1).column()).first()[0]
    )
    assert 10_000 < long_term[1] < 10_000_000


def test_error_map_reports_on_the_25_percent_holdout(spark, medium_dir):
    result = to_pandas_by_id(error_map.error_map_job(spark, medium_dir))
    sales = read_finite_table(medium_dir, "sold_homes")
    assert (
        0 <= np.ceil(sales.price.count() / 4) - len(result) <= (sales.price <= 0).sum()
    )
    holdout = sales.loc[result.index]
    assert result.property_type.equals(holdout.property_type)
    assert result.bathrooms.equals(holdout.bathrooms.fillna(sales.bathrooms.median()))
    districts = np.array(sorted(sales.outcode.dropna().unique()))
    assert (
        districts[result.outcode_code]
        == holdout.outcode.fillna(sales.outcode.mode()[0])
    ).all()
    assert np.allclose(
        result.error_pct, 100 * abs(result.prediction / result.price - 1)
    )
    linear_baseline = np.polyval(
        np.polyfit(result.time_numeric, result.price, 1), result.time_numeric
    )
    assert compute_mae(result.prediction, result.price) < 0.7 * compute_mae(
        linear_baseline, result.price
    )
