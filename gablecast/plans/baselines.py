"""Fast, interpretable linear price models that serve as baselines for the hybrid models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.calendar import calendar_table
from gablecast.functions.dates import date_literal, days_since, month_start
from gablecast.operators import baseline
from gablecast.operators.features import month_range
from gablecast.operators.linear import Ridge
from gablecast.operators.members import LinearHybrid
from gablecast.operators.metrics import score_models
from gablecast.operators.template import deliver_prices
from gablecast.operators.trend import summarise_months
from gablecast.session import run_concurrently
from gablecast.sources.tables import (
    all_homes,
    priced_sales,
    read_table,
    training_sales,
    unpriced_homes,
)
from gablecast.workspace import new_folder


def district_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far above or below the market's log-price trend each district sells."""
    sales = training_sales(spark, data_dir)
    trend = baseline.fit_log_trend(sales)
    mean_residual = F.avg("residual")
    return (
        baseline.with_log_residual(sales, trend)
        .groupBy("outcode")
        .agg(
            F.count("*").alias("sale_count"),
            mean_residual.alias("mean_residual"),
            (100 * F.expm1(mean_residual)).alias("premium_pct"),
            F.lit(trend.weights["days"]).alias("trend_per_day"),
        )
    )


def linear_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on elapsed days and return the linear trend and mean residual per month."""
    sales = priced_sales(spark, data_dir)
    first_month, _ = month_range(sales)
    features_df = sales.withColumn("time_numeric", days_since(first_month))
    model = Ridge(["time_numeric"], "price").fit(features_df)
    return features_df.groupBy(month_start().alias("month_start"), "time_numeric").agg(
        F.count("*").alias("sale_count"),
        F.avg("price").alias("mean_price"),
        F.lit(model.weights["time_numeric"]).alias("slope"),
        F.lit(model.intercept).cast("double").alias("intercept"),
        model.column().alias("trend_price"),
        (F.avg("price") - model.column()).alias("mean_residual"),
    )


def ridge_calendar_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge calendar trend to log price and extrapolate it to the last month in the data."""
    sales = training_sales(spark, data_dir)
    [summary], (_, last_month) = run_concurrently(
        spark,
        lambda: summarise_months(sales, [F.log1p("price")]),
        lambda: month_range(all_homes(spark, data_dir)),
    )
    trend = summary.ridge(baseline.TREND_PENALTY).column()
    monthly_counts = sales.groupBy(month_start().alias("month_start")).count()
    date_bounds = map(date_literal, (summary.first_month, last_month))
    return (
        calendar_table(spark, summary.first_month)
        .filter(F.col("month_start").between(*date_bounds))
        .join(F.broadcast(monthly_counts), "month_start", "left")
        .select(
            "month_start",
            F.zeroifnull("count").alias("sale_count"),
            trend.alias("trend_log"),
        )
        .withColumn("trend_price", F.expm1("trend_log"))
    )


def hybrid_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for unpriced homes in two linear stages: time, then size and distance."""
    model = LinearHybrid().fit(training_sales(spark, data_dir))
    predictions_df = model.transform(unpriced_homes(spark, data_dir))
    return predictions_df.selectExpr(
        "sale_id", "trend AS trend_log", "residual AS residual_log", "prediction"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R2 for the district baseline, its log trend and a linear trend."""
    sales = training_sales(spark, data_dir)
    district_model, linear_model = run_concurrently(
        spark,
        lambda: baseline.DistrictBaseline().fit(sales),
        lambda: baseline.fit_price_line(sales),
    )
    predictions = {
        "district": F.col("prediction"),
        "log_trend": F.expm1("trend_log"),
        "line": linear_model.column(),
    }
    return score_models(
        baseline.with_days(district_model.transform(sales)), predictions
    )


def export_baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Fill the template with district baseline predictions, export it as CSV and read it back."""
    model = baseline.DistrictBaseline().fit(training_sales(spark, data_dir))
    return deliver_prices(
        read_table(spark, data_dir, "price_template"),
        model.transform(unpriced_homes(spark, data_dir)),
        output_dir or new_folder(spark, "baseline-forecast"),
        single_file,
    )
