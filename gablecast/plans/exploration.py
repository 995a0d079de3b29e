"""Exploratory data analysis: skewness, missing values, location, time, size and property type."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.geo import CITY_CENTER, distance_km
from gablecast.functions.numeric import finite
from gablecast.functions.statistics import correlation, skewness
from gablecast.operators import reports
from gablecast.session import run_concurrently
from gablecast.sources.outputs import store
from gablecast.sources.tables import (
    has_usable_price,
    priced_sales,
    sold_homes,
    training_sales,
)
from gablecast.workspace import new_folder

EXPLORATION_REPORTS = {
    "distribution": reports.distribution_shape,
    "histogram": reports.histogram,
    "missing_by_tier": reports.missing_by_tier,
    "hotspots": reports.hotspots,
    "prices_over_time": reports.prices_over_time,
    "quartiles_by_type": reports.box_plots,
}
# Percentiles for the decile boundaries and the top-5% price threshold.
EDGE_PERCENTS = (10, 20, 30, 40, 50, 60, 70, 80, 90, 95)


def run_exploration(sales: DataFrame, output_dir: str) -> DataFrame:
    """Write each of ``EXPLORATION_REPORTS`` under ``output_dir`` and return a one-row summary."""
    sales = sales.filter(has_usable_price())

    def write_report(
        name: str, report_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return store(report_fn(sales), f"{output_dir}/{name}")

    tasks = (
        partial(write_report, *named_report)
        for named_report in EXPLORATION_REPORTS.items()
    )
    report_dfs = dict(
        zip(EXPLORATION_REPORTS, run_concurrently(sales.sparkSession, *tasks))
    )

    missing_area = report_dfs["missing_by_tier"].filter(
        "column_name = 'floor_area_sqm'"
    )
    type_stats = report_dfs["quartiles_by_type"].filter("property_type IS NOT NULL")
    top_type = type_stats.selectExpr(
        "min_by(property_type, struct(-median_price, property_type))"
    )
    covariates = {
        "area": finite("floor_area_sqm"),
        "time": F.expr("12 * sale_year + sale_month"),
        "distance": distance_km(CITY_CENTER),
    }
    summary_df = sales.withColumns(covariates).agg(
        F.count("*").alias("sale_count"),
        skewness("price").alias("price_skew"),
        skewness(F.log1p("price")).alias("log_price_skew"),
        *(correlation("price", name).alias(f"{name}_corr") for name in covariates),
    )
    missing_rates = {
        f"{tier}_area_missing": missing_area.filter(F.col("tier") == tier).select(
            "missing_rate"
        )
        for tier in ("top", "rest")
    }
    return summary_df.select(
        *("sale_count", "price_skew", "log_price_skew"),
        *(rate.scalar().alias(name) for name, rate in missing_rates.items()),
        *(f"{name}_corr" for name in covariates),
        top_type.scalar().alias("dearest_type"),
    )


def exploration_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration reports and return their summary statistics."""
    return run_exploration(
        sold_homes(spark, data_dir), new_folder(spark, "exploration")
    )


def price_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the skewness of price and log price, which motivates modelling log price."""
    return reports.distribution_shape(training_sales(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales in 50 equal-width bins of price and of log price."""
    return reports.histogram(training_sales(spark, data_dir))


def missing_by_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare missing-value rates between the top 5% of sales by price and the rest."""
    return reports.missing_by_tier(priced_sales(spark, data_dir))


def price_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the highest-priced cells of a 10x10 spatial grid."""
    return reports.hotspots(priced_sales(spark, data_dir))


def price_by_center_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by distance from the city centre, in 1 km bands."""
    return reports.distance_rings(priced_sales(spark, data_dir))


def price_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price by year and by month, overall and per property type."""
    return reports.prices_over_time(priced_sales(spark, data_dir))


def area_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between price and floor area, overall and per property type."""
    return reports.area_effect(priced_sales(spark, data_dir))


def price_box_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of price for each property type."""
    return reports.box_plots(priced_sales(spark, data_dir))


def segment_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices in each (district, property type) segment with its district and its type."""
    return reports.market_segments(priced_sales(spark, data_dir))


def approx_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price decile boundaries and the top-5% threshold in one pass."""
    return reports.approx_price_percentiles(
        priced_sales(spark, data_dir), EDGE_PERCENTS
    )


def approx_district_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price quartiles per district and year in one pass."""
    return reports.approx_price_quartiles(
        priced_sales(spark, data_dir), ["outcode", "sale_year"]
    )
