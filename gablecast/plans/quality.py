"""Pre-fit data quality checks: missing values, categories, correlations and forecast horizon."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.address import address_components
from gablecast.functions.dates import date_literal, month_start, months_apart
from gablecast.functions.numeric import (
    finite_or_null,
    floating_columns,
    is_finite,
    numeric_columns,
)
from gablecast.functions.rooms import district_crosses
from gablecast.operators import profiling
from gablecast.operators.features import month_range
from gablecast.schemas import COORDINATES
from gablecast.sources.tables import (
    all_homes,
    sold_homes,
    union_train_test,
    unpriced_homes,
)


def invalid_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, NaN and infinite values in each column of the train and test tables."""
    tables = (
        read(spark, data_dir).drop("sale_id") for read in (sold_homes, unpriced_homes)
    )
    return union_train_test(
        *(profiling.count_invalid_values(df, df.columns) for df in tables)
    )


def complete_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select float columns of sales with a price and coordinates; non-finite values become null."""
    sales = sold_homes(spark, data_dir).filter(is_finite("price", *COORDINATES))
    return finite_or_null(sales.select("sale_id", *floating_columns(sales)))


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train and test rows for each month, energy rating and property type."""
    homes = all_homes(spark, data_dir).withColumn(
        "month", F.expr("concat(sale_year, '-', lpad(sale_month, 2, '0'))")
    )
    return profiling.category_counts(homes, ["month", "energy_rating", "property_type"])


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feature, the unpriced homes that would get an encoder's fallback value."""
    address_cols = address_components()
    features = ["outcode", "tenure", "property_type", "energy_rating", *address_cols]
    return profiling.count_unseen_categories(
        all_homes(spark, data_dir).withColumns(address_cols), features
    )


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text feature's cardinality, which determines the size of its lookup table."""
    derived_cols = {**address_components(), **district_crosses()}
    features = ["full_address", "postcode", "outcode", *derived_cols]
    return profiling.estimate_cardinality(
        sold_homes(spark, data_dir).withColumns(derived_cols), features
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means, standard deviations and Pearson correlation for each numeric column pair."""
    sales = sold_homes(spark, data_dir)
    return profiling.pairwise_correlations(
        sales, numeric_columns(sales, skip=["sale_id"])
    )


def forecast_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forecast lead time and horizon, and count test rows at or before the origin."""
    first_month, origin = map(date_literal, month_range(sold_homes(spark, data_dir)))
    month = month_start()
    return unpriced_homes(spark, data_dir).agg(
        first_month.alias("first_train_month"),
        origin.alias("origin_month"),
        F.min(month).alias("first_test_month"),
        F.max(month).alias("last_test_month"),
        months_apart(F.min(month), origin).alias("lead_months"),
        months_apart(F.max(month), F.min(month)).alias("horizon_months"),
        F.count_if(month <= origin).alias("early_test_count"),
    )
