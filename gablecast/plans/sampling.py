"""Reproducible random samples, holdout splits and k-fold assignments of the sold homes."""

import math

from pyspark.sql import DataFrame, SparkSession

from gablecast.operators import splits
from gablecast.operators.binning import QuantileBinner
from gablecast.operators.splits import SEED
from gablecast.sources.tables import priced_sales, sold_homes

SAMPLE_SIZE = 60_000


def sample_exact(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly sample exactly 60,000 sales, or half of all sales if that is fewer."""
    sales = sold_homes(spark, data_dir)
    return splits.sample_exact(
        sales, min(SAMPLE_SIZE, math.ceil(sales.count() / 2)), seed
    )


def holdout_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign a random 25% of sales to the validation holdout."""
    return splits.with_holdout(sold_homes(spark, data_dir).select("sale_id"), seed=seed)


def kfold_assign(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Randomly assign each sale to one of five equal-sized folds."""
    return splits.with_folds(sold_homes(spark, data_dir).select("sale_id"), seed=seed)


def stratified_kfold(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return each sale's price decile and fold, with folds stratified by decile."""
    sales = priced_sales(spark, data_dir)
    binned = QuantileBinner().fit(sales).transform(sales).select("sale_id", "price_bin")
    return splits.with_folds(binned, stratum="price_bin", seed=seed)
