"""Categorical encoding and binning queries, with encoders fitted on the sold homes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.address import address_components, street_type
from gablecast.functions.numeric import finite_or_null
from gablecast.functions.rooms import district_crosses
from gablecast.operators.binning import EqualWidthBinner, QuantileBinner
from gablecast.operators.encode import (
    RATING_ORDER,
    OrdinalEncoder,
    TableEncoder,
    TargetEncoder,
)
from gablecast.operators.impute import TypeImputer
from gablecast.operators.splits import (
    out_of_fold_column,
    with_folds,
    out_of_fold_scopes,
)
from gablecast.schemas import MAP_CATEGORIES
from gablecast.session import run_concurrently
from gablecast.sources.outputs import store
from gablecast.sources.tables import all_homes, priced_sales, sold_homes, training_sales
from gablecast.workspace import new_folder

TEXT_FEATURES = (
    "outcode",
    "tenure",
    "property_type",
    "inward_code",
    "street",
    "street_type",
    "outcode_proptype",
    "outcode_tenure",
)


def _with_text_features(homes: DataFrame) -> DataFrame:
    derived_cols = {
        **address_components(),
        "street_type": street_type(),
        **district_crosses(),
    }
    return homes.withColumns(derived_cols)


def run_category_means(sales: DataFrame, output_dir: str) -> DataFrame:
    """Write the target encoding lookup table for the text features and return the stored rows."""
    encoder = TargetEncoder(TEXT_FEATURES).fit(_with_text_features(sales))
    return store(encoder.as_table(), output_dir)


def category_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each text feature's mean price per category and its fallback value."""
    return run_category_means(
        sold_homes(spark, data_dir), new_folder(spark, "price-lookup")
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each text feature with the mean sale price of its category."""
    encoder = TargetEncoder(TEXT_FEATURES).fit(
        _with_text_features(sold_homes(spark, data_dir))
    )
    encoded = encoder.transform(_with_text_features(all_homes(spark, data_dir)))
    return encoded.selectExpr(
        "dataset", "sale_id", *(f"{c} AS {c}_enc" for c in TEXT_FEATURES)
    )


def oof_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode with out-of-fold category means to prevent target leakage."""
    crosses = district_crosses()
    features = ["outcode", "postcode", *crosses]
    sales = with_folds(training_sales(spark, data_dir)).withColumns(crosses)
    encoded = (
        TargetEncoder(features, scopes=out_of_fold_scopes()).fit(sales).transform(sales)
    )
    oof_cols = (out_of_fold_column(name).alias(f"{name}_enc") for name in features)
    return encoded.select("sale_id", "fold", "price", *oof_cols)


def coordinate_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign latitude and longitude to ten equal-width bins over the range of the sold homes."""
    model = EqualWidthBinner().fit(sold_homes(spark, data_dir))
    return model.transform(all_homes(spark, data_dir)).select(
        "dataset", "sale_id", *model.columns
    )


def price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale its exact price decile. Tied prices always get the same decile."""
    sales = priced_sales(spark, data_dir).select("sale_id", "price")
    return QuantileBinner().fit(sales).transform(sales)


def energy_rating_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ratings as 0 (G) to 6 (A), other training values from 7, and anything else as -1."""
    code_cols = {"rating_code": F.col("energy_rating")}
    train_df = sold_homes(spark, data_dir).withColumns(code_cols)
    encoder = OrdinalEncoder(["rating_code"], RATING_ORDER).fit(train_df)
    encoded = encoder.transform(all_homes(spark, data_dir).withColumns(code_cols))
    return encoded.select("dataset", "sale_id", "energy_rating", "rating_code")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode property types and districts in sorted order, imputing nulls with the mode."""
    code_cols = {f"{name}_code": F.col(name) for name in MAP_CATEGORIES}
    sales = sold_homes(spark, data_dir).withColumns(code_cols)
    imputer, encoder = run_concurrently(
        spark,
        lambda: TypeImputer(list(code_cols)).fit(sales),
        lambda: OrdinalEncoder(list(code_cols), unknown=None).fit(sales),
    )
    output_cols = (
        column for name in MAP_CATEGORIES for column in (name, f"{name}_code")
    )
    return encoder.transform(imputer.transform(sales)).select("sale_id", *output_cols)


def encode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all train and test features numerically, selecting the columns by data type."""
    encoder = TableEncoder().fit(sold_homes(spark, data_dir))
    homes = all_homes(spark, data_dir).drop("full_address", "country", "price")
    return encoder.transform(finite_or_null(homes))
