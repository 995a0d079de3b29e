"""Queries that search for arithmetic feature combinations and apply the resulting recipes."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.geo import coordinate_interactions
from gablecast.functions.rooms import room_counts
from gablecast.operators.clusters import LocationClusterer
from gablecast.operators.combinations import CombinationSearch, Recipe, apply_recipe
from gablecast.operators.features import FullFeatureSearch, HomeFeatureBuilder
from gablecast.operators.impute import ImputerModel, TypeImputer
from gablecast.sources.outputs import store
from gablecast.sources.tables import (
    priced_sales,
    read_table,
    create_small_df,
    training_sales,
    unpriced_homes,
)
from gablecast.workspace import new_folder

MEASURES = (
    "latitude",
    "longitude",
    "bathrooms",
    "bedrooms",
    "floor_area_sqm",
    "living_rooms",
)
BASE_COLUMNS = (
    *MEASURES,
    "sale_month",
    "sale_year",
    "address_length",
    "rooms",
    "lat_lon_product",
)
CORE_COLUMNS = ("floor_area_sqm", "rooms", "lat_lon_ratio")


def _add_search_columns(homes: DataFrame, imputer: ImputerModel) -> DataFrame:
    derived_cols = {
        "address_length": F.length("full_address"),
        "rooms": room_counts()["rooms"],
    }
    return imputer.transform(homes).withColumns(
        {**derived_cols, **coordinate_interactions()}
    )


def _load_imputed_sales(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ImputerModel]:
    sales = priced_sales(spark, data_dir)
    imputer = TypeImputer(MEASURES).fit(sales)
    return _add_search_columns(sales, imputer), imputer


def _with_recipe_number(df: DataFrame) -> DataFrame:
    renamed = df.withColumnRenamed("entry_id", "recipe_no")
    return renamed.withColumn("recipe_no", F.col("recipe_no").cast("int"))


def save_recipe(spark: SparkSession, recipe: Recipe, output_dir: str) -> DataFrame:
    """Write a recipe as a table for use with ``apply_recipe`` and return the stored rows."""
    return store(recipe.as_table(spark).coalesce(1), output_dir)


def combo_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screening result and price correlation of each base column combination."""
    sales, _ = _load_imputed_sales(spark, data_dir)
    results = [
        (
            candidate_no,
            *astuple(entry.candidate),
            entry.verdict,
            entry.label_correlation,
        )
        for candidate_no, entry in enumerate(
            CombinationSearch(BASE_COLUMNS).screen(sales), 1
        )
    ]
    candidate_schema = "candidate_no int, left_col string, right_col string, op string"
    return create_small_df(
        spark, results, f"{candidate_schema}, verdict string, price_corr double"
    )


def combo_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select non-redundant base column combinations correlated with price and save the recipe."""
    sales, _ = _load_imputed_sales(spark, data_dir)
    recipe = CombinationSearch(BASE_COLUMNS).fit(sales)
    return _with_recipe_number(save_recipe(spark, recipe, new_folder(spark, "recipe")))


def combo_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every feature in the saved recipe for each unpriced home."""
    recipe = read_table(spark, data_dir, "feature_recipe")
    return apply_recipe(unpriced_homes(spark, data_dir), recipe)


def combo_search_quick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the three core columns and compute the selected features for the unpriced homes."""
    sales, imputer = _load_imputed_sales(spark, data_dir)
    recipe = CombinationSearch(CORE_COLUMNS).fit(sales)
    homes = _add_search_columns(unpriced_homes(spark, data_dir), imputer).select(
        "sale_id", *CORE_COLUMNS
    )
    return _with_recipe_number(apply_recipe(homes, recipe.as_table(spark)))


def combo_search_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all numeric features, including calendar terms and cluster IDs; save the recipe."""
    builder = HomeFeatureBuilder(LocationClusterer())
    _, features_df = builder.fit_transform(training_sales(spark, data_dir))
    recipe = FullFeatureSearch().fit(features_df).recipe
    return _with_recipe_number(save_recipe(spark, recipe, new_folder(spark, "recipe")))
