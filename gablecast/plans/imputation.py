"""Missing-value imputation queries, with imputers fitted on the sold homes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.numeric import finite
from gablecast.operators.impute import (
    ROOMS_BY_AREA,
    AttributeImputer,
    ImputerModel,
    Imputer,
    RegressionImputer,
    TypeImputer,
)
from gablecast.schemas import HOME_ATTRIBUTES, MAP_CATEGORIES, MAP_NUMBERS
from gablecast.sources.tables import all_homes, sold_homes


def impute_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute floor area by mode, mean, median and 0 in separate columns, and tenure by mode."""
    strategies = {f"area_by_{name}": name for name in ("mode", "mean", "median")}
    input_cols = dict.fromkeys(
        [*strategies, "area_by_constant"], F.col("floor_area_sqm")
    )
    strategies["tenure_by_mode"], input_cols["tenure_by_mode"] = "mode", F.col("tenure")
    fitted = Imputer(strategies).fit(
        sold_homes(spark, data_dir).withColumns(input_cols)
    )
    imputer = ImputerModel({**fitted.values, "area_by_constant": 0.0})
    homes = all_homes(spark, data_dir).withColumns(input_cols)
    return imputer.transform(homes).select("dataset", "sale_id", *input_cols)


def impute_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the map model's inputs: median for numeric columns, mode for categorical ones."""
    columns = [*MAP_NUMBERS, *MAP_CATEGORIES]
    sales = sold_homes(spark, data_dir).select("sale_id", *columns)
    return TypeImputer(columns).fit(sales).transform(sales)


def impute_rooms_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute bathroom and bedroom counts by regression on floor area and flag imputed values."""
    imputer = RegressionImputer().fit(sold_homes(spark, data_dir))
    missing_flags = {f"{name}_gap": F.isnull(finite(name)) for name in ROOMS_BY_AREA}
    imputed_flags = (
        f"{name}_gap AND {name} IS NOT NULL AS {name}_filled" for name in ROOMS_BY_AREA
    )
    imputed = imputer.transform(all_homes(spark, data_dir).withColumns(missing_flags))
    return imputed.selectExpr("dataset", "sale_id", *ROOMS_BY_AREA, *imputed_flags)


def impute_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all seven home attributes with the same strategies as the forecast models."""
    imputer = AttributeImputer().fit(sold_homes(spark, data_dir))
    imputed = imputer.transform(all_homes(spark, data_dir))
    return imputed.select("dataset", "sale_id", *HOME_ATTRIBUTES)
