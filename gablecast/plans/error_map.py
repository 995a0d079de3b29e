"""Tables for the error map, which plots each sale as a bar sized by price and coloured by error."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.dates import days_since
from gablecast.functions.numeric import is_finite
from gablecast.operators.baseline import fit_price_line, with_days
from gablecast.operators.boosting import BoostedTrees, TreeSettings
from gablecast.operators.encode import OrdinalEncoder
from gablecast.operators.features import month_range
from gablecast.operators.impute import TypeImputer
from gablecast.operators.linear import Ridge
from gablecast.operators.map_view import get_plottable_sales, error_table, map_view
from gablecast.operators.splits import SEED, sample_exact, with_holdout
from gablecast.operators.two_stage import TwoStageRegressor
from gablecast.schemas import COORDINATES, MAP_CATEGORIES, MAP_NUMBERS, SALE_SCHEMA
from gablecast.session import run_concurrently
from gablecast.sources.csv_files import read_input
from gablecast.sources.outputs import store
from gablecast.sources.tables import priced_sales, sold_homes, table_path
from gablecast.workspace import materialize, new_folder

COMMON_TYPES = ("Flat", "Terraced", "Detached")

_POINT_COLUMNS = ("sale_id", "property_type", *COORDINATES, "price")
_CODE_COLUMNS = tuple(f"{name}_code" for name in MAP_CATEGORIES)
_FEATURES = (*_CODE_COLUMNS, *MAP_NUMBERS, "time_numeric")


def _build_map_features(sales: DataFrame) -> DataFrame:
    """Build the map model's seven imputed and encoded features. None depends on price."""
    sales = sales.withColumns(dict(zip(_CODE_COLUMNS, map(F.col, MAP_CATEGORIES))))
    imputer, encoder, (first_month, _) = run_concurrently(
        sales.sparkSession,
        lambda: TypeImputer([*_CODE_COLUMNS, *MAP_NUMBERS]).fit(sales),
        lambda: OrdinalEncoder(_CODE_COLUMNS, unknown=None).fit(sales),
        lambda: month_range(sales),
    )
    encoded = encoder.transform(imputer.transform(sales.filter(is_finite("price"))))
    df = encoded.withColumn("time_numeric", days_since(first_month))
    return materialize(
        df.select("sale_id", "property_type", *_FEATURES, "price"), "features"
    )


def run_error_map(
    spark: SparkSession,
    sales_path: str,
    output_dir: str,
    sample_size: int | None = None,
    tree_settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Fit a linear trend plus boosted trees on 75% of the sales and write the holdout errors.

    The input is CSV with a header, or Parquet. Set ``sample_size`` for a quick run on a sample.
    ``map_view`` can build any number of views from the stored table without refitting.
    """
    sales = read_input(spark, sales_path, SALE_SCHEMA)
    if sample_size is not None:
        sales = sample_exact(sales, sample_size)
    features_df = with_holdout(_build_map_features(sales))
    stages = Ridge(["time_numeric"]), BoostedTrees(_FEATURES, settings=tree_settings)
    model = TwoStageRegressor(*stages, log_price=False).fit(
        features_df.filter("NOT held_out")
    )
    predictions_df = model.transform(features_df.filter("held_out"))
    output_df = predictions_df.drop(
        "property_type_code", "held_out", "trend", "residual"
    )
    return store(error_table(output_df), output_dir)


def error_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the errors, bar heights and colours for the 25% holdout set."""
    return run_error_map(
        spark, table_path(data_dir, "sold_homes"), new_folder(spark, "error-map")
    )


def trend_error_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's error against the market's linear price trend, ready for plotting."""
    sales = priced_sales(spark, data_dir)
    predictions_df = fit_price_line(sales).transform(with_days(sales))
    return error_table(predictions_df.select(*_POINT_COLUMNS, "prediction"))


def map_view_sample(
    spark: SparkSession,
    data_dir: str,
    property_types: Sequence[str] = COMMON_TYPES,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to 3,000 sales of the given property types, with counts and the map centre."""
    points = get_plottable_sales(sold_homes(spark, data_dir).select(*_POINT_COLUMNS))
    return map_view(points, property_types, seed=seed)
