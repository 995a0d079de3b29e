"""DataFrames for plotting prediction errors on a map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gablecast.functions.errors import elevation, error_colour, error_pct
from gablecast.functions.numeric import is_finite
from gablecast.operators.splits import SEED, sample_at_most
from gablecast.schemas import COORDINATES

# Maximum number of points rendered in one view.
MAX_POINTS = 3000


def get_plottable_sales(sales_df: DataFrame) -> DataFrame:
    """Filter to sales with finite coordinates and a positive price, and add their bar height."""
    valid_df = sales_df.filter(is_finite(*COORDINATES, "price") & (F.col("price") > 0))
    return valid_df.withColumn("elevation_val", elevation())


def error_table(predictions_df: DataFrame) -> DataFrame:
    """Return plottable sales with a finite error, adding error percentage, height and colour."""
    errors_df = predictions_df.withColumn("error_pct", error_pct()).filter(
        is_finite("error_pct")
    )
    return get_plottable_sales(errors_df).withColumns(error_colour(F.col("error_pct")))


def map_view(
    points_df: DataFrame,
    property_types: Sequence[str] | None = None,
    max_points: int = MAX_POINTS,
    seed: int = SEED,
) -> DataFrame:
    """Randomly sample up to ``max_points`` points of the given property types.

    ``None`` selects all types, and an empty sequence selects none. Every row also includes the
    sample size, the total point count before filtering, and the centre of the sample.
    """
    filtered_df = points_df
    if property_types is not None:
        filtered_df = points_df.filter(F.col("property_type").isin(*property_types))
    # An unpartitioned window is safe because the sample size is capped.
    window = Window.partitionBy()
    return sample_at_most(filtered_df, max_points, seed).withColumns(
        {
            "shown_count": F.count("*").over(window),
            "total_count": F.lit(points_df.count()).cast("long"),
            "center_lat": F.avg("latitude").over(window),
            "center_lon": F.avg("longitude").over(window),
        }
    )
