"""Input schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, extra_columns: StructType) -> StructType:
    """Append ``extra_columns`` as nullable fields, rejecting names that clash with sale columns."""
    if conflicts := [
        name for name in extra_columns.names if name.lower() in SALE_COLUMNS
    ]:
        raise ValueError(f"every sale already has: {', '.join(conflicts)}")
    return StructType([*schema, *extra_columns.toNullable()])


EMPTY_SCHEMA = StructType()
HOME_SCHEMA = _schema(
    sale_id=LongType(),
    full_address=StringType(),
    postcode=StringType(),
    country=StringType(),
    outcode=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    bathrooms=DoubleType(),
    bedrooms=DoubleType(),
    floor_area_sqm=DoubleType(),
    living_rooms=DoubleType(),
    tenure=StringType(),
    property_type=StringType(),
    energy_rating=StringType(),
    sale_month=IntegerType(),
    sale_year=IntegerType(),
)
SALE_SCHEMA = StructType([*HOME_SCHEMA, *_schema(price=DoubleType())])
NOTICE_SCHEMA = StructType(
    [*_schema(notice_id=LongType(), recorded_at=TimestampType()), *SALE_SCHEMA]
)
TEMPLATE_SCHEMA = _schema(sale_id=LongType(), price=DoubleType())
LINE_SCHEMA = _schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    raw_line=StringType(),
)
RECIPE_SCHEMA = _schema(
    entry_id=LongType(), left_col=StringType(), right_col=StringType(), op=StringType()
)

SALE_COLUMNS = tuple(SALE_SCHEMA.names)
COORDINATES = ("latitude", "longitude")
HOME_ATTRIBUTES = (
    "floor_area_sqm",
    "bathrooms",
    "bedrooms",
    "living_rooms",
    "tenure",
    "property_type",
    "energy_rating",
)
# Source columns used as features by the map model.
MAP_NUMBERS = ("bedrooms", "bathrooms", "latitude", "longitude")
MAP_CATEGORIES = ("property_type", "outcode")

# Strings that represent null in input files.
NULL_TOKENS = ("", "NA", "NaN")

# Valid range of sale years. Limits any table with one row per month to 2,412 rows.
FIRST_YEAR = 1900
LAST_YEAR = 2100
