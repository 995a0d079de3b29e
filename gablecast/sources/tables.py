"""Readers for the Parquet tables in a data directory, using their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gablecast import schemas
from gablecast.functions.numeric import is_finite

TABLE_SCHEMAS = {
    "sold_homes": schemas.SALE_SCHEMA,
    "unpriced_homes": schemas.HOME_SCHEMA,
    "price_template": schemas.TEMPLATE_SCHEMA,
    "sale_feed": schemas.NOTICE_SCHEMA,
    "sale_csv_lines": schemas.LINE_SCHEMA,
    "feature_recipe": schemas.RECIPE_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the tables listed in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only via a glob, so wrap the name in braces.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def sold_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training table, which has one row per recorded sale."""
    return read_table(spark, data_dir, "sold_homes")


def unpriced_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test table of sales whose prices are to be predicted."""
    return read_table(spark, data_dir, "unpriced_homes")


def has_usable_price() -> Column:
    """Return a predicate for finite, non-negative prices, suitable for a log-price model."""
    return is_finite("price") & (F.col("price") >= 0)


def priced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with a finite price."""
    return sold_homes(spark, data_dir).where(is_finite("price"))


def training_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with a finite, non-negative price."""
    return sold_homes(spark, data_dir).where(has_usable_price())


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both tables, labeling each row's ``dataset`` and filling missing columns with null."""
    return train.selectExpr("'train' AS dataset", "*").unionByName(
        test.selectExpr("'test' AS dataset", "*"), allowMissingColumns=True
    )


def all_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of sold and unpriced homes."""
    return union_train_test(
        sold_homes(spark, data_dir), unpriced_homes(spark, data_dir)
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted parameters or scores, using Arrow to avoid a Spark job."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
