"""Sales ingestion and export: CSV round trips, input validation and upserts of corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from gablecast.operators.notices import merge_notices
from gablecast.schemas import HOME_SCHEMA, SALE_SCHEMA
from gablecast.session import run_concurrently
from gablecast.sources import sale_lines
from gablecast.sources.csv_files import read_csv, write_csv
from gablecast.sources.keyed_table import KeyedTable
from gablecast.sources.tables import (
    read_table,
    sold_homes,
    union_train_test,
    unpriced_homes,
)
from gablecast.workspace import new_folder, spread

_MERGED_SCHEMA = StructType([*SALE_SCHEMA, StructField("merge_action", StringType())])


def load_train_test_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export train and test as CSV, then reload and union them, with a null price for test rows."""
    csv_dir = new_folder(spark, "csv-exchange")

    def round_trip_csv(df: DataFrame, name: str, schema: StructType) -> DataFrame:
        write_csv(spread(df), f"{csv_dir}/{name}")
        return read_csv(spark, f"{csv_dir}/{name}", schema)

    train_task = partial(
        round_trip_csv, sold_homes(spark, data_dir), "train", SALE_SCHEMA
    )
    test_task = partial(
        round_trip_csv, unpriced_homes(spark, data_dir), "test", HOME_SCHEMA
    )
    return union_train_test(*run_concurrently(spark, train_task, test_task))


def run_ingest(lines: DataFrame, output_dir: str) -> DataFrame:
    """Validate raw lines, write them partitioned by outcome and return the stored table.

    ``accepted_sales`` and ``quarantine`` in ``sources.sale_lines`` each read only their own
    partitions. A rerun overwrites the table, so the job is idempotent.
    """
    validated = sale_lines.validate_lines(spread(lines))
    path = sale_lines.write_validated_lines(validated, output_dir)
    return lines.sparkSession.read.schema(validated.schema).parquet(path)


def ingest_sale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid input lines as typed sales records and quarantine the rest."""
    lines = read_table(spark, data_dir, "sale_csv_lines")
    return sale_lines.accepted_sales(run_ingest(lines, new_folder(spark, "ingest")))


def quarantined_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid lines with source location and rejection reason, to send to the supplier."""
    lines = read_table(spark, data_dir, "sale_csv_lines")
    return sale_lines.quarantine(run_ingest(lines, new_folder(spark, "ingest")))


def run_merge(
    initial_sales: DataFrame, updates_df: DataFrame, table_dir: str
) -> DataFrame:
    """Upsert ``updates_df`` into the table at ``table_dir``, seeded from ``initial_sales`` if new.

    The result is written as a new table version, which becomes visible only once it is complete.
    """
    table = KeyedTable(updates_df.sparkSession, table_dir, ["sale_id"], _MERGED_SCHEMA)
    version = table.latest_version()
    target_df = initial_sales if version is None else table.read()
    table.replace(merge_notices(target_df, updates_df), (version or 0) + 1)
    return table.read()


def merge_sale_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sale feed into the training table and return it with each row's merge action."""
    updates_df = read_table(spark, data_dir, "sale_feed")
    return run_merge(
        sold_homes(spark, data_dir), updates_df, new_folder(spark, "merged-sales")
    )
