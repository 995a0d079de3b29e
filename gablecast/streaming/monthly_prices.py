"""Streaming monthly price aggregates that include arbitrarily late sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gablecast.functions.dates import month_start
from gablecast.sources.keyed_table import KeyedTable
from gablecast.sources.tables import has_usable_price, stream_table
from gablecast.streaming.job import StreamJob
from gablecast.workspace import new_folder

_MONTHLY_PRICES_SCHEMA = (
    "month_start date, property_type string, sale_count long, mean_price double,"
    " mean_log_price double"
)


class MonthlyPrices(StreamJob):
    """Maintains the sale count, mean price and mean log price per month and property type.

    Sales can arrive years late, so there is no watermark. The state is one row per month and type.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key = ["month_start", "property_type"]
        self._levels = KeyedTable(
            spark, f"{folder}/levels", key, StructType.fromDDL(_MONTHLY_PRICES_SCHEMA)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(has_usable_price())
            .groupBy(month_start().alias("month_start"), "property_type")
            .agg(
                F.count("*").alias("sale_count"),
                F.avg("price").alias("mean_price"),
                F.avg(F.log1p("price")).alias("mean_log_price"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == self._levels.latest_version():
            # Spark commits aggregation state only if the batch is fully consumed, even on replay.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._levels.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._levels.read()


def stream_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sold homes and return price aggregates per month and property type."""
    job = MonthlyPrices(spark, new_folder(spark, "monthly-prices"))
    return job.catch_up(stream_table(spark, data_dir, "sold_homes"))
