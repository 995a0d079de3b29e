"""Incremental updates to the target encoder's lookup table as sales are added and corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.numeric import is_finite
from gablecast.operators.lookups import categories
from gablecast.sources.tables import sold_homes, stream_table
from gablecast.streaming.corrections import NoticeStateStore, RunningMeans
from gablecast.streaming.job import StreamJob
from gablecast.workspace import new_folder

FEATURES = ("outcode", "postcode", "tenure", "property_type")


class StreamingCategoryMeans(StreamJob):
    """Maintains the mean price per category, bootstrapped once from ``sales``."""

    def __init__(self, spark: SparkSession, folder: str, sales: DataFrame) -> None:
        super().__init__(spark, folder)
        self._sales = sales
        self._ledger = NoticeStateStore(spark, f"{folder}/notices")
        key_ddl = "feature string, category string"
        self._prices = RunningMeans(spark, f"{folder}/lookup", key_ddl, ["price"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Write version 0 of both tables from the initial sales, unless it already exists."""
        self._ledger.start_from(self._sales)
        self._add(self._sales.withColumn("sign", F.lit(1)), version=0)
        return stream

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._ledger.record(batch_df, batch_id + 1) as changes:
            self._add(changes, version=batch_id + 1)

    def result(self) -> DataFrame:
        means = self._prices.means().withColumnRenamed("price", "mean_price")
        fallbacks = means.groupBy("feature").agg(
            F.avg("mean_price").alias("fallback_price")
        )
        return means.join(F.broadcast(fallbacks), "feature")

    def _add(self, changes: DataFrame, version: int) -> None:
        by_category = categories(
            changes.filter(is_finite("price")), FEATURES, ["price", "sign"]
        )
        self._prices.add(by_category.filter("category IS NOT NULL"), version)


def stream_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the streamed sale feed to the sold homes and return the mean price per category."""
    job = StreamingCategoryMeans(
        spark, new_folder(spark, "live-lookup"), sold_homes(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "sale_feed"))
