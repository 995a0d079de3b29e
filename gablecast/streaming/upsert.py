"""Streaming upserts of sales from a feed with late, duplicate and correction notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gablecast.operators.notices import current_notices
from gablecast.schemas import NOTICE_SCHEMA, SALE_COLUMNS
from gablecast.sources.keyed_table import KeyedTable
from gablecast.sources.tables import stream_table
from gablecast.streaming.job import StreamJob
from gablecast.workspace import cached, new_folder


class SaleUpsert(StreamJob):
    """Maintains the latest notice and the distinct notice count for each sale.

    Notices can arrive arbitrarily late, so state can never be evicted. It is therefore kept in
    tables, which grow on disk, rather than in Spark's state store.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        sales_schema = StructType(
            [*NOTICE_SCHEMA, StructField("notice_count", LongType())]
        )
        notice_id_schema = StructType([NOTICE_SCHEMA["notice_id"]])
        self._sales = KeyedTable(spark, f"{folder}/sales", ["sale_id"], sales_schema)
        self._seen = KeyedTable(
            spark, f"{folder}/seen", ["notice_id"], notice_id_schema
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_ids = self._seen.read_keys(batch_df, before=batch_id)
        deduped_df = batch_df.dropDuplicates(["notice_id"]).join(
            seen_ids, "notice_id", "left_anti"
        )
        with cached(deduped_df.withColumn("notice_count", F.lit(1))) as new_notices:
            versions = new_notices.unionByName(
                self._sales.read_keys(new_notices, before=batch_id)
            )
            notice_count = F.sum("notice_count").alias("notice_count")
            self._sales.upsert(current_notices(versions, notice_count), batch_id)
            self._seen.upsert(new_notices, batch_id)

    def result(self) -> DataFrame:
        return self._sales.read().select(*SALE_COLUMNS, "notice_id", "notice_count")


def stream_sale_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all notices in the sale feed and return the latest version of each sale."""
    job = SaleUpsert(spark, new_folder(spark, "sale-upsert"))
    return job.catch_up(stream_table(spark, data_dir, "sale_feed"))
