"""Base class for streaming jobs with a working folder, a checkpoint and idempotent batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gablecast.sources.outputs import find_latest_versions


class StreamJob(ABC):
    """A job that stores its checkpoint and tables in ``folder`` and resumes from them on restart.

    Spark may replay a micro-batch after a restart, always with the same batch ID. Every job keys
    its writes by that ID, so each input row takes effect exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query with an optional trigger, such as ``processingTime="1 minute"``."""
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(self.process).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``process``."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its results."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from its stored tables."""

    def batch_folder(self, table: str, batch_id: int) -> str:
        """Return a batch's location in an append-only table. A replay supersedes its output."""
        return f"{self.folder}/{table}/batch={batch_id}"

    def appended(self, table: str, schema: StructType) -> DataFrame:
        """Read all committed batches of an append-only table."""
        batch_paths = find_latest_versions(self.spark, f"{self.folder}/{table}/batch=*")
        if not batch_paths:
            return self.spark.createDataFrame([], schema)
        # Without this option, Spark rejects partition directories under multiple base paths.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*batch_paths).select(*schema.names)
