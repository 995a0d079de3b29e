"""Streaming ingestion and validation of incoming sales files."""

from pyspark.sql import DataFrame, SparkSession

from gablecast.sources import sale_lines
from gablecast.sources.tables import stream_table
from gablecast.streaming.job import StreamJob
from gablecast.workspace import new_folder


class FileIngestion(StreamJob):
    """Appends accepted lines as typed sales and quarantines the rejected ones with their reason."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sale_lines.validate_lines(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sale_lines.write_validated_lines(batch_df, self.batch_folder("lines", batch_id))

    def accepted(self) -> DataFrame:
        """Return the sales accepted so far."""
        return sale_lines.accepted_sales(self._lines())

    def quarantine(self) -> DataFrame:
        """Return the lines rejected so far."""
        return sale_lines.quarantine(self._lines())

    def result(self) -> DataFrame:
        return sale_lines.count_lines_by_file(self._lines())

    def _lines(self) -> DataFrame:
        return self.appended("lines", sale_lines.VALIDATED_SCHEMA)


def stream_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV lines and return per-file counts: accepted, skipped and rejected by reason."""
    job = FileIngestion(spark, new_folder(spark, "file-intake"))
    return job.catch_up(stream_table(spark, data_dir, "sale_csv_lines"))
