"""Utilities for storing intermediate tables in a shared directory.

All data is written under ``spark.checkpoint.dir`` so that it survives executor loss.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="gablecast-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/gablecast/{purpose}-{uuid4().hex}"


def materialize(
    rows: DataFrame,
    purpose: str,
    rows_per_file: int | None = None,
    varied: Sequence[str] = (),
    statistics: bool = True,
) -> DataFrame:
    """Write rows to shared Parquet files and read them back, so later steps can prune columns.

    ``varied`` lists high-cardinality columns, which skip dictionary encoding to save time.
    ``statistics`` enables data skipping, but only adds overhead if the table is fully scanned.
    """
    path = new_folder(rows.sparkSession, purpose)
    file_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    dictionary_options = {f"parquet.enable.dictionary#{name}": False for name in varied}
    stats_options = {
        f"parquet.{kind}.statistics.enabled": statistics for kind in ("column", "size")
    }
    rows.write.options(**file_options, **dictionary_options, **stats_options).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, preserving partitioning."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism. Skip the shuffle if there are enough partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
