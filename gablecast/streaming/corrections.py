"""Running aggregates over sales that handle corrections by retracting superseded records."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gablecast.operators.notices import current_notices
from gablecast.schemas import NOTICE_SCHEMA
from gablecast.sources.keyed_table import KeyedTable
from gablecast.workspace import cached

# Values share a running sum only if they lie within a factor of 2**16 of each other.
_BAND_BITS = 16


class NoticeStateStore:
    """Stores each sale's latest notice in order to derive a changelog from each batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, ["sale_id"], NOTICE_SCHEMA)

    def start_from(self, sales: DataFrame) -> None:
        """Initialize version 0 once, storing ``sales`` as notices that predate any real notice."""
        null_metadata = ("bigint(NULL) AS notice_id", "timestamp(NULL) AS recorded_at")
        self._table.upsert(sales.selectExpr("*", *null_metadata), version=0)

    @contextmanager
    def record(self, notices: DataFrame, version: int) -> Iterator[DataFrame]:
        """Upsert notices and yield the sales' before (``sign`` -1) and after (``sign`` 1) rows."""
        before = self._table.read_keys(notices, before=version)
        with cached(before), cached(
            current_notices(notices.unionByName(before))
        ) as after:
            self._table.upsert(after, version)
            retractions = before.withColumn("sign", F.lit(-1))
            yield after.withColumn("sign", F.lit(1)).unionByName(retractions)


class RunningMeans:
    """Persistent per-key counts and sums of finite measures, with support for retractions.

    Adding and then retracting an extreme outlier, such as a price of 1e20, would destroy the
    floating-point precision of the other values in the same sum. Sums are therefore bucketed by
    order of magnitude, and a bucket resets to exactly 0 once all its rows have been retracted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, measures: Sequence[str]
    ) -> None:
        """``key`` is a DDL string of the key columns, such as ``"month_start date"``."""
        measures_ddl = ", ".join(f"{name} double" for name in measures)
        schema = StructType.fromDDL(
            f"{key}, magnitudes string, sale_count long, {measures_ddl}"
        )
        self._key = StructType.fromDDL(key).names
        self._measures = measures
        self._table = KeyedTable(spark, folder, [*self._key, "magnitudes"], schema)

    def add(self, changes: DataFrame, version: int) -> None:
        """Add the rows whose ``sign`` is 1 and retract those whose ``sign`` is -1."""
        buckets = (
            f"floor(log2(1 + abs({name})) / {_BAND_BITS})" for name in self._measures
        )
        deltas = changes.selectExpr(
            *self._key,
            f"concat_ws(',', {', '.join(f'string({bucket})' for bucket in buckets)}) AS magnitudes",
            "bigint(sign) AS sale_count",
            *(f"sign * {name} AS {name}" for name in self._measures),
        )
        sums = (
            f"if(sum(sale_count) = 0, 0, sum({name})) AS {name}"
            for name in self._measures
        )
        totals = (
            deltas.unionByName(self._table.read_keys(deltas, before=version))
            .groupBy(*self._table.key)
            .agg(F.sum("sale_count").alias("sale_count"), *map(F.expr, sums))
        )
        self._table.upsert(totals, version)

    def means(self) -> DataFrame:
        """Return ``sale_count`` and the mean of each measure for keys that still have rows."""
        means = (
            F.expr(f"sum({name}) / sum(sale_count) AS {name}")
            for name in self._measures
        )
        non_empty_df = self._table.read().filter("sale_count > 0")
        return non_empty_df.groupBy(*self._key).agg(
            F.sum("sale_count").alias("sale_count"), *means
        )
