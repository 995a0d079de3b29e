"""DataFrame helpers shared by the text operators."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gablecast.workspace import materialize

BROADCAST_BYTES = 64 * 2**20
# Number of salt buckets per shuffle partition used to spread out a skewed group.
_SALTS_PER_PARTITION = 4


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def struct_constants(rows: Iterable[Sequence], schema: str) -> Column:
    """Build a constant array of structs, serialized as a single literal regardless of its size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return F.from_json(F.lit(json.dumps(records)), ArrayType(struct_type))


def broadcast_if_small(table: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size is at most ``BROADCAST_BYTES``."""
    return F.broadcast(table) if _is_broadcastable(table, row_bytes) else table


@dataclass(frozen=True)
class SkewedLookup:
    """A lookup table for joins in which the other side may have hot keys.

    ``entries`` is materialized and has one row per ``key``. ``counts`` holds the other side's row
    ``count`` for each key that occurs more than once.
    """

    entries: DataFrame
    key: str
    entry_bytes: Column
    counts: DataFrame

    def join(self, rows: DataFrame, salt: Column, how: str = "left") -> DataFrame:
        """Join ``rows`` to the lookup table, broadcasting it to avoid a shuffle if it is small.

        Otherwise use a salted join: rows with hot or null keys are spread across tasks by ``salt``,
        and the matching lookup entry is replicated to each salt bucket.
        """
        if _is_broadcastable(self.entries, self.entry_bytes):
            return rows.join(F.broadcast(self.entries), self.key, how)
        max_salts = _max_salts(rows)
        rows_per_salt = (self.counts.agg(F.sum("count")).first()[0] or 1) / max_salts
        salt_counts = self.counts.select(
            self.key, F.ceil(F.col("count") / rows_per_salt).alias("salts")
        )
        # Safe to broadcast: fewer than ``max_salts`` keys can exceed ``rows_per_salt``.
        hot_keys = F.broadcast(materialize(salt_counts.filter("salts > 1"), "hot-keys"))
        num_salts = F.coalesce(
            "salts", F.when(F.isnull(self.key), max_salts).otherwise(1)
        )

        def add_salt(df: DataFrame, value: Column) -> DataFrame:
            return (
                df.join(hot_keys, self.key, "left")
                .withColumn("salt", value)
                .drop("salts")
            )

        salted_rows = add_salt(rows, F.pmod(F.xxhash64(salt), num_salts))
        replicated_entries = add_salt(
            self.entries, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_rows.join(
            replicated_entries.hint("merge"), [self.key, "salt"], how
        ).drop("salt")


def _is_broadcastable(table: DataFrame, row_bytes: Column) -> bool:
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _max_salts(rows: DataFrame) -> int:
    return _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def with_group_total(
    rows: DataFrame, key: str, value: str, output_col: str, salt: Column
) -> DataFrame:
    """Add ``output_col`` with the sum of the integer column ``value`` for each ``key``.

    Partial sums are computed by key and ``salt``, and totals are joined back on the same salted
    key, so no task receives all rows of a hot key. Null keys form one group. A total that overflows
    the type of ``value`` is null.
    """
    num_salts = _max_salts(rows)
    salted_key = F.struct(
        F.col(key).alias("key"),
        F.pmod(F.xxhash64(salt), F.lit(num_salts)).alias("salt"),
    )
    salted_rows = rows.select(salted_key.alias("group"), F.struct("*").alias("row"))
    decimal_value = F.col("row")[value].cast("decimal(28)")
    partial_sums = salted_rows.groupBy("group").agg(F.sum(decimal_value).alias("sum"))
    group_total = (
        F.sum("sum")
        .over(Window.partitionBy("group.key"))
        .try_cast(rows.schema[value].dataType)
    )
    return salted_rows.join(
        partial_sums.select("group", group_total.alias("sum")), "group"
    ).select("row.*", F.col("sum").alias(output_col))
