"""Fitted per-category values, stored in a lookup table because cardinality grows with the data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablecast.workspace import materialize

# Size limit for the broadcast portion of a lookup table.
BROADCAST_BYTES = 128 * 2**20
# Memory overhead per broadcast row, excluding its category string and values.
_ROW_OVERHEAD_BYTES = 96


def categories(
    rows: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into ``feature`` and ``category`` to process them all in one pass."""
    return rows.unpivot(list(keep), list(features), "feature", "category")


def size_in_bytes(n_value_cols: int) -> Column:
    """Return an aggregate expression that estimates the broadcast size of a group of lookup rows."""
    return F.sum(
        2 * F.octet_length("category") + (_ROW_OVERHEAD_BYTES + 8 * n_value_cols)
    )


@dataclass
class Lookup:
    """A table with one row per ``feature`` and ``category``, and each feature's size in bytes."""

    table: DataFrame
    feature_bytes: dict[str, int]

    def attach(
        self, rows: DataFrame, features: Sequence[str], values: Sequence[str]
    ) -> DataFrame:
        """Add ``<feature>__<value>`` for each feature and value, with nulls for unmatched rows.

        The smallest features share one broadcast, up to ``BROADCAST_BYTES``. The rest use shuffle
        joins, with hot keys salted to reduce skew.
        """
        sizes = {feature: self.feature_bytes.get(feature, 0) for feature in features}
        by_size = sorted(features, key=sizes.get)
        running_totals = accumulate(sizes[feature] for feature in by_size)
        small_cols = [
            c for c, total in zip(by_size, running_totals) if total <= BROADCAST_BYTES
        ]
        index = (
            F.array_position(F.lit(small_cols).cast("array<string>"), F.col("feature"))
            - 1
        )
        broadcast_df = self.table.filter(F.col("feature").isin(small_cols)).select(
            _build_join_key(index, "category"),
            F.col("category").cast("string"),
            *values,
        )
        large_cols = by_size[len(small_cols) :]
        hot_keys = _find_hot_keys(rows, large_cols) if large_cols else None

        joined_df = rows
        for feature in reversed(by_size):
            col_names = ["_category", *(f"{feature}__{value}" for value in values)]
            if feature in small_cols:
                entries = F.broadcast(broadcast_df.toDF("_entry_key", *col_names))
                condition = _matches_lookup_entry(feature, small_cols.index(feature))
                joined_df = joined_df.join(entries, condition, "left").drop(
                    "_entry_key"
                )
            else:
                entries = self.table.filter(F.col("feature") == feature).select(
                    "category", *values
                )
                hot_df = F.broadcast(
                    hot_keys.filter(F.col("feature") == feature).drop("feature")
                )
                joined_df = _salted_join(
                    joined_df, entries.toDF(*col_names), feature, hot_df
                )
            joined_df = joined_df.drop("_category")
        return joined_df


def _build_join_key(feature_idx: Column, category_col: str) -> Column:
    """Hash a category to a per-feature integer key, which Spark joins far faster than a string."""
    return F.xxhash64(F.col(category_col).cast("string")).bitwiseXOR(
        feature_idx.cast("long")
    )


def _matches_lookup_entry(feature: str, number: int) -> Column:
    """Build a join condition on the hashed key that also compares strings to rule out collisions.

    The comparison uses ``between`` because Spark would add an equality predicate to the join key.
    """
    same_category = (
        F.col(feature).cast("string").between(F.col("_category"), F.col("_category"))
    )
    return (
        _build_join_key(F.lit(number), feature) == F.col("_entry_key")
    ) & same_category


def _find_hot_keys(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's hot keys, including null, and the number of salts each needs.

    A key is hot if it has more rows than the average shuffle partition. A feature has fewer such
    keys than there are partitions, which bounds their broadcast size.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = max(math.ceil(rows.count() / n_partitions), 1)
    by_key = categories(rows, features).groupBy(
        "feature", F.col("category").alias("_hot")
    )
    salt_counts = by_key.agg(F.ceil(F.count("*") / rows_per_partition).alias("_salts"))
    return materialize(salt_counts.filter("_salts > 1"), "hot-keys")


def _salted_join(
    rows: DataFrame, entries: DataFrame, feature: str, hot: DataFrame
) -> DataFrame:
    """Left join the lookup, salting hot keys and replicating their entries once per salt."""
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = rows.join(
        hot, F.col(feature).eqNullSafe(F.col("_hot")), "left"
    ).withColumn("_salt", F.pmod(F.xxhash64("sale_id"), n_salts))
    salted_entries = entries.join(
        hot, F.col("_category") == F.col("_hot"), "left"
    ).withColumn("_entry_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    condition = [
        F.col(feature) == F.col("_category"),
        F.col("_salt") == F.col("_entry_salt"),
    ]
    return (
        salted_rows.drop(*hot.columns)
        .join(salted_entries.drop(*hot.columns).hint("merge"), condition, "left")
        .drop("_salt", "_entry_salt")
    )
