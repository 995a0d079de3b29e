"""Test that SkewedLookup matches a regular join and distributes hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gablecast.llm.frames import SkewedLookup


@pytest.fixture
def rows(spark):
    """Create skewed rows: a third with key 0, a third with null keys, and the rest with rare keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 + 1 END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


def build_lookup(keys_df, skewed_df):
    lookup_df = keys_df.selectExpr("id AS key", "-id AS value")
    return SkewedLookup(lookup_df, "key", F.lit(16), skewed_df.groupBy("key").count())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_regular_join(spark, rows, without_broadcasts, how):
    lookup = build_lookup(spark.range(0, 2000, 2), rows)
    actual_df = lookup.join(rows, F.col("id"), how)
    expected_df = rows.join(lookup.entries, "key", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


@pytest.mark.parametrize("first_key", [0, 1])
def test_distributes_hot_and_null_keys_with_or_without_match(
    spark, rows, without_broadcasts, uncoalesced, first_key
):
    joined_df = build_lookup(spark.range(first_key, 500), rows).join(rows, F.col("id"))
    partition_sizes = Counter(
        partition_id
        for _, partition_id in joined_df.select(
            "value", F.spark_partition_id()
        ).collect()
    )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 2000


def test_join_of_empty_inputs_is_empty(spark, rows, without_broadcasts):
    assert (
        build_lookup(spark.range(0), rows.limit(0))
        .join(rows.limit(0), F.col("id"))
        .isEmpty()
    )
