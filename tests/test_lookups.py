"""Tests for joining string columns to a broadcast lookup table."""

import re

import pytest
from pyspark.sql import functions as F

from gablecast.operators.lookups import Lookup


@pytest.mark.parametrize(
    "hashing", [F.xxhash64, lambda col: F.length(col).cast("long")]
)
def test_lookup_joins_on_hash_and_resolves_collisions_by_value(
    spark, monkeypatch, capsys, hashing
):
    monkeypatch.setattr(F, "xxhash64", hashing)
    lookup_rows = [
        ("a", "x", 1),
        ("a", "X", 2),
        ("a", "", 3),
        ("b", "x", 4),
        ("b", "x ", 5),
    ]
    lookup_df = spark.createDataFrame(
        lookup_rows, "feature string, category string, code int"
    )
    input_rows = [
        (1, "x", "x"),
        (2, "X", "X"),
        (3, "", "x "),
        (4, None, ""),
        (5, "y", None),
    ]
    input_df = spark.createDataFrame(input_rows, "sale_id long, a string, b string")
    joined_df = Lookup(lookup_df, {"a": 1, "b": 2}).attach(
        input_df, ["a", "b"], ["code"]
    )
    joined_df.explain()
    key_types = re.findall(
        r"BroadcastMode\(List\(input\[\d+, (\w+)", capsys.readouterr().out
    )
    assert set(key_types) == {"bigint"}
    actual = sorted(
        map(tuple, joined_df.select("sale_id", "a__code", "b__code").collect())
    )
    assert actual == [
        (1, 1, 4),
        (2, 2, None),
        (3, 3, 5),
        (4, None, None),
        (5, None, None),
    ]
