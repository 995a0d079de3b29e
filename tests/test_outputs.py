"""Tests that outputs are replaced atomically without losing existing data at the output path."""

import pytest
from pyspark.sql import functions as F
from gablecast.sources.outputs import current, find_latest_versions, store


def ids(df):
    return sorted(row.id for row in df.collect())


def read_folder_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_failed_write_preserves_previous_version(spark, tmp_path):
    output_path = str(tmp_path)
    store(spark.range(3), output_path)
    with pytest.raises(Exception, match="stopped"):
        store(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "stopped").isNull()),
            output_path,
        )
    assert ids(spark.read.parquet(current(spark, output_path))) == [0, 1, 2]
    store(spark.range(0), output_path)
    assert ids(spark.read.parquet(current(spark, output_path))) == []


def test_new_version_can_be_derived_from_previous_version(spark, tmp_path):
    first_df = store(spark.range(3), str(tmp_path))
    second_df = store(first_df.selectExpr("id + 10 AS id"), str(tmp_path))
    assert (ids(first_df), ids(second_df)) == ([0, 1, 2], [10, 11, 12])


def test_glob_resolves_latest_version_of_each_output(spark, tmp_path):
    for i, name in enumerate("aab"):
        store(spark.range(i, i + 1), f"{tmp_path}/{name}")
    assert ids(spark.read.parquet(*find_latest_versions(spark, f"{tmp_path}/*"))) == [
        1,
        2,
    ]
    with pytest.raises(ValueError, match="matches 2 outputs"):
        current(spark, f"{tmp_path}/*")
