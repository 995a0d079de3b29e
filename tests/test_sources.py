"""CSV files, ingest validation, keyed tables and the shared workspace."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from gablecast.plans.ingest import run_ingest, run_merge
from gablecast.schemas import TEMPLATE_SCHEMA
from gablecast.sources import files, sale_lines
from gablecast.sources.keyed_table import KeyedTable
from gablecast.workspace import shared_root
from tests.made_up import make_edge_case_lines, create_df, make_notice, make_sale

NAME_VALUE_SCHEMA = StructType().add("name", "string").add("value", "double")


def inject_failure(df):
    """Add a filter that raises on evaluation to simulate an interrupted job."""
    return df.filter(F.assert_true(F.rand() > 1, "stopped").isNull())


def create_session_with_split_size(spark, max_partition_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    return session


def test_ingest_is_idempotent(spark, tmp_path):
    lines = make_edge_case_lines()
    run_ingest(create_df(spark, lines, "sale_csv_lines"), str(tmp_path / "lines"))
    stored_df = run_ingest(
        create_df(spark, lines, "sale_csv_lines"), str(tmp_path / "lines")
    )
    assert sorted(row.line_id for row in stored_df.collect()) == [
        line["line_id"] for line in lines
    ]
    rejected = sale_lines.quarantine(stored_df).collect()
    assert {row.reason for row in rejected} == {"shape", "number", "required"}
    assert all(row.raw_line == lines[row.line_id - 1]["raw_line"] for row in rejected)


def test_keyed_table_upserts_match_dict_updates_across_compactions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["name"], NAME_VALUE_SCHEMA, max_change_sets=2
    )
    assert table.read().isEmpty() and table.latest_version() is None
    snapshots = [{}]
    for version, names in enumerate(
        [["a", None], ["b"], [None, "a"], ["c", "b"], [], ["c"]]
    ):
        changes = dict.fromkeys(names, float(version))
        table.upsert(
            spark.createDataFrame(list(changes.items()), NAME_VALUE_SCHEMA), version
        )
        snapshots.append(snapshots[-1] | changes)
        assert sorted(table.read().collect(), key=lambda row: repr(row[0])) == sorted(
            snapshots[-1].items(), key=lambda row: repr(row[0])
        )
    assert dict(table.read(before=3).collect()) == snapshots[3]
    keys_df = spark.createDataFrame([(None,), (None,), ("c",), ("z",)], "name string")
    assert dict(table.read_keys(keys_df).collect()) == {None: 2, "c": 5}
    assert not any("0000000000" in path for path in table.read().inputFiles())


def test_single_key_batch_reads_and_rewrites_only_its_partition(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["name"],
        NAME_VALUE_SCHEMA,
        max_change_sets=1,
        part_rows=200,
    )
    df = spark.range(3000).selectExpr("string(id) AS name", "0D AS value")
    table.replace(df.filter("name < 150"), 0)
    table.upsert(df.filter("name >= 100"), 1)
    update_df = spark.createDataFrame([("7", 1.0)], NAME_VALUE_SCHEMA)
    assert spark.read.parquet(*table.read_keys(update_df).inputFiles()).count() <= 200
    for version in (2, 3):
        table.upsert(update_df, version)
    rows_written = [
        spark.read.parquet(f"{tmp_path}/*{version}/attempt-*").count()
        for version in (2, 3)
    ]
    assert 1 == rows_written[0] < rows_written[1] <= 200
    assert tuple(table.read().agg(F.count("*"), F.sum("value")).first()) == (3000, 1)
    # Simulate a crash partway through updating the latest-version pointer.
    files.write_text(spark, f"{tmp_path}/_LATEST")
    assert table.latest_version() == 3


def test_batch_of_new_ids_reads_at_most_two_partitions(spark, tmp_path):
    def make_range_df(*bounds):
        return spark.range(*bounds).withColumn("value", F.lit(float(len(bounds))))

    table = KeyedTable(
        spark, str(tmp_path), ["id"], make_range_df(0).schema, part_rows=1000
    )
    table.upsert(make_range_df(-64_000, 64_000, 2), 0)
    assert 115 < len(list(tmp_path.glob("*0/*/_part=*"))) < 140
    assert not table.read_keys(make_range_df(64_000, 64_500)).inputFiles()
    overlapping_df = make_range_df(1001, 1501)
    matched_df = table.read_keys(overlapping_df)
    assert len(matched_df.inputFiles()) <= 2 and matched_df.count() == 250
    table.upsert(make_range_df(64_000, 64_500), 1)
    assert 1 <= len(list(tmp_path.glob("*1/*/_part=*"))) <= 3
    table.upsert(overlapping_df.union(spark.sql("SELECT bigint(NULL), 2D")), 2)
    assert dict(table.read().groupBy("value").count().collect()) == {3: 63_750, 2: 1001}


def test_version_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["name"], NAME_VALUE_SCHEMA)
    first_df, second_df = (
        spark.createDataFrame([("a", value)], NAME_VALUE_SCHEMA) for value in (1.0, 2.0)
    )
    table.upsert(first_df, 0)
    table.upsert(second_df, 0)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(inject_failure(second_df.repartition(2)), 1)
    assert table.read().collect() == [("a", 1.0)]
    table.upsert(second_df, 1)
    assert table.read().collect() == [("a", 2.0)]


def test_failed_merge_preserves_the_table_and_retries_are_idempotent(spark, tmp_path):
    sales = create_df(spark, [make_sale(1), make_sale(2)])
    notices = [
        make_notice(1, 5, 2, price=None),
        make_notice(2, 4, 2),
        make_notice(3, 0, 3, price=7.0),
    ]
    feed = create_df(spark, notices, "sale_feed")
    initial_df = run_merge(sales, feed.limit(0), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        run_merge(sales, inject_failure(feed.repartition(2)), str(tmp_path))
    assert initial_df.count() == 2
    for _ in range(2):
        merged_df = run_merge(sales, feed, str(tmp_path))
        assert dict(merged_df.select("sale_id", "price").collect()) == {
            1: 300_000,
            2: None,
            3: 7,
        }


def make_fake_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_root_requires_checkpoint_dir_outside_local_mode():
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert shared_root(make_fake_session("yarn", conf)) == "hdfs:///shared"
    assert Path(shared_root(make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_fake_session("yarn", {}))
