"""Test that shards are complete, contiguous and balanced, even with hot keys or duplicate rows."""

import zlib
from bisect import bisect
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gablecast.llm import queries, sharding
from tests.llm.made_up import create_documents_df, make_edge_case_documents


def assert_contiguous_slots(rows: pd.DataFrame):
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def assign(df, num_shards=8):
    return sharding.assign_shards(df, F.col("key"), F.col("size"), num_shards)


@pytest.mark.parametrize(
    "doc_id, key, size",
    [
        ("id", "if(id % 3 = 0, 'hot', string(id))", "1 + id % 500"),
        ("id", "if(id % 3 = 0, NULL, string(id))", "if(id % 3 = 0, NULL, 5000)"),
        ("if(id % 3 = 0, 0, id)", "if(id % 3 = 0, '0', string(id))", "10"),
    ],
    ids=["hot key", "many weightless rows", "one row repeated"],
)
def test_skewed_input_produces_balanced_shards_and_small_ranges(
    spark, monkeypatch, doc_id, key, size
):
    ranges, assign_ranges = [], sharding._deal
    monkeypatch.setattr(
        sharding,
        "_deal",
        lambda splits, n: ranges.extend(splits) or assign_ranges(splits, n),
    )
    columns = (f"{doc_id} AS doc_id", f"{key} AS key", f"{size} AS size")
    rows = assign(spark.range(30_000).selectExpr(*columns)).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == 30_000 and len(sizes) == 8
    assert sizes.max() < 1.03 * sizes.mean()
    assert max(key_range.rows for key_range in ranges) < 500
    assert_contiguous_slots(rows)


def test_assignments_follow_key_order_regardless_of_partitioning(spark, tmp_path):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id % 700) AS key", "id AS size"
    )
    assigned = assign(df)
    assert sorted(assigned.collect()) == sorted(assign(df.repartition(5)).collect())
    sharding.write_shards(assigned, str(tmp_path / "shards"))
    for shard in range(8):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        rows = pd.concat(map(pd.read_parquet, files))
        assert list(rows.slot) == list(range(len(rows)))
        assert list(zip(rows.key, rows.doc_id)) == sorted(zip(rows.key, rows.doc_id))


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), make_edge_case_documents()[:1], []]
)
def test_preserves_rows_and_columns_for_edge_cases(spark, rows):
    docs = create_documents_df(spark, rows)
    assigned = sharding.assign_shards(docs, F.md5("text"), F.length("text"), 4)
    assert assigned.columns == docs.columns
    assert Counter(row[:2] for row in assigned.collect()) == Counter(rows)
    assert_contiguous_slots(assigned.select("shard", "slot").toPandas())


def test_corpus_shards_are_complete_and_balanced(spark, medium_dir):
    texts = dict(
        queries.documents(spark, medium_dir).select("doc_id", "text").collect()
    )
    rows = queries.balanced_shards(spark, medium_dir).toPandas()
    assert sorted(zip(rows.doc_id, rows["size"], rows.text_crc32)) == sorted(
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    )
    sizes = rows.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(16)) and sizes.max() < 1.02 * sizes.min()
    assert rows.groupby("text_crc32").shard.nunique().max() == 1
    assert_contiguous_slots(rows)


def test_assignments_match_global_sort_split_at_range_boundaries(spark, monkeypatch):
    ranges, assign_ranges = [], sharding._deal
    monkeypatch.setattr(
        sharding,
        "_deal",
        lambda splits, n: ranges.extend(splits) or assign_ranges(splits, n),
    )
    columns = "id AS doc_id", "string(id * 7919 % 1500) AS key", "1 + id % 90 AS size"
    rows = (
        assign(spark.range(4000).selectExpr(*columns))
        .toPandas()
        .sort_values(["key", "doc_id"])
    )
    boundaries = [r.start[:2] for r in ranges]
    shards = [s for s, _ in assign_ranges(ranges, 8)]
    expected = [
        shards[bisect(boundaries, sort_key) - 1]
        for sort_key in zip(rows.key, rows.doc_id)
    ]
    assert list(rows.shard) == expected
    assert list(rows.slot) == list(rows.groupby("shard").cumcount())


def test_raises_if_ranges_remain_oversized_after_max_passes(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="still overfull"):
        assign(spark.range(500).selectExpr("1 AS doc_id", "'same' AS key", "1 AS size"))
