"""Test WARC archive round trips and the sort order of the merged capture index."""

import gzip
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gablecast.llm import queries, warc
from gablecast.llm.capture_index import capture_histories, merge_runs, url_key
from gablecast.sources.tables import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.made_up import add_conflicting_columns

# Synthetic pages, some of which mimic WARC record headers and delimiters.
LONG_HTML = "é" * 500
EDGE_CASE_PAGES = [
    (1, "http://example.com/a", LONG_HTML),
    (3, "http://example.com/a", LONG_HTML),
    (3, "http://example.com/a", LONG_HTML),
    (None, None, LONG_HTML),
    (4, "", "x" * 999),
    (5, "http://[broken", "x" * 999),
    (6, "http://example.com/ü x\r\nWARC-Type: revisit", None),
    (7, "no url", ""),
    (8, "http://example.com/b", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (9, "http://example.com/c", " ".join(map(str, range(400_000)))),
]


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


def run_reference_query(pages_df):
    with duckdb.connect() as connection:
        connection.register("pages", pages_df.select("page_id", "html").toArrow())
        return pa.table(connection.sql(queries.ARCHIVED_PAGES_SQL))


@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(list(map(iter, runs)))) == sorted(sum(runs, []))


def test_url_variants_normalize_to_same_key():
    url_variants = [
        "HTTPS://me@WWW.Example.com:443/A/?b=2&a=1#top",
        "http://example.com/a?a=1&b=2",
    ]
    assert set(map(url_key, url_variants)) == {"com,example)/a?a=1&b=2"}
    assert url_key("http://blog.example.com:8080") == "com,example,blog:8080)/"


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []])
def test_odd_pages_are_as_stated(spark, tmp_path, rows):
    pages_df = create_pages_df(spark, rows)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)), run_reference_query(pages_df)
    )


def test_archived_crawl_matches_reference_sql(spark, medium_dir):
    pages_df = spark.read.parquet(f"{medium_dir}/pages.parquet")
    assert_same_rows(
        queries.archived_pages(spark, medium_dir), run_reference_query(pages_df)
    )


def test_index_offsets_locate_every_payload(spark, tmp_path):
    warc.write_archives(
        create_pages_df(spark, EDGE_CASE_PAGES),
        str(tmp_path),
        F.lit(None).cast("timestamp"),
    )
    index_df = capture_histories(warc.list_archives(spark, str(tmp_path)))
    actual_df = index_df.select(
        "page_id", warc.payload_at(F.col("path"), F.col("offset")).cast("string")
    )
    expected = [
        (n, None if n in (1, None) else html or "") for n, _, html in EDGE_CASE_PAGES
    ]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_histories_are_sorted_and_hot_url_spans_partitions(spark, tmp_path):
    pages_df = spark.range(24_000, numPartitions=8).selectExpr(
        "id AS page_id",
        "if(id % 3 = 0, 0, id % 997) || '.example.com' AS url",
        "'x' AS html",
    )
    captured_at = F.timestamp_seconds(F.col("page_id") * 7919 % 5000)
    archives_df = warc.write_archives(
        pages_df, str(tmp_path), captured_at, archive_bytes=600_000
    )
    assert archives_df.count() > 8
    captures = (
        capture_histories(archives_df, run_lines=2700)
        .toPandas()
        .sort_values(["part", "position"])
    )
    sort_keys = list(zip(captures.url_key, captures.timestamp))
    assert sort_keys == sorted(sort_keys) and sorted(captures.page_id) == list(
        range(24_000)
    )
    assert (
        captures.part.value_counts().max() < 2 * len(captures) / captures.part.nunique()
    )


def test_rejects_archive_overwrite_and_detects_corruption(spark, tmp_path):
    pages_df = create_pages_df(spark, EDGE_CASE_PAGES[:1])
    warc.write_archives(pages_df, str(tmp_path), F.current_timestamp())
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path), F.current_timestamp())
    [path] = tmp_path.iterdir()
    valid_bytes = path.read_bytes()
    assert gzip.decompress(valid_bytes).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    # Simulate corruption: a truncated file, a modified payload, and a file that is not an archive.
    modified_bytes = gzip.compress(
        gzip.decompress(valid_bytes).replace("é".encode(), b"ee")
    )
    for corrupt_bytes in (valid_bytes[:-9], modified_bytes, b"plain text"):
        path.write_bytes(corrupt_bytes)
        with pytest.raises(ValueError, match="damaged at byte 0"):
            list(warc.read_archive(str(path)))


def test_shuffle_joins_produce_same_records(spark, tmp_path, without_broadcasts):
    test_odd_pages_are_as_stated(spark, tmp_path, EDGE_CASE_PAGES)
