"""Test chunked BPE encoding against the reference tokenizer's full-text encoding."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gablecast.llm import bpe, queries
from gablecast.llm.batches import flatten, split
from gablecast.llm.vocabulary import ID_TYPE, Vocabulary
from gablecast.sources.tables import create_small_df
from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\u00a0",
    "\u0085",
    "\u2028",
    "\u3000",
    "\x1c",
    "'",
    "'s",
]
EDGE_CASE_FRAGMENTS += [
    "ll",
    "a",
    "the",
    "é",
    "à",
    "漢",
    "🙂",
    "1",
    "000",
    "!",
    "==",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_FRAGMENTS += [".", ",", "...", ".'s", "z.", "Z,"]
texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(texts, min_size=1, max_size=4), st.randoms())
def test_repairs_arbitrary_chunk_boundaries(vocabulary, tokenizer, batch, rng):
    data, bounds = flatten(pa.array(batch))
    random_offsets = [
        offset for offset in np.flatnonzero(data & 0xC0 != 0x80) if rng.random() < 0.2
    ]
    chunk_bounds = np.union1d(bounds, np.array(random_offsets, np.int64))
    ids, _ = flatten(vocabulary.encode(split(data, chunk_bounds)), ID_TYPE)
    repaired = bpe.repair_chunk_boundaries(
        vocabulary, data, bounds, chunk_bounds, ids
    ).to_pylist()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in repaired] == expected


def test_word_cache_is_bounded_and_preserves_token_ids(spark, tokenizer, monkeypatch):
    monkeypatch.setattr("gablecast.llm.vocabulary.MAX_KNOWN_WORDS", 150)
    vocabulary = Vocabulary.load(spark)
    for text in [
        *(generate_text(n % 3, 300) for n in range(6)),
        "",
        "one",
        f"{generate_text(1, 40)} {'x' * 99}",
    ]:
        ids, _ = flatten(vocabulary.encode(pa.array([text])), ID_TYPE)
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        words = vocabulary.shared.value["known"]["word"].to_pylist()
        assert len(set(words)) == len(words) <= 150 and max(map(len, words)) <= 64


def chunks(text):
    data, bounds = flatten(pa.array([text]))
    return split(data, bpe.chunk_bounds(data, bounds)).to_pylist()


def test_chunking_is_independent_of_passage_offset():
    passage = generate_text(1, 2000, "fr")
    passage_chunks = chunks(passage)
    assert len(passage_chunks) > 20
    assert set(passage_chunks[2:-1]) <= set(
        chunks(f"{generate_text(2, 33)} {passage} {generate_text(3, 10)}")
    )


def test_duplicate_chunks_are_encoded_once_and_reused(
    spark, vocabulary, tokenizer, monkeypatch
):
    captured_dfs, original_fn = [], bpe._encoded_once
    monkeypatch.setattr(
        bpe,
        "_encoded_once",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    overlapping_rows = [
        (100 + n, f"{generate_text(n + 50, n + 20)} {generate_text(99, 800, 'de')}")
        for n in range(4)
    ]
    hot_key_rows = [
        (n, "One notice that a large part of the corpus has.") for n in range(200, 2200)
    ]
    rows = make_edge_case_documents() + overlapping_rows + hot_key_rows
    actual = bpe.encode(create_documents_df(spark, rows), vocabulary, True).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in actual
    ) == Counter(
        (
            doc_id,
            tuple(tokenizer.encode(text or "", add_special_tokens=False).ids),
            text or "",
        )
        for doc_id, text in rows
    )
    counts = Counter(chunk for _, text in rows for chunk in chunks(text or ""))
    duplicates = [
        chunk
        for chunk in counts
        if counts[chunk] > 1 and len(chunk) >= bpe.MIN_CHUNK_BYTES
    ]
    assert sum(row.reused_bytes for row in actual) == sum(
        len(c) * counts[c] for c in duplicates
    )
    assert captured_dfs[0].count() == len(duplicates)
    assert next(row.reused_bytes for row in actual if row.doc_id == 100) >= 4000


def test_decode_matches_reference_tokenizer(spark, vocabulary, tokenizer):
    rng = random.Random(4)
    sequences = [
        rng.choices([*range(300), 50256, 60000], k=rng.randint(0, 20))
        for _ in range(200)
    ]
    df = create_small_df(
        spark, [(ids,) for ids in [*sequences, None, [None, 64]]], "ids array<int>"
    )
    actual = [
        row[0] for row in df.select(bpe.decode(F.col("ids"), vocabulary)).collect()
    ]
    assert actual == [
        *tokenizer.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encodes_empty_input_and_null_text(spark, vocabulary, rows):
    actual = bpe.encode(create_documents_df(spark, rows), vocabulary).collect()
    assert [tuple(row) for row in actual] == [(doc_id, [], 0) for doc_id, _ in rows]


def test_corpus_round_trip_digests_match_reference(spark, small_dir, tokenizer):
    expected = []
    for doc_id, text in (
        queries.documents(spark, small_dir).select("doc_id", "text").collect()
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    actual = queries.token_round_trip(spark, small_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)
