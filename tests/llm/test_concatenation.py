"""Test sequence packing against concatenated token ids from the reference tokenizer."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gablecast.llm import queries
from gablecast.llm.concatenation import END_ID, concatenate_and_cut, sequences
from gablecast.llm.vocabulary import (
    DEFAULT_FILE,
    ID_TYPE,
    WORD_END_FILE,
    WordEndVocabulary,
)
from tests.llm.made_up import create_documents_df, make_edge_case_documents

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "'",
    "'s",
    "'LL",
    "the",
    "A",
    "Σ",
    "İ",
    "e",
]
EDGE_CASE_FRAGMENTS += [
    "́",
    "̸",
    "ᄀ",
    "ᅡ",
    "<",
    ".",
    ",",
    "z.",
    "12",
    "🙂",
    "<|endoftext|>",
]
texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def encoder(spark):
    return WordEndVocabulary.load(spark)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_END_FILE)
    )
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(texts, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, batch):
    encoded = encoder.encode(pa.array(batch, pa.string())).to_pylist()
    assert [(*np.frombuffer(ids, ID_TYPE), END_ID) for ids in encoded] == list(
        map(ids_of, batch)
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        WordEndVocabulary.load(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )


def test_edge_case_documents_round_trip_through_sequences(spark, encoder, ids_of):
    rows = make_edge_case_documents()
    pieces_df = concatenate_and_cut(
        create_documents_df(spark, rows), encoder, window=100
    )
    windows = sequences(pieces_df, window=100).orderBy("sequence_id").collect()
    assert [window.sequence_id for window in windows] == list(range(len(windows)))
    assert {window.length for window in windows[:-1]} == {100}
    actual, pending_ids = Counter(), ()
    for window in windows:
        ids = np.frombuffer(window.ids, ID_TYPE).tolist()
        for offset, length, doc_id, is_doc_start, is_doc_end in window.boundaries:
            assert is_doc_start == (not pending_ids)
            pending_ids += tuple(ids[offset : offset + length])
            if is_doc_end:
                actual[doc_id, pending_ids] += 1
                pending_ids = ()
    assert actual == Counter((doc_id, ids_of(text)) for doc_id, text in rows)


@pytest.mark.parametrize(("documents", "padding"), [(12, 0), (15, 9), (16, 0), (17, 7)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, encoder, documents, padding
):
    pieces_df = concatenate_and_cut(
        create_documents_df(spark, [(1, None)] * documents), encoder, window=12
    )
    last = (
        sequences(pieces_df, window=12, pad_id=9).orderBy("sequence_id").collect()[-1]
    )
    assert (
        np.frombuffer(last.ids, ID_TYPE).tolist()
        == [END_ID] * last.length + [9] * padding
    )


def test_empty_input_produces_no_pieces(spark, encoder):
    assert concatenate_and_cut(create_documents_df(spark, []), encoder).count() == 0


def test_corpus_pieces_are_packed_contiguously(spark, small_dir, ids_of):
    docs = queries.documents(spark, small_dir).select("doc_id", "text").collect()
    ids = {doc_id: ids_of(text) for doc_id, text in docs}
    consumed = Counter()
    pieces_df = queries.concatenated_pieces(spark, small_dir).orderBy(
        "sequence_id", "offset"
    )
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
    ) in pieces_df.collect():
        assert (start, doc_tokens) == (consumed[doc_id], len(ids[doc_id]))
        assert (sequence_id, offset) == divmod(
            consumed.total(), 4096
        ) and offset + length <= 4096
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], ID_TYPE)
        )
        consumed[doc_id] += length
    assert consumed == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
