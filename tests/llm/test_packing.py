"""Test sequence packing against the tokenizer and a sequential bin-packing reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gablecast.llm import packing, queries
from gablecast.sources.tables import create_small_df
from tests.llm.made_up import create_documents_df, make_edge_case_documents


def compute_reference_packed_lengths(lengths, capacity):
    """Return sorted sequence lengths after pairing large chunks and best-fit packing the rest."""
    large = sorted(n for n in lengths if 3 * n > capacity)
    sequences = []
    while large:
        sequences.append(large.pop())
        if pair_candidates := [n for n in large if sequences[-1] + n <= capacity]:
            large.remove(pair_candidates[-1])
            sequences[-1] += pair_candidates[-1]
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_bins := [used for used in sequences if used + length <= capacity]:
            sequences[sequences.index(max(candidate_bins))] += length
        else:
            sequences.append(length)
    return sorted(sequences)


def get_packed_lengths(rows):
    """Return sorted sequence lengths, asserting that chunks and sequence IDs are contiguous."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


def compute_expected_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


@given(st.lists(st.integers(1, 30), max_size=80))
def test_placement_plan_matches_reference_packing(lengths):
    sequence_lengths = Counter()
    for entry in packing.plan_placements(Counter(lengths), 30):
        for i in range(entry.end - entry.first):
            sequence_lengths[entry.first_sequence + i // entry.each] += entry.length
    assert sorted(sequence_lengths.values()) == compute_reference_packed_lengths(
        lengths, 30
    )


def test_placement_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(1)
    counts = {length: rng.randint(1, 10**10) for length in range(1, 2049)}
    plan = packing.plan_placements(counts, 2048)
    assert len(plan) < 20_000
    assert sum(entry.end - entry.first for entry in plan) == sum(counts.values())


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary, tokenizer):
    rows = [
        *make_edge_case_documents(),
        (20, " a" * 63),
        (21, " a" * 64),
        (22, " a" * 127),
    ]
    packed = packing.pack(
        packing.split_into_pieces(create_documents_df(spark, rows), vocabulary, 64), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    actual = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed.collect()
    ]
    assert Counter(actual) == Counter(compute_expected_chunks(tokenizer, rows, 64))
    assert max(map(len, sequences.values())) == 4 * 64


def test_pack_handles_skewed_lengths_and_conflicting_columns(spark, uncoalesced):
    rng = random.Random(2)
    lengths = [rng.choice([7, rng.randint(1, 50)]) for _ in range(3000)]
    rows = [(n // 2, 0, length, "old", "kept") for n, length in enumerate(lengths)]
    schema = "doc_id long, piece int, length long, offset string, number string"
    packed = packing.pack(create_small_df(spark, rows, schema), 50).collect()
    assert get_packed_lengths(packed) == compute_reference_packed_lengths(lengths, 50)
    assert {row.number for row in packed} == {"kept"}


@pytest.mark.parametrize("length", [None, 0, 51])
def test_rejects_invalid_chunk_length(spark, length):
    chunks_df = create_small_df(
        spark, [(1, 0, length)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="between 1 and 50"):
        packing.pack(chunks_df, 50)


def test_empty_input_returns_empty_manifest(spark):
    assert queries.packing_manifest(create_documents_df(spark, [])).count() == 0


def test_corpus_manifest_matches_reference(spark, small_dir, tokenizer):
    docs = queries.documents(spark, small_dir).select("doc_id", "text").collect()
    expected = [
        (*c[:4], zlib.crc32(c[4]))
        for c in compute_expected_chunks(tokenizer, docs, 2048)
    ]
    rows = queries.packed_pieces(spark, small_dir).collect()
    assert Counter(row[:5] for row in rows) == Counter(expected)
    assert get_packed_lengths(rows) == compute_reference_packed_lengths(
        [row.length for row in rows], 2048
    )
