"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from gablecast.llm import queries
from gablecast.llm.components import connected_components
from gablecast.llm.jaccard import JaccardJoin
from gablecast.llm.minhash import Sieve, signature
from gablecast.sources.tables import create_small_df
from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


def find_similar_pairs(texts):
    """Map pairs of text indices to their Jaccard similarity, where it is at least 0.8."""
    tokenized = [(text or "").lower().split() for text in texts]
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    pairs = {}
    for i, j in combinations([n for n, words in enumerate(tokenized) if words], 2):
        overlap = len(shingles[i] & shingles[j])
        if (
            similarity := overlap / (len(shingles[i]) + len(shingles[j]) - overlap)
        ) >= 0.8:
            pairs[i, j] = similarity
    return pairs


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def compute_expected_clusters(rows):
    pairs = find_similar_pairs([text for _, text in rows])
    components = find_connected_components(range(len(rows)), pairs)
    degrees = Counter(sum(pairs, ()))
    for index, (doc_id, _) in enumerate(rows):
        ids = {rows[member][0] for member in components[index]} - {None}
        yield doc_id, min(ids, default=None), degrees[index]


def make_near_duplicates():
    """Generate near-duplicates: a dense cluster, a chain, and a pair with similarity exactly 0.8."""
    rng = random.Random(1)
    base = generate_text(20, 150).split()
    chain = generate_text(21, 400).split()
    texts = [
        [w if rng.random() > 0.012 else f"edit{n}" for w in base] for n in range(120)
    ]
    texts += [chain[start : start + 100] for start in range(0, 300, 8)]
    texts += [generate_text(22, 14).split()[:length] for length in (14, 12, 10)]
    texts += [["Short", "one"], ["short ", "ONE"], ["short", "two"]]
    rng.shuffle(texts)
    return [(100 + n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return [
        *make_edge_case_documents(),
        *make_near_duplicates(),
        (None, generate_text(7, 120)),
    ]


@pytest.fixture(scope="module")
def join(spark, rows):
    return JaccardJoin.of(create_documents_df(spark, rows), block_nodes=16)


def test_clusters_and_degrees_match_brute_force(join, rows):
    assert Counter(row[:3] for row in join.classes().collect()) == Counter(
        compute_expected_clusters(rows)
    )


def test_each_similar_pair_is_listed_once(join):
    first_ids = {text: doc_id for doc_id, text in reversed(make_near_duplicates())}
    ids = list(first_ids.values())
    pairs = find_similar_pairs(list(first_ids))
    expected = [
        (*sorted((ids[i], ids[j])), similarity) for (i, j), similarity in pairs.items()
    ]
    assert 0.8 in pairs.values()
    assert sorted(
        (*sorted(row[:2]), row[2]) for row in join.links().collect()
    ) == sorted(expected)


def test_one_row_of_each_class_stays(join, rows):
    components = find_connected_components(
        range(len(rows)), find_similar_pairs([text for _, text in rows])
    )
    expected = [
        min(
            (rows[index] for index in component),
            key=lambda row: (row[0] is None, row[0]),
        )
        for component in set(map(frozenset, components.values()))
    ]
    deduplicated_df = join.one_per_class()
    assert deduplicated_df.dtypes == join.docs.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


@pytest.mark.parametrize("shared, survivors", [(160, 500), (100, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    hashes = np.random.default_rng(3).integers(2**64, size=(500, 200), dtype=np.uint64)
    set_size = (200 + shared) // 2
    signature_bytes = b"".join(
        map(signature, [*hashes[:, :set_size], *hashes[:, -set_size:]])
    )
    signatures = np.frombuffer(signature_bytes, np.uint8).reshape(1000, -1)
    indices = np.arange(500)
    assert (
        len(Sieve.of(0.8, 1e-6).prune(signatures, indices, indices + 500)[0])
        == survivors
    )


def test_connected_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10**6), 200)
    edges = [
        *zip(nodes[:25], nodes[1:26]),
        *((nodes[30], leaf) for leaf in nodes[30:100]),
    ]
    edges += [tuple(rng.sample(nodes[100:], 2)) for _ in range(60)]
    actual = connected_components(
        create_small_df(spark, edges, "node long, other long")
    ).collect()
    expected = [
        (node, min(members))
        for node, members in find_connected_components(nodes, edges).items()
    ]
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_empty_input_has_no_clusters_or_pairs(spark):
    join = JaccardJoin.of(create_documents_df(spark, []))
    assert join.classes().count() == join.links().count() == 0


def test_corpus_clusters_match_brute_force(spark, small_dir):
    docs = queries.documents(spark, small_dir).select("doc_id", "text").collect()
    actual = queries.near_duplicate_classes(spark, small_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(compute_expected_clusters(docs))


def test_shuffle_joins_produce_same_clusters(spark, rows, without_broadcasts):
    actual = JaccardJoin.of(create_documents_df(spark, rows)).classes().collect()
    assert Counter(row[:3] for row in actual) == Counter(
        compute_expected_clusters(rows)
    )


def test_shuffle_joins_keep_one_row_per_cluster(join, rows, without_broadcasts):
    test_one_row_of_each_class_stays(join, rows)
