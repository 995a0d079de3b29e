"""Test quality metrics against a Python reference, and ablations against rerunning the filter."""

import random
import re
import unicodedata
from collections import Counter

import pytest

from gablecast.llm import quality, queries
from gablecast.workspace import materialize
from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "mostly_repeats": " ".join([generate_text(2, 30).replace("\n", " ")] * 3),
    "odd_word_length": " ".join(word * 4 for word in generate_text(3, 60).split()),
    "many_symbols": generate_text(4, 60).replace(" ", " | "),
    "mostly_repeated_lines": generate_text(5, 200) + "\nmenu" * 20,
    "few_letters": generate_text(6, 60).replace(" ", " ........ "),
    "mostly_capitals": generate_text(7, 60).upper(),
    "many_digits": " ".join(
        f"{word}{n:04}" for n, word in enumerate(generate_text(8, 60).split())
    ),
}


def compute_expected_metrics(text):
    text = text or ""
    words = re.findall(quality.WORD, text)
    lines = [line for line in text.split("\n") if re.search(quality.WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "é ", "a\n", "\n", "#\r\n", "\u00a0"]
    rows = make_edge_case_documents() + [
        (100 + n, "".join(rng.choices(parts, k=n))) for n in range(60)
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = quality.ledger(create_documents_df(spark, rows)).select(columns).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (key, *compute_expected_metrics(text)) for key, text in rows
    )


def test_failure_bits_are_set_only_for_low_quality_texts(spark):
    rows = [
        *enumerate(LOW_QUALITY_TEXTS.values()),
        (100, generate_text(9, 50)),
        (101, generate_text(9, 400, "fr")),
    ]
    metrics_df = quality.ledger(create_documents_df(spark, rows))
    failures = dict(metrics_df.select("doc_id", "failures").collect())
    assert [
        rule
        for n, rule in enumerate(LOW_QUALITY_TEXTS)
        if not failures[n] & quality.RULE_BITS[rule]
    ] == []
    assert failures[100] == failures[101] == 0


def test_filter_preserves_schema_and_tokenizes_text_once(spark):
    docs = create_documents_df(spark, make_edge_case_documents())
    valid_df = quality.filter_by_policy(docs)
    assert valid_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in valid_df.collect()) == {
        7: 2,
        8: 2,
        None: 1,
        2**63 - 1: 1,
    }
    assert (
        valid_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("regexp_extract_all")
        == 1
    )


def test_ablations_equal_filtering_without_the_rule(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        LOW_QUALITY_TEXTS["too_short"].upper(),
        generate_text(1, 80),
        None,
    ]
    metrics_df = materialize(
        quality.ledger(create_documents_df(spark, list(enumerate(texts)))), "ledger"
    )
    metrics = metrics_df.collect()

    def apply_rules(rules):
        return [
            row
            for row in metrics
            if not any(row.failures & quality.RULE_BITS[r] for r in rules)
        ]

    ablations = {
        (row.version, row.rule): row
        for row in quality.compute_ablations(metrics_df).collect()
    }
    for policy in quality.POLICIES:
        for rule in policy.rules:
            row, baseline = ablations.pop((policy.version, rule)), apply_rules(
                policy.rules
            )
            regained = [
                doc
                for doc in apply_rules(set(policy.rules) - {rule})
                if doc not in baseline
            ]
            assert (row.kept_docs, row.regained_docs) == (len(baseline), len(regained))
            assert row.regained_words == sum(doc.n_words for doc in regained)
            assert row.failing_docs == len(metrics) - len(apply_rules([rule]))
            if rule == "mostly_repeats":
                assert row.always_with & quality.RULE_BITS["some_repeats"]
    assert not ablations


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert quality.filter_by_policy(docs).count() == 0
    assert quality.compute_ablations(quality.ledger(docs)).count() == 0


def test_rejects_unknown_rule():
    with pytest.raises(ValueError, match="no such rule: rhymes"):
        quality.Policy(4, ("too_short", "rhymes"))


def test_quality_verdicts_query_matches_reference(spark, medium_dir):
    texts = dict(
        queries.documents(spark, medium_dir).select("doc_id", "text").collect()
    )
    results = queries.quality_verdicts(spark, medium_dir).collect()
    for row in results:
        text = texts.pop(row.doc_id)
        words, chars, symbols, duplicate_lines, repeated_words = (
            compute_expected_metrics(text)
        )
        category_counts = Counter(map(unicodedata.category, text))
        letters = sum(
            count for category, count in category_counts.items() if category[0] in "LM"
        )
        lines = sum(bool(re.search(quality.WORD, line)) for line in text.split("\n"))
        base_failed = words < 50 or 2 * repeated_words > words
        checks = (
            3 * words <= chars <= 12 * words,
            10 * symbols <= words and 2 * duplicate_lines <= lines,
            10 * letters >= 6 * chars and 2 * category_counts["Lu"] <= letters,
            10 * len(re.findall("[0-9]", text)) <= 3 * chars,
        )
        assert row[1:8] == (
            *compute_expected_metrics(text),
            base_failed,
            all(checks) and not base_failed,
        )
    assert not texts and len({row[6:8] for row in results}) == 3
    standard_ablations = (
        queries.quality_ablations(spark, medium_dir).filter("version = 2").collect()
    )
    assert {row.kept_docs for row in standard_ablations} == {
        sum(row.kept for row in results)
    }
