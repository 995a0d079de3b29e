"""Test licence scanning against a brute-force search and on edited notices."""

import random
import re
from collections import Counter

import pytest

from gablecast.llm import queries
from gablecast.llm.license_templates import BASE_PHRASES, NOTICES, TEMPLATES, Template
from gablecast.llm.licenses import WORD, scan_licenses
from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


def tokenize_words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def find_template_matches(text, templates):
    words = tokenize_words(text)
    patterns = [
        (template.label, tokenize_words(template.text)) for template in templates
    ]
    return sorted(
        (start, label)
        for label, pattern in patterns
        for start, word in enumerate(words)
        if word == pattern[0] and words[start : start + len(pattern)] == pattern
    )


def test_finds_all_exact_matches(spark):
    rng = random.Random(1)
    parts = [
        "CC BY ",
        "cc-",
        "by_",
        "All rights ",
        "reserved.",
        "general\npublic ",
        "LICENSE ",
    ]
    rows = [(100 + n // 2, "".join(rng.choices([*parts, "é"], k=n))) for n in range(80)]
    rows += [
        *make_edge_case_documents(),
        *rows[-3:],
        (None, "cc by"),
        (99, "cc by " * 5000),
    ]
    actual = Counter(
        (row.doc_id, row.n_words, *sorted((s.first_word, s.label) for s in row.spans))
        for row in scan_licenses(create_documents_df(spark, rows)).collect()
    )
    assert actual == Counter(
        (n, len(tokenize_words(text)), *find_template_matches(text, TEMPLATES))
        for n, text in rows
    )


def test_fuzzy_match_finds_edited_notice_but_not_scrambled_or_truncated(spark):
    notice = tokenize_words(
        next(template.text for template in NOTICES if template.label == "mit")
    )
    # Synthetic word edits: two insertions, one deletion and one substitution.
    edited = [
        *notice[:7],
        "and",
        "gladly",
        *notice[7:14],
        *notice[15:20],
        "our",
        *notice[21:],
    ]
    scrambled = [
        word for start in range(24, -1, -4) for word in notice[start : start + 4]
    ]
    rows = [
        (doc_id, f"{generate_text(1, 10)} {' '.join(words)} {generate_text(2, 10)}")
        for doc_id, words in enumerate([edited, scrambled, notice[:12]])
    ]
    spans = {
        row.doc_id: row.spans
        for row in scan_licenses(create_documents_df(spark, rows)).collect()
    }
    score = pytest.approx(1 - 4 / len(edited))
    assert [tuple(span) for span in spans[0]] == [
        (10, 9 + len(edited), "mit", False, score)
    ]
    assert spans[1] == spans[2] == []


def test_matches_custom_templates_of_any_length(spark):
    templates = [
        Template("one", "Kelvin"),
        Template("echo", "no no no no"),
        Template("fr", "É a"),
    ]
    docs = create_documents_df(
        spark, [(1, "\u212aelvin KELVIN no no no no no é a É A")]
    )
    spans = scan_licenses(docs, templates).first().spans
    exact_matches = [(span.first_word, span.label) for span in spans if span.score == 1]
    assert exact_matches == [(1, "one"), (2, "echo"), (3, "echo"), (9, "fr")]


@pytest.mark.parametrize("templates", [[], [Template("blank", "...")]])
def test_rejects_templates_without_words(spark, templates):
    with pytest.raises(ValueError, match="needs templates"):
        scan_licenses(create_documents_df(spark, []), templates)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0


def test_license_labels_query_matches_reference(spark, medium_dir):
    texts = dict(
        queries.documents(spark, medium_dir).select("doc_id", "text").collect()
    )
    rows = queries.license_labels(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        base_hits, all_hits = (
            find_template_matches(texts[row.doc_id], templates)
            for templates in (BASE_PHRASES, TEMPLATES)
        )
        starts = [start for start, _ in base_hits] or [None]
        assert (row.n_base, row.first_word, row.last_word) == (
            len(base_hits),
            starts[0],
            starts[-1],
        )
        assert row.base_labels == ",".join(sorted({label for _, label in base_hits}))
        assert row.labels == ",".join(sorted({label for _, label in all_hits}))
        assert row.score == bool(all_hits)
