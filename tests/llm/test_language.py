"""Test language identification on held-out texts."""

import re
import zlib
from collections import Counter
from dataclasses import replace
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from gablecast.llm import queries
from gablecast.llm.language import BUCKET_BITS, LanguageModel, hash_subwords
from gablecast.sources.tables import create_small_df
from tests.llm.made_up import (
    SYLLABLES_BY_LANG,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

LABELLED_TEXTS = [
    (generate_text(n, 40, lang), lang) for lang in SYLLABLES_BY_LANG for n in range(100)
]


def fit(spark, rows, num_partitions=3, **settings):
    docs_df = create_small_df(spark, rows, "text string, lang string").repartition(
        num_partitions
    )
    return LanguageModel.fit(docs_df, **settings)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, [*LABELLED_TEXTS, (None, "xx"), ("123", "yy"), ("words", None)])


def test_subwords_do_not_cross_word_boundaries():
    assert len(hash_subwords("abc")) == 3 + 4 + 3 + 2
    assert sorted(hash_subwords("Ab, 12 é")) == sorted(
        [*hash_subwords("ab"), *hash_subwords("é")]
    )


def test_classifies_short_unseen_texts(model):
    assert model.languages == sorted(SYLLABLES_BY_LANG)
    for lang in SYLLABLES_BY_LANG:
        predictions = {
            model.guess(generate_text(seed, 3, lang))[::2] for seed in range(1000, 1050)
        }
        assert predictions == {(lang, False)}


def test_rejects_unknown_language(model):
    lang, _, rejected = model.guess("Это предложение написано на другом языке")
    assert rejected and lang in model.languages


@pytest.mark.parametrize("text", [None, "", " \n", "12 + 3 = ½ 🙂"])
def test_text_without_letters_is_undetermined(model, text):
    assert model.guess(text) == ("und", 0.0, True)


def test_scores_are_calibrated_to_label_noise(spark):
    # Deliberately mislabel 20% of the training rows.
    wrong_labels = {"en": "fr", "fr": "de", "de": "en"}
    noisy_rows = [
        (text, lang if n % 5 else wrong_labels[lang])
        for n, (text, lang) in enumerate(LABELLED_TEXTS)
    ]
    predict = fit(spark, noisy_rows).guess
    scores = [
        predict(generate_text(seed, 40, lang))[1]
        for lang in SYLLABLES_BY_LANG
        for seed in range(500, 530)
    ]
    assert np.mean(scores) == pytest.approx(0.8, abs=0.1)


def test_model_is_independent_of_partitioning_and_duplicates(spark):
    baseline = fit(spark, LABELLED_TEXTS, 1, sample_rows=90)
    variant = fit(
        spark, LABELLED_TEXTS[::-1] + LABELLED_TEXTS[:1] * 200, 5, sample_rows=90
    )
    assert np.array_equal(baseline.embeddings, variant.embeddings)


def test_filters_edge_case_documents(spark, model):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    accepted_df = model.keep_accepted(docs_df)
    assert accepted_df.dtypes == docs_df.dtypes
    id_counts = Counter(row.doc_id for row in accepted_df.collect())
    assert id_counts >= Counter(
        {7: 2, 8: 2, None: 1, 2**63 - 1: 1}
    ) and not id_counts.keys() & {1, 2, 3, 5}
    assert model.keep_accepted(docs_df.limit(0)).count() == 0


def test_fits_with_zero_or_one_language(spark):
    assert fit(spark, []).guess("words") == ("und", 0.0, False)
    assert fit(spark, LABELLED_TEXTS[:1]).guess("words") == ("en", 1.0, False)


def test_held_out_accuracy_on_corpus(spark, medium_dir):
    labels_df = queries.documents(spark, medium_dir).select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, medium_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 4 == 2 for n in rows.doc_id]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() >= 0.95
    assert rows.score.between(0, 1).all() and rows.rejected.mean() < 0.02


def test_prediction_matches_softmax_of_mean_embedding(model):
    text = f"{generate_text(5, 4)}, 12 {generate_text(6, 4, 'fr').upper()}"
    buckets = []
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        ngrams = (
            f" {word} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(word) + 3 - n)
        )
        for ngram in filter(str.strip, ngrams):
            ngram_hash = reduce(
                lambda acc, char: acc * 0x01000193 + ord(char), ngram, 0
            )
            buckets.append(ngram_hash * 0x9E3779B1 % 2**32 >> 32 - BUCKET_BITS)
    exp_logits = np.exp(
        model.embeddings[buckets].mean(axis=0) @ model.weights / model.temperature
    )
    expected = model.languages[exp_logits.argmax()], pytest.approx(
        exp_logits.max() / exp_logits.sum(), 1e-4
    )
    assert (
        sorted(buckets) == sorted(hash_subwords(text))
        and model.guess(text)[:2] == expected
    )


def test_breaks_language_ties_alphabetically(model):
    assert (
        replace(model, weights=0 * model.weights).guess(generate_text(1, 9, "fr"))[0]
        == "de"
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    relabelled = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    docs_df = queries.documents(spark, small_dir).withColumn("lang", relabelled)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    before_df, after_df = (
        queries.predicted_languages(spark, str(d)) for d in (small_dir, tmp_path)
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())
