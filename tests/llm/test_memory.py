"""Test that driver-side steps release their working memory when they finish."""

import gc

from gablecast.llm import language, vocabulary


def test_language_model_fit_releases_memory_after_sample_is_freed(spark, monkeypatch):
    live_counts = []

    def count_examples():
        live_counts.append(
            sum(type(obj) is language._Example for obj in gc.get_objects())
        )

    gc.collect()
    monkeypatch.setattr(language, "release_freed_memory", count_examples)
    docs = spark.createDataFrame(
        [("the house", "en"), ("das Haus", "de")], ["text", "lang"]
    )
    language.LanguageModel.fit(docs)
    assert live_counts == [2, 0]


def test_loading_a_tokenizer_releases_memory(spark, monkeypatch):
    release_calls = []
    monkeypatch.setattr(
        vocabulary, "release_freed_memory", lambda: release_calls.append(True)
    )
    assert len(vocabulary.Vocabulary.load(spark).token_sizes()) > 50_000
    assert release_calls == [True]
