"""Test that each pipeline stage filters out only the documents it targets."""

import numpy as np
import pytest

import corpus_pipeline
from gablecast.llm.vocabulary import ID_TYPE
from gablecast.sources.tables import create_small_df
from gablecast.workspace import materialize
from tests.llm.made_up import SYLLABLES_BY_LANG, generate_text, add_conflicting_columns

SCHEMA = "doc_id long, text string, lang string"


def test_each_stage_filters_expected_documents(spark, tmp_path):
    # All documents are synthetic.
    clean = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES_BY_LANG] * 20)
    ]
    clean += [
        (60, generate_text(60, 30_000), None),
        (None, generate_text(61, 80), "en"),
    ]
    low_quality = [(100, None, "en"), (101, "", None), (102, "buy now " * 100, "en")]
    to_cyrillic = str.maketrans("thingerwousadly", "тхингервоусадлы")
    unknown_lang = [(200, generate_text(200, 100).translate(to_cyrillic), None)]
    duplicates = [
        clean[0],
        (300, clean[1][1], "fr"),
        (301, f"{clean[2][1]} ende", "de"),
    ]
    docs_df = add_conflicting_columns(
        create_small_df(spark, clean + low_quality + unknown_lang + duplicates, SCHEMA)
    )

    input_dtypes = docs_df.dtypes
    expected = [clean + unknown_lang + duplicates, clean + duplicates, clean]
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == input_dtypes
        assert sorted((row[:3] for row in docs_df.collect()), key=repr) == sorted(
            rows, key=repr
        )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == {doc_id for doc_id, _, _ in clean}


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1, 60), None)]])
def test_handles_empty_and_single_document_corpora(spark, tmp_path, rows):
    create_small_df(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)


def test_training_sequences_contain_tokens_of_retained_documents(
    spark, tmp_path, tokenizer
):
    text = generate_text(1, 60)
    rows = [(1, text, None), (2, text, None), (3, "too short", None)]
    create_small_df(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    [sequence] = corpus_pipeline.training_sequences(spark, str(tmp_path)).collect()
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == [
        *ids,
        0,
    ] and sequence.doc_ids == [1]
