"""Four-stage pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to the similarity join. Each stage is materialized as
Parquet before the next reads it, and returns an empty result for empty input. To write the
sequences, run ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gablecast.llm import packing
from gablecast.llm.jaccard import JaccardJoin
from gablecast.llm.language import LanguageModel
from gablecast.llm.quality import filter_by_policy
from gablecast.llm.queries import documents, packing_manifest
from gablecast.llm.vocabulary import Vocabulary
from gablecast.session import build_session
from gablecast.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the standard quality policy.

    Null and empty texts are dropped, and long texts are evaluated without truncation. Rows are
    evaluated independently, so duplicates get the same result and no tie-breaking is needed. Other
    columns pass through unchanged, even if they are null or their names conflict.
    """
    return filter_by_policy(docs)


def drop_unclear_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents accepted by a language classifier trained on the corpus's own labels.

    Texts that are null, empty or contain no letters are dropped, and long texts are not truncated.
    A null ``lang`` only excludes a row from training. Ties go to the first language by name.
    Duplicate rows get the same result. Other columns pass through unchanged, even if they are null
    or their names conflict.
    """
    return LanguageModel.fit(docs).keep_accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Texts are compared without truncation. Null and empty texts never count as duplicates and are
    kept. Null ids sort last, and one row is kept on a tie, such as between identical rows. Other
    columns pass through unchanged, even if they are null or their names conflict.
    """
    return JaccardJoin.of(docs).one_per_class()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a manifest with each document piece's position in sequences of 2,048 tokens.

    A null or empty text yields only the end token, and long texts are split. Duplicate rows, rows
    with a null id and pieces of equal length each get their own position. Other columns are ignored.
    """
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("language_id", drop_unclear_language),
    ("jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in a data directory and return the packing manifest.

    The first stage drops null and empty texts, and no stage truncates long ones. The third stage
    keeps one row per group of duplicate texts or rows, even if their ids tie. Extra columns of any
    name pass through the three filters unchanged. Empty input returns an empty result.
    """
    return _apply_stages(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sequences described by the manifest from ``run``, including their token ids."""
    filtered_docs = _apply_stages(STAGES[:-1], spark, sf_dir)
    return packing.assemble_sequences(
        packing.pack(packing.split_into_pieces(filtered_docs, Vocabulary.load(spark)))
    )


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    training_sequences(build_session("corpus-pipeline"), data_dir).write.parquet(output)
