"""Language identification using averaged hashed subword embeddings and a softmax classifier.

The model is trained with stochastic gradient descent on a bounded sample of labelled documents,
then broadcast to classify full texts without a shuffle. A held-out split is used to calibrate the
probabilities and the fraction of unseen subwords allowed in a text of a known language.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.llm.batches import release_freed_memory
from gablecast.llm.frames import struct_constants

UNDETERMINED = "und"
# Maximum number of labelled documents sampled for training, split evenly across languages.
SAMPLE_ROWS = 6_000
MAX_LANGUAGES = 1_000
BUCKET_BITS = 17
DIMENSIONS = 16
LONGEST_SUBWORD = 4
EPOCHS = 6
MIN_STEPS = 8_000
LEARNING_RATE = 0.5
# Reject predictions below this probability, since they are more likely wrong than right.
MIN_CONFIDENCE = 0.5

_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(0.25, 16, 25)
_ROWS_PER_BATCH = 2**16
_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


class _Example(NamedTuple):
    label: int
    buckets: np.ndarray
    counts: np.ndarray


def hash_subwords(text: str) -> np.ndarray:
    """Hash each word's character 1- to 4-grams into buckets, including word boundaries."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, ord(" "))
    hashes = code_points
    ngram_hashes = [code_points[is_letter]]
    in_word = is_letter[:-1] | is_letter[1:]
    for offset in range(1, LONGEST_SUBWORD):
        hashes = hashes[:-1] * np.uint32(0x01000193) + code_points[offset:]
        ngram_hashes.append(hashes[in_word])
        in_word = in_word[:-1] & is_letter[offset:-1]
    return (np.concatenate(ngram_hashes) * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one embedding per bucket and one weight vector per language (max 9 MB)."""

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    familiar: np.ndarray
    temperature: float = 1.0
    min_familiar: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
    ) -> "LanguageModel":
        """Train on the full ``text`` and the ``lang`` of at most ``sample_rows`` documents.

        Rows with no language or no letters are skipped, and duplicate texts count once. Sampling
        is deterministic and depends only on the texts. With no usable rows, the model has no
        languages.
        """
        model = cls._trained(*_sample_examples(docs, sample_rows), seed)
        # The sample is much larger than the model, so release its memory for later steps.
        release_freed_memory()
        return model

    @classmethod
    def _trained(
        cls, languages: list[str], examples: list[_Example], seed: int
    ) -> "LanguageModel":
        release_freed_memory()
        training_set, calibration_set = [], []
        for label in range(len(languages)):
            for i, example in enumerate((e for e in examples if e.label == label), 1):
                (training_set if i % _CALIBRATION_EVERY else calibration_set).append(
                    example
                )
        model = cls(
            languages,
            *_train_sgd(training_set, len(languages), np.random.default_rng(seed)),
        )
        return model._calibrated(calibration_set) if calibration_set else model

    def guess(self, text: str | None, min_confidence: float = MIN_CONFIDENCE) -> tuple:
        """Predict the language of a text, returning (language, probability, rejected).

        A prediction is rejected if its probability is below ``min_confidence`` or too few of the
        text's subwords were seen in training. Null texts and texts without letters are ``und`` and
        rejected. A model with no languages also returns ``und`` for all other texts, but does not
        reject them. Ties are broken alphabetically.
        """
        buckets = hash_subwords(text or "")
        if not (len(buckets) and self.languages):
            return UNDETERMINED, 0.0, not len(buckets)
        probs = _softmax(self._logits(buckets) / self.temperature)
        has_low_coverage = self.familiar.take(buckets).mean() < self.min_familiar
        score = float(probs.max())
        return (
            self.languages[probs.argmax()],
            score,
            bool(has_low_coverage or score < min_confidence),
        )

    def column(
        self, spark: SparkSession, text: Column, min_confidence: float = MIN_CONFIDENCE
    ) -> Column:
        """Apply ``guess`` to each row, giving a struct of ``lang``, ``score`` and ``rejected``."""
        broadcast_params = spark.sparkContext.broadcast(vars(self))

        @F.arrow_udf("lang string, score double, rejected boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            model = LanguageModel(**broadcast_params.value)
            return pa.array(
                [model.guess(t.as_py(), min_confidence) for t in texts],
                _PREDICTION_TYPE,
            )

        return predict_language(text)

    def keep_accepted(
        self, docs: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Filter out rows whose full text is rejected, preserving duplicates and all columns."""
        return docs.filter(
            ~self.column(docs.sparkSession, F.col("text"), min_confidence).rejected
        )

    def _logits(self, buckets: np.ndarray) -> np.ndarray:
        total = np.zeros(DIMENSIONS)
        for start in range(0, len(buckets), _ROWS_PER_BATCH):
            vectors = self.embeddings.take(
                buckets[start : start + _ROWS_PER_BATCH], axis=0
            )
            total += np.ones(len(vectors), np.float32) @ vectors
        return total / len(buckets) @ self.weights

    def _calibrated(self, held_out: Sequence[_Example]) -> "LanguageModel":
        """Fit the softmax temperature and subword coverage threshold on held-out examples.

        The temperature minimizes cross-entropy. As in Platt scaling, labels are smoothed by one
        pseudo-example so that an error-free sample does not cause overconfidence. The threshold is
        half the 1st percentile of coverage, the fraction of a text's subwords seen in training.
        """
        subword_buckets = (
            np.repeat(example.buckets, example.counts) for example in held_out
        )
        logits, coverage = zip(
            *((self._logits(b), self.familiar.take(b).mean()) for b in subword_buckets)
        )
        targets = np.eye(len(self.languages))[[example.label for example in held_out]]
        targets = (targets * len(held_out) + 1 / len(self.languages)) / (
            len(held_out) + 1
        )

        def cross_entropy(temperature: float) -> float:
            return -(
                targets * np.log(_softmax(np.array(logits) / temperature) + 1e-300)
            ).sum()

        temperature = float(min(_TEMPERATURES, key=cross_entropy))
        return replace(
            self, temperature=temperature, min_familiar=np.quantile(coverage, 0.01) / 2
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_examples(
    docs: DataFrame, sample_rows: int
) -> tuple[list[str], list[_Example]]:
    """Return the sorted languages and a stratified sample, counting subwords on the executors."""
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    distinct_counts = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    lang_counts = distinct_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    def count_subwords(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed_counts = pa.array(
                (_pack_counts(text.as_py()) for text in batch["text"]), pa.binary()
            )
            yield batch.drop_columns("text").append_column(
                "bag", packed_counts
            ).drop_null()

    # Scale each text's hash to approximate its rank in a random ordering of its language's texts.
    num_texts = F.map_from_entries(
        struct_constants(lang_counts, "lang string, texts long")
    )[F.col("lang")]
    approx_rank = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "text"), 11)
        / 2**53
        * num_texts
    )
    sample = (
        labelled.select("lang", "text", approx_rank.alias("draw"))
        .filter(F.col("draw") * len(lang_counts) < sample_rows)
        .distinct()
        .mapInArrow(count_subwords, "lang string, draw double, bag binary")
        .orderBy("draw", "lang")
        .limit(sample_rows)
        .toArrow()
    )
    labels = sample["lang"].to_pylist()
    languages = sorted(set(labels))
    return languages, [
        _Example(languages.index(lang), *_unpack_counts(packed.as_py()))
        for lang, packed in zip(labels, sample["bag"])
    ]


def _pack_counts(text: str) -> bytes | None:
    """Compress a text's delta-encoded buckets and their counts. Return None if it has no letters."""
    buckets, counts = np.unique(hash_subwords(text), return_counts=True)
    table = np.array([np.diff(buckets, prepend=0), counts], np.uint32)
    return zlib.compress(table, level=1) if len(buckets) else None


def _unpack_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    deltas, counts = np.frombuffer(zlib.decompress(packed), np.uint32).reshape(2, -1)
    return deltas.cumsum(dtype=np.uint32), counts.astype(
        np.min_scalar_type(counts.max())
    )


def _train_sgd(
    examples: Sequence[_Example], num_languages: int, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one SGD step per example per epoch; return embeddings, weights and a seen-bucket mask.

    Each step drops a random fraction of the example's subwords so the model generalizes to short
    texts.
    """
    embeddings = random.uniform(-0.01, 0.01, (2**BUCKET_BITS, DIMENSIONS)).astype(
        np.float32
    )
    weights = random.standard_normal((DIMENSIONS, num_languages), np.float32)
    seen_buckets = np.zeros(len(embeddings), bool)
    epochs = max(EPOCHS, MIN_STEPS // max(len(examples), 1))
    order = random.permutation(np.repeat(np.arange(len(examples)), epochs))
    for step, example_idx in enumerate(order):
        label, buckets, counts = examples[example_idx]
        seen_buckets[buckets] = True
        sampled_idx = random.permutation(len(buckets))[: 2 ** random.integers(4, 11)]
        buckets = buckets[sampled_idx]
        frequencies = (counts[sampled_idx] / counts[sampled_idx].sum()).astype(
            np.float32
        )
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = frequencies @ vectors
        error = _softmax(mean_embedding @ weights)
        error[label] -= 1
        error *= LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = vectors - np.outer(frequencies, weights @ error)
        weights -= np.outer(mean_embedding, error)
    return embeddings, weights, seen_buckets
