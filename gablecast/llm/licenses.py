"""Fuzzy licence text detection by n-gram diagonal voting, using built-in Spark functions.

Each word n-gram in a document is hashed and joined to its positions in the templates. A match votes
for its *diagonal*: its document position minus its template position. An exact copy puts all its
votes on one diagonal, and each inserted or deleted word shifts later votes by one, so nearby
diagonals are merged into spans. Each span is then verified against the template by edit distance.

The templates are broadcast, and only matches and one small row per document are shuffled.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gablecast.llm.frames import struct_constants, text_or_empty
from gablecast.llm.license_templates import TEMPLATES, Template

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# N-gram size in words. A shorter template is hashed as a single n-gram.
GRAM_WORDS = 3
# Maximum gap between diagonals in one span, i.e. the most words inserted or deleted at a time.
MAX_DRIFT = 5
MIN_SCORE = 0.8
# Broadcast size limits: words per template and words across all templates.
MAX_TEMPLATE_WORDS = 50_000
MAX_TOTAL_WORDS = 1_000_000

# Duplicate rows are aggregated together, but only within a partition, which bounds the group size.
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words", "partition")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted, verified ``spans`` for each row's full text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased.
    Each span has a zero-based ``first_word`` and ``last_word``, its template's ``label`` and
    ``base``, and a ``score``: 1 minus the normalized word-level edit distance to the template.
    Each exact match is a separate span with score 1, even when matches overlap.

    Null or empty text has no words and no spans. Duplicate rows and rows with duplicate or null ids
    each produce their own result. Empty input returns no rows. Other columns are ignored.
    """
    lengths = [len(re.findall(WORD, template.text.lower())) for template in templates]
    if not lengths or not 1 <= min(lengths) <= max(lengths) <= MAX_TEMPLATE_WORDS:
        raise ValueError(f"a scan needs templates of 1 to {MAX_TEMPLATE_WORDS} words")
    if sum(lengths) > MAX_TOTAL_WORDS:
        raise ValueError(
            f"templates hold over {MAX_TOTAL_WORDS} words; scan for them in turns"
        )
    templates_df = _tokenize_templates(docs.sparkSession, templates)
    matches = _match_ngrams(
        docs, templates_df, sorted({min(n, GRAM_WORDS) for n in lengths})
    )
    span = F.struct("first_word", "last_word", "label", "base", "score")
    return (
        _merge_nearby_diagonals(_aggregate_by_diagonal(matches))
        .join(F.broadcast(templates_df), "template", "left")
        .withColumn("score", _edit_similarity(min_score))
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("score") >= min_score, span))
            ).alias("spans"),
            F.sum("copies").alias("copies"),
        )
        .select("doc_id", "n_words", "spans", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("col")
    )


def _tokenize(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def _ngram_hash(words_col: str, start_col: str, width: Column) -> Column:
    ngram = (
        F.when(width > n, F.get(words_col, F.col(start_col) + n))
        for n in range(GRAM_WORDS)
    )
    return F.xxhash64(width, *ngram)


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    structs = struct_constants(
        rows, "template int, label string, text string, base boolean"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(structs))
        .select("template", "label", "base", _tokenize(F.col("text")).alias("wording"))
    )


def _match_ngrams(
    docs: DataFrame, templates_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return one row per n-gram match, plus a null-template row so every document is retained."""
    template_ngrams = (
        templates_df.withColumn("length", F.size("wording"))
        .withColumn("width", F.least("length", F.lit(GRAM_WORDS)))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
        )
        .withColumn("gram", _ngram_hash("wording", "place", F.col("width")))
        .select("gram", "template", "place", "length", "width")
    )
    hashes = F.array(*(_ngram_hash("words", "start", F.lit(width)) for width in widths))
    return (
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            _tokenize(text_or_empty()).alias("words"),
        )
        .withColumns(
            {
                "n_words": F.size("words").cast("long"),
                "partition": F.spark_partition_id(),
            }
        )
        .withColumn("start", F.explode(F.sequence(F.lit(-1), F.size("words") - 1)))
        .withColumn("gram", F.explode_outer(F.when(F.col("start") >= 0, hashes)))
        .join(F.broadcast(template_ngrams), "gram", "left")
        .filter("template IS NOT NULL OR start < 0")
        # Attach the words starting at each match to avoid a second scan of the text.
        .withColumn(
            "passage", F.slice("words", F.col("start") + 1, 2 * F.col("length"))
        )
    )


def _aggregate_by_diagonal(matches: DataFrame) -> DataFrame:
    """Compute each diagonal's matched word range and whether every template n-gram matched."""
    diagonal = (F.col("start") - F.col("place")).alias("diagonal")
    return matches.groupBy(*_DOCUMENT_COLUMNS, "template", diagonal).agg(
        F.expr("size(collect_set(place)) > max(length - width) AS complete"),
        F.expr("bigint(min(start)) AS first_word"),
        F.expr("bigint(max(start + width - 1)) AS last_word"),
        F.expr("min_by(passage, start) AS passage"),
        F.expr("count_if(template IS NULL) AS copies"),
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge incomplete diagonals within ``MAX_DRIFT`` of each other into spans."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy(
        "template", "complete", "diagonal"
    )
    continues_span = (
        ~F.col("complete")
        & (F.lag("template").over(window) == F.col("template"))
        & (F.col("diagonal") - F.lag("diagonal").over(window) <= MAX_DRIFT)
    )
    return (
        diagonals.withColumn("opens", F.when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "span")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.min_by("passage", "first_word").alias("passage"),
            F.sum("copies").alias("copies"),
        )
    )


def _edit_similarity(min_score: float) -> Column:
    """Return word-level edit similarity to the template, or null if the lengths differ too much."""

    def encode_words(words: Column) -> Column:
        """Encode each word as one character; words not in the template all share a character."""
        codes = F.transform(
            words, lambda word: F.array_position("wording", word) + 0x1000
        )
        return F.decode(
            F.unhex(F.array_join(F.transform(codes, F.hex), "")), "UTF-16BE"
        )

    span_len = (F.col("last_word") - F.col("first_word") + 1).cast("int")
    template_len = F.size("wording")
    max_len = F.greatest(span_len, template_len)
    edits = F.levenshtein(
        encode_words(F.slice("passage", 1, span_len)), encode_words(F.col("wording"))
    )
    is_comparable = (span_len <= 2 * template_len) & (
        F.least(span_len, template_len) / max_len >= min_score
    )
    return F.when(is_comparable, (max_len - edits) / max_len)
