"""Queries that run each text operator on a full table, reducing large outputs to digests."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.llm import bpe, licenses, packing, quality, sharding, warc
from gablecast.llm.capture_index import capture_histories
from gablecast.llm.concatenation import concatenate_and_cut
from gablecast.llm.frames import text_or_empty, with_group_total
from gablecast.llm.html_text import extract_articles
from gablecast.llm.jaccard import JaccardJoin
from gablecast.llm.language import LanguageModel
from gablecast.llm.neighbours import HashIndex
from gablecast.llm.vector_codes import VectorCodes
from gablecast.llm.vocabulary import Vocabulary, WordEndVocabulary
from gablecast.sources.tables import table_path
from gablecast.workspace import materialize, new_folder, spread

SHARDS = 16
NEIGHBOURS = 5
QUERY_EVERY = 50

# DuckDB reference query for the expected output of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS id
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(id IS DISTINCT FROM page_id, 'revisit', 'response') AS record_type,
    if(id IS DISTINCT FROM page_id, id, NULL) AS refers_to
FROM originals
"""


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang`` and any metadata columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Assign pieces to 2,048-token sequences, replacing their token ids with a checksum."""
    pieces = packing.split_into_pieces(docs, Vocabulary.load(docs.sparkSession))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return packing_manifest(documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact base phrase positions, licence labels and highest span score."""

    def concat_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    return (
        licenses.scan_licenses(documents(spark, data_dir))
        .withColumn(
            "base", F.filter("spans", lambda span: span["base"] & (span["score"] == 1))
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            concat_labels("base").alias("base_labels"),
            concat_labels("spans").alias("labels"),
            F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document metrics and base and standard policy results from a persisted ledger."""
    return materialize(
        quality.ledger(documents(spark, data_dir)), "quality-ledger"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE.keeps()).alias("base_failed"),
        quality.STANDARD.keeps().alias("kept"),
        "failures",
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per policy and rule, the documents that pass, fail the rule, or fail only that rule."""
    return quality.compute_ablations(quality.ledger(documents(spark, data_dir)))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_articles(spark.read.parquet(table_path(data_dir, "pages")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.encode(
        documents(spark, data_dir), Vocabulary.load(spark), decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with the current timestamp and return the merged index."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    archives = warc.write_archives(
        pages, new_folder(spark, "warc"), F.lit(datetime.now(UTC))
    )
    return capture_histories(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each id divisible by 50."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return HashIndex.build(vectors, NEIGHBOURS).search(queries, NEIGHBOURS)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = LanguageModel.fit(docs.filter(~is_held_out)).column(
        spark, F.col("text")
    )
    return (
        spread(docs.select("doc_id", "text"))
        .select("doc_id", is_held_out.alias("held_out"), prediction.alias("guess"))
        .select("doc_id", "held_out", "guess.*")
        .withColumnRenamed("lang", "lang_pred")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a word 5-gram Jaccard threshold of 0.8."""
    return JaccardJoin.of(documents(spark, data_dir)).classes()


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, keeping identical texts adjacent."""
    text = text_or_empty()
    records = documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.hex(F.xxhash64(text)).alias("key"),
    )
    return sharding.assign_shards(records, F.col("key"), F.col("size"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def concatenated_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all documents, split every 4,096 tokens, and return each piece's position."""
    pieces = concatenate_and_cut(
        documents(spark, data_dir), WordEndVocabulary.load(spark)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code, its error, its label's total and the codebook digest."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    compressed = VectorCodes.of(vectors, keep=["label"])
    codes = materialize(compressed.codes, "vector-codes")
    return with_group_total(
        codes, "label", "error", "label_error", F.col("vec_id")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(compressed.codebooks_sha256()).alias("codebooks_sha256"),
        "evaluations",
    )
