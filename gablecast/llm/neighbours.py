"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Each vector is encoded as a learned binary code. Vectors are partitioned into shards of bounded
size, so dense regions and duplicate vectors do not cause task skew. Queries are streamed through a
shard, which looks up all codes within a Hamming radius and reranks those vectors exactly. The
radius is calibrated on the data: small when neighbours are close, large when poorly separated.

Shards are ranges of substring table buckets, and a query is routed only to the shards it probes.
When that would be nearly all of them, vectors are hash-partitioned by id instead, which shuffles
each vector once rather than once per table. Both strategies return the same results.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gablecast.llm.binary_codes import (
    BITS,
    BUCKETS,
    TABLES,
    BucketMap,
    Coder,
    SubstringTables,
)
from gablecast.operators.array_sums import (
    PARTIAL_SCHEMA,
    sum_and_finalize,
    max_source_tasks,
    partial_sum,
)
from gablecast.workspace import materialize

# Maximum sample sizes for training the binary codes and for calibrating the radius.
TRAINING_ROWS = 10_000
CALIBRATION_ROWS = 200
TARGET_RECALL = 0.98
SHARD_BYTES = 128 * 2**20

_MIN_SHARD_ROWS = 1000
_WIDENING_BITS = 8
_MATCH_SCHEMA = "query_id long, vec_id long, score double, distance int"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector."""
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    )


@dataclass(frozen=True)
class HashIndex:
    """An index over a table's valid vectors, with its binary encoder and Hamming search radius.

    Rows dropped by ``filter_valid_vectors`` are excluded as both queries and candidates. Vectors
    are zero-padded to the longest length. Rows with the same id are separate candidates, never
    match each other, and are deduplicated to one query using their maximum vector. Other columns
    are ignored. A query with no candidates, as in an empty table, returns no rows.
    """

    vectors: DataFrame
    coder: Coder
    shards: int
    radius: int = BITS

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        training_rows: int = TRAINING_ROWS,
    ) -> "HashIndex":
        """Train the binary codes and calibrate the radius to reach ``target_recall`` at ``k``."""
        valid_df = filter_valid_vectors(vectors)
        count, dim = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        if not count:
            return cls(valid_df, Coder.fit(np.ones((1, 1))), shards=1)
        sample_key = F.shiftrightunsigned(F.xxhash64("vec_id", "embedding"), 11) / 2**53
        sampled_df = (
            valid_df.filter(sample_key < 2 * training_rows / count)
            .distinct()
            .orderBy(sample_key)
        )
        sample = (
            sampled_df.limit(training_rows).toArrow().combine_chunks()
            or valid_df.limit(1).toArrow()
        )
        parallelism = valid_df.sparkSession.sparkContext.defaultParallelism
        n_shards = max(
            8 * count * dim / SHARD_BYTES, min(count / _MIN_SHARD_ROWS, parallelism)
        )
        coder = Coder.fit(_matrix(sample["embedding"].chunk(0), dim))
        index = cls(valid_df, coder, math.ceil(n_shards))

        queries = valid_df.sparkSession.createDataFrame(
            sample.slice(0, CALIBRATION_ROWS)
        )
        distances = (
            index._nearest(queries, k, None).select("distance").toArrow()[0].to_pylist()
        )
        return replace(
            index,
            radius=int(
                np.quantile(distances or [BITS], target_recall, method="higher")
            ),
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` matches: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the exact cosine similarity, with ties broken by smaller id. A query with fewer
        than ``k`` matches is retried with a larger radius until it has ``k`` or has scanned all rows.
        """
        pending = _deduplicate_queries(queries)
        radius = self.radius
        results = []
        while True:
            matches = materialize(self._nearest(pending, k, radius), "neighbours")
            completed_ids = matches.filter(F.col("rank") == k).select("query_id")
            pending = pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            if radius >= BITS or pending.isEmpty():
                break
            results.append(matches.join(completed_ids, "query_id", "left_semi"))
            radius += _WIDENING_BITS * len(results)
        for previous_matches in results:
            matches = matches.unionByName(previous_matches)
        return matches.select("query_id", "rank", "vec_id", "score")

    def measure_recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall at ``k`` of ``search`` against brute-force ground truth."""
        retrieved = self.search(queries, k).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        ground_truth = self._nearest(_deduplicate_queries(queries), k, None)
        hits = ground_truth.join(retrieved.distinct(), ["query_id", "vec_id"], "left")
        return hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]

    def _nearest(self, queries: DataFrame, k: int, radius: int | None) -> DataFrame:
        """Rank the ``k`` nearest neighbours within ``radius``, or by brute force if it is None."""
        by_bucket = radius is not None and self._buckets_move_less(queries, radius)
        partitioned = (
            self._by_bucket(queries, radius) if by_bucket else self._by_id(queries)
        )
        coder = self.coder
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            partitioned.sortWithinPartitions("asks")
            .mapInArrow(
                lambda batches: _search_shard(batches, coder, k, radius), _MATCH_SCHEMA
            )
            .withColumn("rank", F.row_number().over(rank_window))
            .filter(F.col("rank") <= k)
        )

    def _buckets_move_less(self, queries: DataFrame, radius: int) -> bool:
        n_skipped = self.shards - len(BucketMap.probes(radius)[0])
        return (
            n_skipped > 0
            and n_skipped * queries.count() > (TABLES - 1) * self.vectors.count()
        )

    def _by_id(self, queries: DataFrame) -> DataFrame:
        """Hash-partition the vectors by id and replicate each query to every shard."""
        hash_shard = F.pmod(F.xxhash64("vec_id"), F.lit(self.shards)).cast("int")
        all_shards = F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1)))
        index_df = self.vectors.withColumns({"asks": F.lit(False), "shard": hash_shard})
        query_df = queries.withColumns({"asks": F.lit(True), "shard": all_shards})
        return index_df.unionByName(query_df).repartitionById(self.shards, "shard")

    def _by_bucket(self, queries: DataFrame, radius: int) -> DataFrame:
        """Route each vector to one shard per ``table`` and each query to the shards it probes."""
        coder, buckets = self.coder, self._buckets

        def route_to_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = _encode_batch(batch, coder)
                is_query = batch["asks"].to_numpy(zero_copy_only=False)
                vector_shards = buckets.holding(
                    codes[~is_query], batch["salt"].to_numpy()[~is_query]
                )
                for table, shards in enumerate(vector_shards.T):
                    yield _with_shard_columns(batch.filter(~is_query), table, shards)
                for row, shards in zip(
                    np.flatnonzero(is_query), buckets.probed(codes[is_query], radius)
                ):
                    yield _with_shard_columns(
                        batch.take(np.full(len(shards), row)), -1, shards
                    )

        combined = self.vectors.selectExpr("*", "false AS asks").union(
            queries.selectExpr("*", "true")
        )
        salted = combined.withColumn("salt", F.xxhash64("vec_id"))
        routed = salted.mapInArrow(
            route_to_shards, f"{salted.schema.toDDL()}, table int, shard int"
        )
        return routed.drop("salt").repartitionById(buckets.shards, "shard")

    @cached_property
    def _buckets(self) -> BucketMap:
        """The bucket-to-shard mapping, built from one partial array of bucket sizes per task."""
        coder = self.coder
        n_tasks = max_source_tasks(self.vectors.sparkSession)

        def count_by_bucket(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sizes = np.zeros(TABLES * BUCKETS, np.int64)
            for batch in batches:
                np.add.at(sizes, BucketMap.keys(_encode_batch(batch, coder)).ravel(), 1)
            yield partial_sum(0, sizes)

        partials = self.vectors.coalesce(n_tasks).mapInArrow(
            count_by_bucket, PARTIAL_SCHEMA
        )
        [ends] = sum_and_finalize(
            partials, n_tasks, [TABLES * BUCKETS], lambda _, n: n.cumsum()
        )
        return BucketMap(np.append(0, ends), math.ceil(ends[-1] / TABLES / self.shards))


def _encode_batch(batch: pa.RecordBatch, coder: Coder) -> np.ndarray:
    dim = len(coder.centre)
    return coder.codes(_matrix(batch["embedding"], dim)[:, :dim])


def _with_shard_columns(
    rows: pa.RecordBatch, table: int, shards: np.ndarray
) -> pa.RecordBatch:
    tables = pa.array(np.full(len(rows), table, np.int32))
    return rows.append_column("table", tables).append_column(
        "shard", pa.array(shards, pa.int32())
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _matrix(embeddings: pa.Array, min_dim: int) -> np.ndarray:
    """Stack vectors as rows. Power-of-two scaling avoids overflow without changing cosines."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


class _Shard:
    """An in-memory index of one task's vectors and their binary codes."""

    def __init__(self, rows: pa.RecordBatch, coder: Coder, radius: int | None) -> None:
        self.coder = coder
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _matrix(rows["embedding"], len(coder.centre))
        self.norms, self.codes = np.linalg.norm(self.vectors, axis=1), coder.codes(
            self.vectors
        )
        self.entered_in = (
            rows["table"].to_numpy() if "table" in rows.column_names else None
        )
        self.tables = None if radius is None else SubstringTables(self.codes, radius)

    def answer(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        dim, matches = self.vectors.shape[1], []
        query_matrix = _matrix(queries["embedding"], dim)
        norms = np.linalg.norm(query_matrix, axis=1)
        vectors = query_matrix[:, :dim]
        query_rows = zip(
            queries["vec_id"].to_numpy(), vectors, norms, self.coder.codes(vectors)
        )
        for query_id, vector, norm, code in query_rows:
            rows = (
                self.tables.within_radius(code)
                if self.tables
                else np.arange(len(self.ids))
            )
            rows = rows[self.ids[rows] != query_id]
            if self.entered_in is not None:
                first_table = BucketMap.first_table(
                    self.codes[rows] ^ code, self.tables.radius
                )
                rows = rows[first_table == self.entered_in[rows]]
            dot_products = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), vector)
            scores = dot_products / (self.norms[rows] * norm)
            top_k = np.flatnonzero(
                scores >= (np.partition(scores, -k)[-k] if len(rows) > k else -2)
            )
            top_k = top_k[np.lexsort((self.ids[rows[top_k]], -scores[top_k]))[:k]]
            distances = np.bitwise_count(self.codes[rows[top_k]] ^ code).astype(
                np.int32
            )
            neighbour_ids = self.ids[rows[top_k]]
            matches.append(
                (np.full(len(top_k), query_id), neighbour_ids, scores[top_k], distances)
            )
        columns = [np.concatenate(column) for column in zip(*matches)]
        return pa.record_batch(columns, ["query_id", "vec_id", "score", "distance"])


def _search_shard(
    batches: Iterable[pa.RecordBatch], coder: Coder, k: int, radius: int | None
) -> Iterator[pa.RecordBatch]:
    """Buffer a shard's vectors, which must come first, then run its queries batch by batch."""
    buffered, shard = [], None
    for batch in batches:
        n_vectors = batch["asks"].false_count
        if n_vectors:
            buffered.append(batch.slice(0, n_vectors))
        if n_vectors < len(batch) and (buffered or shard):
            shard = shard or _Shard(pa.concat_batches(buffered), coder, radius)
            buffered = []
            yield shard.answer(batch.slice(n_vectors), k)
