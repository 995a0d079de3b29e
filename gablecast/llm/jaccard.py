"""Self-join documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one *node*, so they cost no more than a single document.
2. Nodes that share an LSH band of their MinHash signatures become candidate pairs. Signatures are
   compared incrementally, and a pair is pruned once it is too unlikely to reach the threshold.
3. The remaining pairs are verified against their full shingle sets.

Pairs are never expanded into rows: they are shuffled as adjacency lists and compared in *tiles*,
one bounded block of nodes against another. A skewed bucket or a large near-duplicate cluster only
adds tiles. Each tile reduces its *links* (verified pairs) to one count and one root per node.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gablecast.llm.batches import (
    flatten,
    ranges,
    split_ranges_by_size,
    rebatch_by_text_size,
    rebatch_by_key,
)
from gablecast.llm.components import connected_components
from gablecast.llm.frames import SkewedLookup, broadcast_if_small
from gablecast.llm.minhash import HASHES, Sieve, shingles, signature
from gablecast.workspace import materialize, spread

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
# Target nodes per block, reduced if the block would exceed BLOCK_SHINGLES shingles.
BLOCK_NODES = 256
BLOCK_SHINGLES = 1_000_000

_PAIRS_PER_BATCH = 10_000


class _SimilarPair(NamedTuple):
    """Two similar texts, each with its ``node``, minimum ``doc_id`` and number of ``copies``."""

    one: dict
    other: dict
    similarity: float


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity links among ``docs`` and the duplicate classes (connected components) they form.

    Text is lowercased and split on whitespace; a text shorter than the shingle size forms a single
    shingle. Null and blank texts are never linked. Every row counts as a document, including
    duplicates and rows with a null ID; null IDs sort last. Texts are never truncated, and empty
    input produces no classes. Other columns are passed through or ignored.
    """

    docs: DataFrame
    members: DataFrame
    tiled_sets: DataFrame
    threshold: float
    linked_texts: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        shingle_size: int = SHINGLE_WORDS,
        tolerance: float = TOLERANCE,
        block_nodes: int = BLOCK_NODES,
    ) -> "JaccardJoin":
        """Link documents whose similarity is at least ``threshold``.

        There are no false positives. The false negative probability is on the order of
        ``tolerance`` at the threshold and drops sharply above it.
        """
        candidate_filter = Sieve.of(threshold, tolerance)
        texts = spread(docs.select(F.col("doc_id").cast("long"), "text")).withColumn(
            "digest", _digest("text")
        )
        signatures = materialize(_compute_signatures(texts, shingle_size), "signatures")
        nodes = materialize(_nodes(signatures), "texts")
        candidates = materialize(
            _find_candidates(nodes, candidate_filter, block_nodes), "candidates"
        )
        tiles = materialize(_verification_tiles(candidates, block_nodes), "tiles")
        tiled_sets = _shingle_sets_by_tile(tiles, nodes, texts, shingle_size)
        verified = _verify_candidates(
            tiled_sets,
            threshold,
            _summarize_pairs,
            "node long, root long, linked_docs long",
        )
        linked_texts = materialize(
            _assign_duplicate_classes(nodes, materialize(verified, "tallies")),
            "classes",
        )
        return cls(docs, signatures, tiled_sets, threshold, linked_texts)

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id`` with its duplicate class.

        ``class_id`` is the minimum ID in the class, ``n_links`` is the number of other rows linked
        to this one, and ``copy_of`` is the minimum ID among rows with identical text.
        """
        lookup = self._lookup(self.linked_texts.drop("leads", "tied"))
        return lookup.join(self.members, F.col("doc_id")).select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("copy_of", "doc_id").alias("copy_of"),
        )

    def links(self) -> DataFrame:
        """Return the minimum IDs and ``similarity`` of each linked pair of distinct texts.

        Links can far outnumber documents, so they are not stored; this reruns tile verification.
        """

        def to_rows(links: Iterable[_SimilarPair]) -> Iterator[tuple]:
            return (
                (link.one["doc_id"], link.other["doc_id"], link.similarity)
                for link in links
            )

        schema = "doc_id long, other_id long, similarity double"
        return _verify_candidates(self.tiled_sets, self.threshold, to_rows, schema)

    def one_per_class(self) -> DataFrame:
        """Deduplicate ``docs`` to one row per class, keeping the minimum ID and all columns."""
        rows = self.docs.select(
            F.struct("*").alias("row"), _digest("text").alias("digest")
        )
        is_canonical = F.col("leads") & F.col("row.doc_id").eqNullSafe(
            F.col("class_id")
        )

        def join_classes(texts: DataFrame, how: str) -> DataFrame:
            assignments = texts.select("digest", "class_id", "leads", "tied")
            return self._lookup(assignments).join(rows, F.col("row.doc_id"), how)

        deduplicated = join_classes(self.linked_texts, "left").where(
            F.col("leads").isNull() | (is_canonical & ~F.col("tied"))
        )
        tied_texts = self.linked_texts.where("leads AND tied")
        if not tied_texts.isEmpty():
            tied_groups = (
                join_classes(tied_texts, "inner").where(is_canonical).groupBy("digest")
            )
            resolved_ties = tied_groups.agg(
                F.min_by("row", F.col("row").cast("string")).alias("row")
            )
            deduplicated = deduplicated.unionByName(
                resolved_ties, allowMissingColumns=True
            )
        return deduplicated.select("row.*")

    def _lookup(self, texts: DataFrame) -> SkewedLookup:
        return SkewedLookup(
            texts, "digest", F.lit(64), self.members.groupBy("digest").count()
        )


def _digest(text_col: str) -> Column:
    return F.substring(F.unhex(F.sha2(text_col, 256)), 1, 16)


def _block(node: Column, num_blocks: Column) -> Column:
    """Return a node's block index, splitting the 64-bit range into ``num_blocks`` equal parts."""
    return F.shiftright((F.shiftright(node, 32) + 2**31) * num_blocks, 32)


def _compute_signatures(texts: DataFrame, shingle_size: int) -> DataFrame:
    def minhash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes = [
                shingles(text, shingle_size) for text in batch["text"].to_pylist()
            ]
            yield (
                batch.select(["doc_id", "digest"])
                .append_column("size", pa.array(map(len, hashes), pa.int64()))
                .append_column(
                    "signature", pa.array(map(signature, hashes), pa.binary())
                )
            )

    return texts.mapInArrow(
        minhash_batches, "doc_id long, digest binary, size long, signature binary"
    )


def _nodes(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-blank text. ``tied`` means several rows share its min ID."""
    first_doc = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "count"))
    return (
        signatures.where("size > 0")
        .groupBy("digest", "size", "signature", "doc_id")
        .count()
        .groupBy("digest", "size", "signature")
        .agg(
            first_doc["doc_id"].alias("doc_id"),
            (first_doc["count"] > 1).alias("tied"),
            F.sum("count").alias("copies"),
        )
        # xxhash64 is one-to-one on longs, so node IDs are both unique and uniformly distributed.
        .withColumn("node", F.xxhash64(F.monotonically_increasing_id()))
    )


def _find_candidates(
    nodes: DataFrame, candidate_filter: Sieve, block_nodes: int
) -> DataFrame:
    """Return nodes with lists of the lower-ID nodes that share an LSH band and pass pruning."""
    width = candidate_filter.band_width
    node_buckets = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(candidate_filter.bands - 1)))
    ).selectExpr(
        "node",
        "band",
        f"xxhash64(band, substr(signature, band * {width} + 1, {width})) AS bucket",
    )
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().where("count > 1"), "buckets"
    )
    node_block = _block(F.col("node"), F.col("blocks"))
    other_block = F.col("other")
    tile_assignments = (
        node_buckets.join(shared_buckets, "bucket")
        .withColumn("blocks", F.ceil(F.col("count") / block_nodes))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "node",
            "band",
            F.xxhash64(
                "bucket",
                F.least(node_block, other_block),
                F.greatest(node_block, other_block),
            ).alias("tile"),
            F.signum(node_block - other_block).alias("side"),
        )
        .join(nodes.select("node", "size", "signature"), "node")
    )

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile"):
            yield from _compare_signatures(tiles, candidate_filter)

    by_tile = tile_assignments.repartition("tile").sortWithinPartitions("tile", "node")
    return by_tile.mapInArrow(
        compare_batches, "node long, size long, partners array<long>"
    )


def _compare_signatures(
    tiles: pa.RecordBatch, candidate_filter: Sieve
) -> Iterator[pa.RecordBatch]:
    """Generate and prune the candidate pairs in each tile.

    Each row is paired with the earlier rows in its tile. In a two-block tile, rows of the upper
    block are instead paired with those of the lower block.
    """
    tile, side, band, node = (
        tiles[name].to_numpy() for name in ("tile", "side", "band", "node")
    )
    signatures = flatten(tiles["signature"])[0].reshape(-1, HASHES)
    bands = candidate_filter.band_values(signatures)
    tile_starts = np.searchsorted(tile, tile)
    partner_offsets = np.append(0, np.cumsum(side <= 0))
    pair_counts = (partner_offsets[:-1] - partner_offsets[tile_starts]) * (side >= 0)
    for start, end in split_ranges_by_size(pair_counts, _PAIRS_PER_BATCH):
        left_idx = np.repeat(np.arange(start, end), pair_counts[start:end])
        right_idx = ranges(tile_starts[start:end], pair_counts[start:end])
        # A pair appears once per shared band, so evaluate it only in the first to avoid duplicates.
        is_first_band = (bands[left_idx] == bands[right_idx]).argmax(axis=1) == band[
            left_idx
        ]
        left_idx, right_idx = candidate_filter.prune(
            signatures, left_idx[is_first_band], right_idx[is_first_band]
        )
        row_idx, offsets = np.unique(left_idx, return_index=True)
        partners = pa.ListArray.from_arrays(
            np.append(offsets, len(left_idx)), node[right_idx]
        )
        yield tiles.select(["node", "size"]).take(row_idx).append_column(
            "partners", partners
        )


def _verification_tiles(candidates: DataFrame, block_nodes: int) -> DataFrame:
    """Partition candidates into tiles so that each shingle set is replicated to few tiles.

    Nodes with the same minimum partner are likely to share other partners too. They are grouped by
    that partner (``home``), and each group is split into node blocks and partner blocks.
    """
    node_groups = materialize(
        candidates.groupBy("node", "size").agg(
            F.min(F.array_min("partners")).alias("home"),
            F.sum(F.size("partners")).alias("degree"),
        ),
        "homes",
    )
    # Verifying a pair takes several times longer than pruning it, so halve the block size.
    block_size = F.least(
        F.lit(max(block_nodes // 2, 1)), F.ceil(BLOCK_SHINGLES / F.max("size"))
    )
    block_counts = node_groups.groupBy("home").agg(
        F.ceil(F.count("*") / block_size).alias("blocks"),
        F.ceil(F.max("degree") / block_size).alias("partner_blocks"),
    )

    def get_partner_block(partner: Column) -> Column:
        return _block(partner, F.col("partner_blocks"))

    return (
        candidates.join(
            node_groups.join(materialize(block_counts, "home-cuts"), "home"), "node"
        )
        .withColumn(
            "other",
            F.explode(F.array_distinct(F.transform("partners", get_partner_block))),
        )
        .select(
            F.xxhash64("home", _block(F.col("node"), F.col("blocks")), "other").alias(
                "tile"
            ),
            "node",
            F.filter(
                "partners", lambda p: get_partner_block(p) == F.col("other")
            ).alias("partners"),
        )
        .groupBy("tile", "node")
        .agg(F.flatten(F.collect_list("partners")).alias("partners"))
    )


def _shingle_sets_by_tile(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, shingle_size: int
) -> DataFrame:
    """Return each tile's partner lists and the full shingle sets they require, sorted by tile."""
    referenced_nodes = F.flatten(
        F.collect_list(F.array_append("partners", F.col("node")))
    )
    by_tile = tiles.groupBy("tile").agg(
        F.array_distinct(referenced_nodes).alias("nodes")
    )
    tile_nodes = materialize(
        by_tile.select("tile", F.explode("nodes").alias("node")), "needs"
    )
    required_nodes = materialize(
        nodes.join(tile_nodes, "node", "left_semi").selectExpr(
            "digest", "doc_id AS first_id", "node", "copies"
        ),
        "wanted",
    )

    def build_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingle_sets = [
                np.unique(shingles(text.as_py(), shingle_size)).tobytes()
                for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(shingle_sets, pa.binary())
            )

    return (
        texts.join(broadcast_if_small(required_nodes, F.lit(64)), "digest")
        .where("doc_id <=> first_id")
        .select("node", "doc_id", "copies", "text")
        .mapInArrow(
            build_shingle_sets, "node long, doc_id long, copies long, shingles binary"
        )
        .dropDuplicates(["node"])
        .join(tile_nodes, "node")
        .unionByName(tiles, allowMissingColumns=True)
        # Tile sizes are skewed. Range partitioning balances row counts, keeping large tiles apart.
        .repartitionByRange("tile")
        .sortWithinPartitions("tile")
    )


def _verify_candidates(
    tiled_sets: DataFrame,
    threshold: float,
    to_rows: Callable[[Iterable[_SimilarPair]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Compare shingle sets per tile and convert each tile's similar pairs with ``to_rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("tile")
        )
        results = chain.from_iterable(
            to_rows(_find_similar_pairs(list(rows), threshold)) for _, rows in tiles
        )
        while chunk := list(islice(results, _PAIRS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return tiled_sets.mapInArrow(verify_batches, schema)


def _find_similar_pairs(rows: list[dict], threshold: float) -> Iterator[_SimilarPair]:
    """Yield the candidate pairs in one tile whose Jaccard similarity meets the threshold."""
    texts = {row["node"]: row for row in rows if row["partners"] is None}
    hashes = [np.frombuffer(text["shingles"], np.uint64) for text in texts.values()]
    unique_hashes, shingle_ids = np.unique(np.concatenate(hashes), return_inverse=True)
    shingle_sets = dict(
        zip(texts, np.split(shingle_ids, np.cumsum([len(h) for h in hashes])))
    )
    for node, partners in (
        (row["node"], row["partners"]) for row in rows if row["partners"]
    ):
        has_shingle = np.zeros(len(unique_hashes), bool)
        has_shingle[shingle_sets[node]] = True
        for partner in partners:
            overlap = np.count_nonzero(has_shingle.take(shingle_sets[partner]))
            similarity = overlap / (
                len(shingle_sets[node]) + len(shingle_sets[partner]) - overlap
            )
            if similarity >= threshold:
                yield _SimilarPair(texts[node], texts[partner], similarity)


def _summarize_pairs(links: Iterable[_SimilarPair]) -> Iterator[tuple[int, int, int]]:
    """Return (node, minimum connected node, linked document count) tuples using union-find."""
    parents, linked_docs = {}, Counter()

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = node = parents[parents[node]]
        return node

    for left, right, _ in links:
        linked_docs[left["node"]] += right["copies"]
        linked_docs[right["node"]] += left["copies"]
        min_root, max_root = sorted((find_root(left["node"]), find_root(right["node"])))
        parents[max_root] = min_root
    return ((node, find_root(node), count) for node, count in linked_docs.items())


def _assign_duplicate_classes(nodes: DataFrame, verified: DataFrame) -> DataFrame:
    """Assign a class to each text that has an exact or near duplicate.

    ``leads`` marks the canonical text, which has the minimum ID in its class.
    """
    components = connected_components(verified.selectExpr("node", "root AS other"))
    degrees = verified.groupBy("node").agg(F.sum("linked_docs").alias("linked_docs"))
    linked_texts = materialize(
        nodes.drop("signature")
        .join(degrees, "node", "left")
        .withColumn("n_links", F.zeroifnull("linked_docs") + F.col("copies") - 1)
        .where("n_links > 0")
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node")),
        "linked-texts",
    )
    first_doc = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest"))
    canonical_docs = materialize(
        linked_texts.groupBy("component").agg(first_doc.alias("leader")), "leaders"
    )
    return linked_texts.join(canonical_docs, "component").selectExpr(
        "digest",
        "doc_id AS copy_of",
        "leader.doc_id AS class_id",
        "n_links",
        "digest = leader.digest AS leads",
        "tied",
    )
