"""Bin packing of tokenized documents into as few fixed-length training sequences as possible.

A sequence fits at most two pieces longer than a third of its capacity, so those are paired first:
the longest with the longest other piece that fits. The smaller pieces are then placed using
best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is computed from a length histogram whose
size depends only on the capacity. The result is as dense as packing the whole corpus on a single
node. Spark numbers the pieces within each length and joins them to the plan.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gablecast.llm.batches import flatten, ranges, split, rebatch_by_text_size
from gablecast.llm.vocabulary import ID_TYPE, Vocabulary
from gablecast.sources.tables import create_small_df
from gablecast.workspace import materialize, spread

CAPACITY = 2048
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds the capacity.

    The first piece holds the remainder and all later ones are full. ``start`` is the piece's token
    offset in the document, and ``ids`` holds its token ids as little-endian uint32 values. Null or
    empty text produces one piece with only the EOS token. Every row is a document, including
    duplicates and rows with a null id. Empty input returns no pieces. Other columns are ignored.
    """

    def split_docs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ids, offsets = flatten(vocabulary.encode(batch["text"]), ID_TYPE)
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": split(ids, np.append(0, np.cumsum(lengths))).cast(
                        pa.binary()
                    ),
                }
            )

    return spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        split_docs, PIECE_SCHEMA
    )


class Placement(NamedTuple):
    """Placement of same-length pieces numbered ``first`` to ``end - 1``, ``each`` per sequence."""

    length: int
    first: int
    end: int
    each: int
    first_sequence: int
    first_offset: int


class _Plan:
    """Packing state: placements, and ranges of equally filled sequences as (gap, first, count)."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.placements: list[Placement] = []
        self.placed: Counter = Counter()
        self.gaps: list[tuple[int, int, int]] = []

    def open(self, count: int, *lengths: int) -> None:
        """Open ``count`` new sequences, each containing one piece of every given length."""
        gap = self.capacity
        for length in lengths:
            gap = self._place(length, 1, gap, self.sequences, count)
        insort(self.gaps, (gap, self.sequences, count))
        self.sequences += count

    def fit(self, length: int, n_pieces: int) -> None:
        """Place pieces using best fit. A gap remains the best fit until no further piece fits."""
        while n_pieces:
            best_fit = bisect_left(self.gaps, (length,))
            if best_fit == len(self.gaps):
                self.open(-(-n_pieces // (self.capacity // length)))
            gap, first, count = self.gaps.pop(best_fit)
            per_seq = min(gap // length, n_pieces)
            n_filled = min(count, n_pieces // per_seq)
            insort(
                self.gaps,
                (self._place(length, per_seq, gap, first, n_filled), first, n_filled),
            )
            if n_filled < count:
                insort(self.gaps, (gap, first + n_filled, count - n_filled))
            n_pieces -= per_seq * n_filled

    def _place(
        self, length: int, per_seq: int, gap: int, first: int, count: int
    ) -> int:
        start = self.placed[length]
        self.placed[length] += per_seq * count
        offset = self.capacity - gap
        self.placements.append(
            Placement(length, start, self.placed[length], per_seq, first, offset)
        )
        return gap - per_seq * length


def plan_placements(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for all pieces from the piece count per length.

    Each length adds at most three sequence ranges, and a range holds at most sqrt(2 * capacity)
    distinct lengths, so the plan size is bounded regardless of the counts.
    """
    plan = _Plan(capacity)
    large = Counter(
        {length: count for length, count in counts.items() if 3 * length > capacity}
    )
    pending = sorted(large)
    while pending:
        longest = pending[-1]
        n_candidates = len(pending) if large[longest] > 1 else len(pending) - 1
        n_fitting = bisect_left(pending, capacity - longest + 1, hi=n_candidates)
        group = [longest, pending[n_fitting - 1]] if n_fitting else [longest]
        count = min(large[length] // group.count(length) for length in group)
        plan.open(count, *group)
        for length in group:
            large[length] -= count
            if not large[length]:
                del pending[bisect_left(pending, length)]
    for length in sorted(counts.keys() - large.keys(), reverse=True):
        plan.fit(length, counts[length])
    return plan.placements


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a sequence position, using its ``doc_id``, ``piece`` and ``length``.

    Adds or replaces ``sequence_id`` and ``offset``, both contiguous from 0. Other columns are
    preserved. Pieces of equal length, including duplicates, get distinct positions in deterministic
    order. Empty input returns no rows. Raises ValueError for a length outside 1 to ``capacity``.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = create_small_df(
        pieces.sparkSession, plan_placements(counts, capacity), schema
    )
    return (
        _number_pieces(materialized, counts)
        .join(F.broadcast(plan), "length")
        .filter("number >= first AND number < end")
        .selectExpr(
            "row.*",
            "first_sequence + (number - first) DIV each AS sequence_id",
            "first_offset + (number - first) % each * length AS offset",
        )
    )


def _number_pieces(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Number the pieces of each length from 0, salting frequent lengths to avoid skew."""
    # Each salt bucket (``lane``) targets about 0.1% of the pieces, capped at one million rows.
    bucket_size = min(sum(counts.values()) // 1000 + 1, 1_000_000)
    salt_counts = [
        (length, -(-count // bucket_size)) for length, count in counts.items()
    ]
    salt_counts_df = create_small_df(
        pieces.sparkSession, salt_counts, "length long, lanes long"
    )
    salted = (
        pieces.select(F.struct("*").alias("row"), "length")
        .join(F.broadcast(salt_counts_df), "length")
        .withColumn(
            "lane", F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.col("lanes"))
        )
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    sort_keys = ["row.doc_id", "row.piece", F.col("row").cast("string")]
    bucket_window = Window.partitionBy("length", "lane").orderBy(*sort_keys)
    return salted.join(offsets, ["length", "lane"]).select(
        "row",
        "length",
        (F.col("before") + F.row_number().over(bucket_window) - 1).alias("number"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
