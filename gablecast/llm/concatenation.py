"""Pack sequences by concatenating tokenized documents and splitting them into fixed-size windows.

The first pass tokenizes each partition and records each document's offset within it. A prefix sum
of the partition token counts converts these to global offsets, and the second pass splits documents
at window boundaries. Packing does not shuffle documents, and only the last sequence can be shorter
than the window.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablecast.llm.batches import flatten, ranges, split, rebatch_by_text_size
from gablecast.llm.vocabulary import ID_TYPE, WordEncoder
from gablecast.sources.tables import create_small_df
from gablecast.workspace import materialize, spread

WINDOW = 4096
END_ID = 2
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def concatenate_and_cut(
    docs: DataFrame, encoder: WordEncoder, window: int = WINDOW, eos_id: int = END_ID
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split them at sequence boundaries.

    Returns one row per piece, the slice of a document that falls in one sequence. ``start`` is the
    piece's token offset in the document and ``doc_tokens`` is the document's token count. ``ids``
    holds the piece's token IDs as little-endian uint32 values. ``sequence_id`` and the ``offset``
    within the sequence start at 0 and leave no gaps.

    Null or empty text produces only the EOS token, and long text spans as many sequences as needed.
    Every row is treated as a document, including duplicates and rows with a null ID. Documents are
    concatenated in read order, so no tie-breaking is needed. Empty input returns no pieces, and
    extra columns are ignored.
    """
    if window < 1:
        raise ValueError(f"a window of {window} tokens holds nothing")
    tokenized = materialize(_tokenize(docs, encoder, eos_id), "tokenized")

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = flatten(batch["ids"], ID_TYPE)
            doc_starts = batch["place"].to_numpy()
            doc_lengths = np.diff(offsets)
            piece_counts = (
                (doc_starts + doc_lengths - 1) // window - doc_starts // window + 1
            )
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            sequence_ids = ranges(doc_starts // window, piece_counts)
            piece_starts = np.maximum(sequence_ids * window, doc_starts[doc_indices])
            lengths = (
                np.minimum(
                    (sequence_ids + 1) * window, (doc_starts + doc_lengths)[doc_indices]
                )
                - piece_starts
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_starts - doc_starts[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % window,
                    "ids": split(ids, np.append(0, np.cumsum(lengths))).cast(
                        pa.binary()
                    ),
                }
            )

    return (
        tokenized.join(F.broadcast(_partition_offsets(tokenized)), "part")
        .selectExpr("doc_id", "part_start + place AS place", "ids")
        .mapInArrow(split_documents, PIECE_SCHEMA)
    )


def _tokenize(docs: DataFrame, encoder: WordEncoder, eos_id: int) -> DataFrame:
    """Return each document's token ``ids``, partition ID and token offset within the partition."""

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        batch_offset = 0
        for batch in rebatch_by_text_size(batches):
            ids, offsets = flatten(encoder.encode(batch["text"]), ID_TYPE)
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id),
                    "place": batch_offset + offsets[:-1],
                    "tokens": np.diff(offsets),
                    "ids": split(ids, offsets).cast(pa.binary()),
                }
            )
            batch_offset += len(ids)

    texts = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, part long, place long, tokens long, ids binary",
    )


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Compute each partition's global token offset. The result has one row per first-pass task."""
    token_counts = sorted(tokenized.groupBy("part").sum("tokens").collect())
    offsets = accumulate((count for _, count in token_counts), initial=0)
    rows = [
        (partition_id, offset)
        for (partition_id, _), offset in zip(token_counts, offsets)
    ]
    return create_small_df(tokenized.sparkSession, rows, "part long, part_start long")


def sequences(pieces: DataFrame, window: int = WINDOW, pad_id: int = 0) -> DataFrame:
    """Assemble one row per sequence, with its ``ids``, unpadded ``length`` and ``boundaries``.

    Boundary records are used to build attention masks. Each gives a piece's ``offset`` and document
    ID, and whether the piece ``begins`` or ``ends`` that document. A short sequence is padded to
    ``window`` unless its length is a power of two.
    """
    boundary = F.struct(
        "offset",
        "length",
        "doc_id",
        (F.col("start") == 0).alias("begins"),
        (F.col("start") + F.col("length") == F.col("doc_tokens")).alias("ends"),
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct(boundary.alias("boundary"), "ids"))
    )
    padding = np.array([pad_id], ID_TYPE).tobytes()
    packed_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        window
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.rpad(
                packed_ids, (padded_length * len(padding)).cast("int"), F.lit(padding)
            ).alias("ids"),
            F.col("pieces.boundary").alias("boundaries"),
        )
    )
