"""BPE encoding and decoding, with token ids reused for passages shared between documents.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the
same chunks at any position. Spark counts chunks across the corpus. Each shared chunk is encoded
once, from one document that contains it, and its ids are joined to all such documents. Each
document's ids are then assembled from its chunks, and the chunk boundaries are re-encoded until the
ids match on both sides. Texts are shuffled once, and driver memory does not grow with the corpus.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablecast.llm.batches import (
    SLICE_BYTES,
    flatten,
    split,
    split_ranges_by_size,
    rebatch_by_text_size,
)
from gablecast.llm.frames import struct_constants
from gablecast.llm.vocabulary import ID_TYPE, Vocabulary, word_bounds
from gablecast.workspace import materialize, spread

# On average, one in this many bytes is a candidate chunk boundary. Candidates too close to the
# previous one are skipped.
CHUNK_SPACING = 256
MIN_CHUNK_BYTES = 32

_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)


def encode(docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False) -> DataFrame:
    """Tokenize each document and return its ``doc_id``, token ``ids`` and ``reused_bytes``.

    The ids match the tokenizer's output exactly, with no special tokens added: shared ids are only
    reused if they decode to the chunk's bytes. If ``decoded`` is true, a column of that name holds
    the decoded text. Null and empty texts produce no ids, and long texts are not truncated.
    Duplicate rows and rows with a null id each produce an output row. Empty input returns an empty
    result. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = texts.withColumn("owner", F.xxhash64("doc_id", "text"))
    partitioned = _compress_texts(texts).repartition("owner")
    id_type = _compact_id_type(vocabulary)

    def encode_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(_decompress_texts(batches)):
            data, bounds = flatten(batch["text"])
            chunk_offsets = chunk_bounds(data, bounds)
            compact_ids, compact_offsets = flatten(batch["shared"].flatten(), id_type)
            chunks = split(data, chunk_offsets)
            shared_ids = split(compact_ids.astype(ID_TYPE), compact_offsets)
            shared_indices = pc.index_in(chunks, vocabulary.spell(shared_ids))
            is_shared = shared_indices.is_valid().to_numpy(zero_copy_only=False)
            unshared_ids = vocabulary.encode(chunks.filter(~is_shared))
            parts = pa.concat_arrays(
                [unshared_ids, shared_ids.take(shared_indices.drop_null())]
            )
            ordered = parts.take(np.argsort(np.argsort(is_shared, kind="stable")))
            encoded = repair_chunk_boundaries(
                vocabulary, data, bounds, chunk_offsets, flatten(ordered, ID_TYPE)[0]
            )
            ids, id_offsets = flatten(encoded, "<i4")
            cum_reused = np.append(0, np.cumsum(np.diff(chunk_offsets) * is_shared))[
                np.searchsorted(chunk_offsets, bounds)
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids),
                "reused_bytes": np.diff(cum_reused),
            }
            if decoded:
                columns["decoded"] = vocabulary.decode(encoded)
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>, reused_bytes long"
    joined = partitioned.join(
        _encode_shared_chunks(texts, partitioned, vocabulary), "owner", "left"
    )
    return joined.mapInArrow(
        encode_texts, f"{schema}, decoded string" if decoded else schema
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decoded_text(arrays: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(arrays).fill_null(0).to_numpy()
        flat_ids = arrays.flatten().fill_null(-1).to_numpy()
        return vocabulary.decode(split(flat_ids, np.append(0, np.cumsum(lengths))))

    return decoded_text(ids.cast("array<int>"))


def chunk_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return content-defined chunk offsets for UTF-8 texts.

    These are the text bounds plus the character starts where a hash of the last 16 bytes is low.
    """
    rolling_hash = _GEAR.take(data)
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    candidates = np.flatnonzero(rolling_hash < 2**16 // CHUNK_SPACING)
    offsets_in_text = (
        candidates - bounds[np.searchsorted(bounds, candidates, side="right") - 1]
    )
    candidates = candidates[
        (offsets_in_text >= MIN_CHUNK_BYTES) & (data[candidates] & 0xC0 != 0x80)
    ]
    return np.union1d(
        bounds, candidates[np.diff(candidates, prepend=0) >= MIN_CHUNK_BYTES]
    )


def repair_chunk_boundaries(
    vocabulary: Vocabulary,
    data: np.ndarray,
    bounds: np.ndarray,
    chunk_offsets: np.ndarray,
    ids: np.ndarray,
) -> pa.LargeBinaryArray:
    """Return the exact token ids of each text, given the concatenated ``ids`` of its chunks.

    Each window starts as a word split by a chunk boundary. It is re-encoded, then extended by one
    word on each side where its outermost id differs from the per-chunk encoding, until all windows
    match. Windows end only at word boundaries, which no token spans, so the result is exact.
    """
    token_sizes = vocabulary.token_sizes()
    word_offsets = word_bounds(data, bounds)
    token_offsets = np.append(0, np.cumsum(token_sizes.take(ids)))
    # Entry i represents the word ending at word_offsets[i]; the first and last are sentinels.
    in_window = np.zeros(len(word_offsets) + 1, bool)
    next_boundary = np.searchsorted(word_offsets, chunk_offsets)
    in_window[next_boundary[word_offsets[next_boundary] != chunk_offsets]] = True
    while True:
        edges = np.flatnonzero(in_window[1:] != in_window[:-1])
        encoded = vocabulary.encode(split(data, word_offsets).filter(in_window[1:-1]))
        window_ids, word_id_offsets = flatten(encoded, ID_TYPE)
        window_offsets = word_id_offsets[
            np.append(0, np.cumsum(edges[1::2] - edges[::2]))
        ]
        id_edges = np.searchsorted(token_offsets, word_offsets[edges])
        is_interior = ~np.isin(word_offsets[edges], bounds)
        left_mismatch = (
            window_ids[window_offsets[:-1]] != ids[id_edges[::2]]
        ) & is_interior[::2]
        right_mismatch = (
            window_ids[window_offsets[1:] - 1] != ids[id_edges[1::2] - 1]
        ) & is_interior[1::2]
        if not (left_mismatch.any() or right_mismatch.any()):
            break
        in_window[edges[::2][left_mismatch]] = in_window[
            edges[1::2][right_mismatch] + 1
        ] = True

    parts = split(ids, np.concatenate([[0], id_edges, [len(ids)]]))
    order = np.arange(len(parts))
    windows = split(window_ids, window_offsets)
    order[1::2] = len(parts) + np.arange(len(windows))
    repaired, _ = flatten(pa.concat_arrays([parts, windows]).take(order), ID_TYPE)
    return split(
        repaired,
        np.searchsorted(np.cumsum(token_sizes.take(repaired)), bounds, side="right"),
    )


def _compress_texts(texts: DataFrame) -> DataFrame:
    """Compress texts with Zstandard; prose is a third smaller than with the shuffle codec."""

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(level=1)
        for batch in rebatch_by_text_size(batches):
            yield _map_texts(batch, codec.compress)

    return spread(texts).mapInArrow(
        compress, "doc_id long, text binary, owner long not null"
    )


def _decompress_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = zstandard.ZstdDecompressor()
    for batch in batches:
        sizes = [
            zstandard.frame_content_size(text.as_buffer()) for text in batch["text"]
        ]
        for start, end in split_ranges_by_size(np.array(sizes), SLICE_BYTES):
            yield _map_texts(batch.slice(start, end - start), codec.decompress)


def _map_texts(
    batch: pa.RecordBatch, transform: Callable[[bytes], bytes]
) -> pa.RecordBatch:
    texts = (
        batch["text"].cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    transformed = pa.array(map(transform, texts), pa.binary())
    return batch.set_column(batch.column_names.index("text"), "text", transformed)


def _compact_id_type(vocabulary: Vocabulary) -> str:
    """Return the compact dtype used to shuffle shared token ids."""
    return np.min_scalar_type(len(vocabulary.token_sizes())).str


def _extract_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the chunks long enough to be worth reusing, their fingerprints and row indices."""
    data, bounds = flatten(texts)
    chunk_offsets = chunk_bounds(data, bounds)
    meets_min_size = np.diff(chunk_offsets) >= MIN_CHUNK_BYTES
    chunks = split(data, chunk_offsets).filter(meets_min_size)
    digests = b"".join(
        map(xxhash.xxh3_64_digest, chunks.to_numpy(zero_copy_only=False))
    )
    row_indices = (
        np.searchsorted(bounds, chunk_offsets[:-1][meets_min_size], side="right") - 1
    )
    return chunks, np.frombuffer(digests, np.int64), row_indices


def _encode_shared_chunks(
    texts: DataFrame, placed: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return, per ``owner``, the token ids of its chunks that are repeated in the corpus."""

    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            _, fingerprints, row_indices = _extract_chunks(batch["text"])
            yield pa.record_batch(
                {"owner": batch["owner"].take(row_indices), "chunk": fingerprints}
            )

    occurrences = materialize(
        spread(texts).mapInArrow(fingerprint, "owner long, chunk long"), "chunks"
    )
    chunk_counts = occurrences.groupBy("chunk").agg(
        F.count("*").alias("uses"), F.min("owner").alias("owner")
    )
    shared = materialize(chunk_counts.filter("uses > 1"), "shared-chunks")
    num_salts = _salts(shared, occurrences.count())
    salted_chunks = _encoded_once(placed, shared, vocabulary).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        occurrences.withColumn("salt", F.pmod("owner", num_salts))
        .join(salted_chunks.hint("merge"), ["chunk", "salt"])
        .select("owner", "ids")
        .repartition("owner")
        .groupBy("owner")
        .agg(F.collect_set("ids").alias("shared"))
        .hint("merge")
    )


def _salts(shared: DataFrame, total_occurrences: int) -> Column:
    """Return the number of salt values per chunk, to spread hot join keys across partitions.

    There are fewer hot chunks than shuffle partitions, so collecting them is safe.
    """
    num_partitions = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.ceil(F.col("uses") / max(total_occurrences / num_partitions, 1))
    hot_chunks = shared.filter(num_salts > 1).select("chunk", num_salts).collect()
    salts_by_chunk = F.map_from_entries(
        struct_constants(hot_chunks, "chunk long, salts long")
    )
    is_hot = F.col("chunk").isin([chunk for chunk, _ in hot_chunks])
    return F.when(is_hot, salts_by_chunk[F.col("chunk")]).otherwise(1)


def _encoded_once(
    placed: DataFrame, shared: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Encode each shared ``chunk`` to ``ids`` once, using the text of its representative owner."""
    id_type = _compact_id_type(vocabulary)

    def encode_assigned_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(_decompress_texts(batches)):
            (chunks, fingerprints, _), assigned_keys = (
                _extract_chunks(batch["text"]),
                batch["wanted"].flatten(),
            )
            assigned_chunks = chunks.take(
                pc.index_in(assigned_keys, pa.array(fingerprints))
            )
            ids, offsets = flatten(vocabulary.encode(assigned_chunks), ID_TYPE)
            compact_ids = split(ids.astype(id_type), offsets).cast(pa.binary())
            yield pa.record_batch({"chunk": assigned_keys, "ids": compact_ids})

    chunks_by_owner = shared.groupBy("owner").agg(
        F.collect_list("chunk").alias("wanted")
    )
    return (
        placed.join(chunks_by_owner.hint("merge"), "owner")
        .dropDuplicates(["owner"])
        .mapInArrow(encode_assigned_chunks, "chunk long, ids binary")
    )
