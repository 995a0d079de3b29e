"""Batched BPE tokenization for Spark tasks, with word-level deduplication and caching.

In the supported tokenizers, a token never spans from a visible character into whitespace, or from
a letter into a period or comma. Splitting a text at those boundaries gives *words* whose token ids
do not depend on context.
"""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gablecast.llm.batches import flatten, release_freed_memory, split

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"
DEFAULT_FILE = "byte_bpe_50k.json"
WORD_END_FILE = "word_bpe_49k.json"
# Limits for each worker's LRU cache of token ids by word. Long words are not cached.
MAX_KNOWN_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 64

# Tokenizing one word costs as much as scanning this many cache entries.
_LOOKS_PER_WORD = 50
_WORDS_PER_CALL = 256
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(codepoint).encode()[-2:])
    for codepoint in range(128, 0x3001)
    if chr(codepoint).isspace()
]
# Allowed normalizers and the required split pattern for tokenizers with end-of-word markers.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text and word boundaries in a UTF-8 buffer."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (data[:-1] >= 128)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punct_idx] = (data[punct_idx - 1] >= ord("a")) & (
        data[punct_idx - 1] <= ord("z")
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class WordEncoder(ABC):
    """A broadcast tokenizer with a per-worker word cache."""

    shared: Broadcast

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Encode each text as ``ID_TYPE`` ids without adding special tokens. Nulls yield no ids."""
        data, text_offsets = flatten(texts)
        word_offsets = word_bounds(data, text_offsets)
        words = split(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten(
            self._recall(words.dictionary).take(words.indices), ID_TYPE
        )
        return split(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])

    def _recall(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return token ids for distinct words via the LRU cache, tokenizing any misses."""
        cache = self.shared.value["known"]
        if len(words) * _LOOKS_PER_WORD <= len(cache):
            return self._tokenize(words)
        word_indices = pc.index_in(cache["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        chunks = [
            cache["ids"].filter(word_indices.is_valid()),
            self._tokenize(words.take(misses)),
        ]
        ids = pa.concat_arrays(chunks).take(np.argsort(np.append(hits, misses)))
        is_cacheable = pc.less_equal(pc.binary_length(words), MAX_CACHED_WORD_BYTES)
        recent_entries = pa.record_batch([words, ids], schema=cache.schema).filter(
            is_cacheable
        )
        cache = pa.concat_batches(
            [recent_entries, cache.filter(word_indices.is_null())]
        )
        self.shared.value["known"] = cache.slice(0, MAX_KNOWN_WORDS)
        return ids

    @abstractmethod
    def _tokenize(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token ids of each word, bypassing the cache."""


class Vocabulary(WordEncoder):
    """A byte-level BPE tokenizer whose ids decode losslessly to the original text."""

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` file, by default ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

        Truncation and padding are disabled. Tokenizers other than byte-level BPE are rejected.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        tokenizer = Tokenizer.from_file(path)
        if not _encodes_words_independently(json.loads(tokenizer.to_str())):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        broadcast = _broadcast_tokenizer(
            spark, tokenizer, token_bytes=_token_bytes(tokenizer)
        )
        # Free the driver's copy; only tasks need the parsed tokenizer from here on.
        del tokenizer
        release_freed_memory()
        return cls(broadcast)

    def token_sizes(self) -> np.ndarray:
        """Return the byte length of each token, indexed by id."""
        return np.diff(flatten(self.shared.value["token_bytes"])[1])

    def spell(self, encoded: pa.Array) -> pa.LargeBinaryArray:
        """Decode each sequence of token ids to bytes, skipping unknown ids."""
        ids, id_offsets = flatten(encoded, ID_TYPE)
        token_bytes = self.shared.value["token_bytes"]
        data, byte_offsets = flatten(
            token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
        )
        return split(data, byte_offsets[id_offsets])

    def decode(self, encoded: pa.Array) -> pa.StringArray:
        """Decode each sequence of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        texts = self.spell(encoded).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _tokenize(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Tokenize words in batches, mapping tokens back to words by byte offset."""
        encode = self.shared.value["tokenizer"].encode_batch_fast
        token_ids = []
        for batch in _batch_words(words):
            token_ids += encode(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, ID_TYPE)
        offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy()))
        return split(
            ids,
            np.searchsorted(np.cumsum(self.token_sizes()[ids]), offsets, side="right"),
        )


class WordEndVocabulary(WordEncoder):
    """A BPE tokenizer that drops whitespace and uses end-of-word markers instead."""

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "WordEndVocabulary":
        """Load a ``tokenizers`` file, by default ``WORD_END_FILE`` in ``$TOKENIZER_DIR``.

        Truncation and padding are disabled. Tokenizers that may cross word boundaries are rejected.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_END_FILE)
        tokenizer = Tokenizer.from_file(path)
        if not _marks_word_ends(json.loads(tokenizer.to_str())):
            raise ValueError(f"{path} is not a BPE tokenizer with word ends")
        return cls(_broadcast_tokenizer(spark, tokenizer))

    def _tokenize(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Tokenize words in batches, mapping tokens back to words using ``word_ids``."""
        encode = self.shared.value["tokenizer"].encode
        token_ids = []
        counts = [[0]]
        for batch in _batch_words(words):
            encoding = encode(batch, is_pretokenized=True, add_special_tokens=False)
            token_ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return split(np.array(token_ids, ID_TYPE), np.concatenate(counts).cumsum())


def _broadcast_tokenizer(
    spark: SparkSession, tokenizer: Tokenizer, **more: pa.Array
) -> Broadcast:
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = pa.record_batch([pa.array([], pa.large_binary())] * 2, ["word", "ids"])
    return spark.sparkContext.broadcast(
        {"tokenizer": tokenizer, "known": cache, **more}
    )


def _batch_words(words: pa.LargeBinaryArray) -> Iterator[list[str]]:
    strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
    return (
        strings[i : i + _WORDS_PER_CALL]
        for i in range(0, len(strings), _WORDS_PER_CALL)
    )


def _encodes_words_independently(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model["dropout"]
        )
        and not _added_tokens_span_words(config)
    )


def _marks_word_ends(config: dict) -> bool:
    model = config["model"]
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        model["type"] == "BPE"
        and pre_tokenizers[:1] == [_WORDWISE_SPLIT]
        and all(
            n in _WORDWISE_NORMALIZERS
            for n in normalizer.get("normalizers", [normalizer])
        )
        and not (model["dropout"] or _added_tokens_span_words(config))
    )


def _added_tokens_span_words(config: dict) -> bool:
    return any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(char.isspace() or char in ".," for char in token["content"])
        for token in config["added_tokens"]
    )


def _token_bytes(tokenizer: Tokenizer) -> pa.LargeBinaryArray:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    # Byte-level BPE maps printable bytes to themselves and the rest to code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
    bytes_by_id = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        bytes_by_id[token_id] = token.content.encode()
    return pa.array(
        [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )
