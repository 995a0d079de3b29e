"""64-bit codes whose Hamming distance approximates angular distance, and their hash tables."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gablecast.llm.batches import ranges

BITS = 64
ROTATION_STEPS = 30
# For sharding, each code is split into 16-bit substrings.
TABLES, BUCKETS = 4, 2**16


@dataclass(frozen=True)
class Coder:
    """Binary encoder. Each bit records a unit vector's side of a hyperplane through ``centre``."""

    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0) -> "Coder":
        """Learn a rotation of the principal components that minimises binary quantization error.

        This is iterative quantization (Gong and Lazebnik, 2011).
        """
        unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        centred = unit_vectors - unit_vectors.mean(axis=0)
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -BITS:]
        projected = centred @ components
        cross_cov = np.random.default_rng(seed).standard_normal(
            (components.shape[1], BITS)
        )
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(cross_cov, full_matrices=False)
            rotation = u @ vt
            cross_cov = projected.T @ np.sign(projected @ rotation)
        return cls(unit_vectors.mean(axis=0), components @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (
            np.packbits((unit_vectors - self.centre) @ self.planes > 0, axis=1)
            .view(np.uint64)
            .ravel()
        )


class SubstringTables:
    """Multi-index hash tables for Hamming radius search, with one table per code substring.

    If two codes differ in at most r bits, then of their m substrings, substring i differs in at
    most (r - i) // m bits for some i. Probing each table to that radius therefore finds every match
    (Norouzi, Punjani and Fleet, 2012). Large inputs use longer substrings to keep buckets small.
    """

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self.codes, self.radius = codes, radius
        self.substring = np.dtype(np.uint16 if len(codes) >= 2**16 else np.uint8)
        substrings = codes.view(self.substring).reshape(len(codes), -1)
        num_tables = substrings.shape[1]
        num_buckets = 256**self.substring.itemsize
        keys = (substrings + num_buckets * np.arange(num_tables)).ravel()
        self.rows = np.argsort(keys, kind="stable") // num_tables
        self.starts = np.append(
            0, np.cumsum(np.bincount(keys, minlength=num_tables * num_buckets))
        )
        radii = _probe_radii(radius, num_tables)
        self.tables, self.flips = np.nonzero(
            np.bitwise_count(np.arange(num_buckets)) <= radii[:, None]
        )
        self.first_keys = self.tables * num_buckets

    def within_radius(self, code: np.uint64) -> np.ndarray:
        """Return the sorted indices of all codes within Hamming distance ``radius`` of ``code``."""
        keys = self.first_keys + (
            np.array([code]).view(self.substring)[self.tables] ^ self.flips
        )
        candidates = self.rows[
            ranges(self.starts[keys], self.starts[keys + 1] - self.starts[keys])
        ]
        matches = np.sort(
            candidates[np.bitwise_count(self.codes[candidates] ^ code) <= self.radius]
        )
        return matches[np.diff(matches, prepend=-1) > 0]


@dataclass(frozen=True)
class BucketMap:
    """Mapping from buckets to shards, for substring tables partitioned by key.

    The buckets of all tables are laid out contiguously at the offsets in ``starts``, with
    ``shard_rows`` slots per shard. Small buckets share a shard, and hot buckets span several.
    """

    starts: np.ndarray
    shard_rows: int

    @staticmethod
    def keys(codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key in each table."""
        return codes.view(np.uint16).reshape(-1, TABLES) + BUCKETS * np.arange(TABLES)

    @staticmethod
    def probes(radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the table index and XOR mask for each bucket that a query must probe."""
        return np.nonzero(
            np.bitwise_count(np.arange(BUCKETS)) <= _probe_radii(radius)[:, None]
        )

    @staticmethod
    def first_table(xor_diffs: np.ndarray, radius: int) -> np.ndarray:
        """Return the first table whose probes find each code, given its XOR with the query."""
        table_distances = np.bitwise_count(
            xor_diffs.view(np.uint16).reshape(-1, TABLES)
        )
        return (table_distances <= _probe_radii(radius)).argmax(axis=1)

    @property
    def shards(self) -> int:
        return int(self.starts[-1]) // self.shard_rows + 1

    def holding(self, codes: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the shard assigned to each code in each table."""
        keys = self.keys(codes)
        bucket_sizes = (self.starts[keys + 1] - self.starts[keys]).clip(1)
        return (self.starts[keys] + salts[:, None] % bucket_sizes) // self.shard_rows

    def probed(self, codes: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """For each code, yield the shards that overlap any bucket it probes."""
        tables, xor_masks = self.probes(radius)
        for code_keys in self.keys(codes):
            keys = code_keys[tables] ^ xor_masks
            keys = keys[self.starts[keys] < self.starts[keys + 1]]
            first_shards = self.starts[keys] // self.shard_rows
            last_shards = (self.starts[keys + 1] - 1) // self.shard_rows
            yield np.unique(ranges(first_shards, last_shards - first_shards + 1))


def _probe_radii(radius: int, num_tables: int = TABLES) -> np.ndarray:
    """Return the Hamming radius to probe in each substring table."""
    return (radius - np.arange(num_tables)) // num_tables
