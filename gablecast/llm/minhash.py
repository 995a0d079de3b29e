"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs."""

from dataclasses import dataclass

import numpy as np
import xxhash

# Signature length (one byte per MinHash value) and the number of bytes compared per pruning step.
HASHES = 256
HASHES_PER_STEP = 32

_COLLISION_PROBABILITY = 1 / 256
_SHINGLES_PER_BATCH = 1024
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array(
    [xxhash.xxh32_intdigest(b"%d" % n) | 1 for n in range(HASHES)], np.uint32
)


def shingles(text: str | None, shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash per lowercased word shingle. Text shorter than a shingle forms one."""
    tokens = map(str.encode, (text or "").lower().split())
    shingle_hashes = token_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens), np.uint64
    )
    for offset in range(1, min(shingle_size, len(token_hashes))):
        shingle_hashes = shingle_hashes[:-1] * _MIXER + token_hashes[offset:]
    return shingle_hashes


def signature(hashes: np.ndarray) -> bytes | None:
    """Return one MinHash byte for each of ``HASHES`` permutations, or None for empty input."""
    if not len(hashes):
        return None
    values = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    min_hashes = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        permuted = values[start : start + _SHINGLES_PER_BATCH, None] * _FACTORS
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (min_hashes * _MIXER >> np.uint64(56)).astype(np.uint8).tobytes()


@dataclass(frozen=True)
class Sieve:
    """Two filters applied to candidate pairs before verification, both derived from a tolerance.

    A pair must match on a full LSH band of ``band_width`` values, and its cumulative match count
    after each comparison step must reach that step's ``least_matches``.
    """

    band_width: int
    least_matches: tuple[int, ...]

    @classmethod
    def of(cls, threshold: float, tolerance: float) -> "Sieve":
        """Build the strictest filters that a pair at the threshold passes with high probability.

        The false negative rate of banding for such a pair is within the tolerance. Pruning drops a
        pair once the posterior probability that it reaches the threshold, under a uniform prior, is
        below the tolerance (Satuluri and Parthasarathy, 2012).
        """
        widths = [
            w for w in range(1, 9) if (1 - threshold**w) ** (HASHES // w) <= tolerance
        ]
        if not (0 < threshold <= 1 and 0 < tolerance < 1 and widths):
            raise ValueError(
                f"no bands find a similarity of {threshold} within {tolerance}"
            )
        similarity = (np.arange(2000) + 0.5) / 2000
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        meets_threshold = similarity >= min(threshold, similarity[-1])
        min_matches = []
        for n_compared in range(HASHES_PER_STEP, HASHES + 1, HASHES_PER_STEP):
            matches = np.arange(n_compared + 1)[:, None]
            likelihood = match_prob**matches * (1 - match_prob) ** (
                n_compared - matches
            )
            posterior = likelihood[:, meets_threshold].sum(axis=1) / likelihood.sum(
                axis=1
            )
            min_matches.append(min(int((posterior < tolerance).sum()), n_compared))
        return cls(widths[-1], tuple(min_matches))

    @property
    def bands(self) -> int:
        return HASHES // self.band_width

    def band_values(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each band of each signature into a 64-bit integer."""
        padded = np.zeros((len(signatures), self.bands, 8), np.uint8)
        truncated = signatures[:, : self.bands * self.band_width]
        padded[:, :, : self.band_width] = truncated.reshape(
            len(signatures), self.bands, -1
        )
        return padded.view(np.uint64)[:, :, 0]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs that reach the minimum match count at every step."""
        matches = np.zeros(len(left), int)
        chunks = np.hsplit(signatures, len(self.least_matches))
        for chunk, min_matches in zip(chunks, self.least_matches):
            matches += (chunk[left] == chunk[right]).sum(axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right
