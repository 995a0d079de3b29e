"""Vectorized routing of rows to tree leaves, using packed bitmasks with one bit per row."""

import sys
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate memory budget for each router's LRU cache of comparison bitmasks.
_MAX_CACHE_BYTES = 2**26
_BYTES_PER_ENTRY = 256


class LeafRouter:
    """Assigns rows to leaves, given a binned matrix of shape (features, rows).

    Row sets are stored as bitmasks, which each split intersects with the mask of rows above its
    threshold. Trees often reuse thresholds, so most splits get that mask from the cache.
    """

    def __init__(self, bins: np.ndarray) -> None:
        self._count = bins.shape[1]
        self._all_rows = np.packbits(np.ones(self._count, bool))
        memoize = lru_cache(
            _MAX_CACHE_BYTES // (len(self._all_rows) + _BYTES_PER_ENTRY)
        )
        self._above = memoize(
            lambda feature, threshold: np.packbits(bins[feature] > threshold)
        )

    def leaves(
        self, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return each row's leaf, where split j divides ``nodes[j]`` into 2j + 1 and 2j + 2."""
        codes, code_to_leaf = self.codes(nodes, features, thresholds)
        return code_to_leaf.take(codes, mode="wrap")

    def codes(
        self, nodes: np.ndarray, features: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's minimal-width leaf code and a code-to-leaf lookup (-1 if unused).

        A leaf's code is the Gray code of its left-to-right position. Each split adds one boundary
        between adjacent leaves, so it flips one bit for all rows to the right of that boundary.
        """
        nodes, leaf_counts = nodes.tolist(), [1] * (2 * len(nodes) + 1)
        for i in reversed(range(len(nodes))):
            leaf_counts[nodes[i]] = leaf_counts[2 * i + 1] + leaf_counts[2 * i + 2]
        bit_planes = list(
            np.zeros((len(nodes).bit_length() or 1, len(self._all_rows)), np.uint8)
        )
        # Per node: its first leaf's position, and masks of the rows right of its two boundaries.
        positions = [0]
        boundaries = {0: (self._all_rows, None)}
        for node, is_above in zip(
            nodes, map(self._above, features.tolist(), thresholds.tolist())
        ):
            (start, end), left_child = boundaries.pop(node), len(positions)
            middle = start & is_above
            position = positions[node] + leaf_counts[left_child]
            if end is not None:
                middle |= end
            bit_planes[(position & -position).bit_length() - 1] ^= middle
            positions += [positions[node], position]
            if leaf_counts[left_child] > 1:
                boundaries[left_child] = start, middle
            if leaf_counts[left_child + 1] > 1:
                boundaries[left_child + 1] = middle, end
        code_to_leaf = [-1] * 2 ** len(bit_planes)
        # A leaf comes after all internal nodes that share its position, so it overwrites them.
        for node, position in enumerate(positions):
            code_to_leaf[position ^ position >> 1] = node
        return self._numbers(bit_planes), np.array(code_to_leaf)

    def _numbers(self, bit_planes: list[np.ndarray]) -> np.ndarray:
        """Decode packed bit planes, least significant first, into one integer per row."""
        *lower_planes, highest_plane = bit_planes
        dtype = np.min_scalar_type(2 ** len(bit_planes) - 1)
        codes = np.unpackbits(highest_plane, count=self._count).astype(
            dtype, copy=False
        )
        for plane in reversed(lower_planes):
            codes += codes
            codes += np.unpackbits(plane, count=self._count)
        return codes
