"""Propose a tree shape from the histograms of a single block."""

import heapq
import math
import sys
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from gablecast.operators.boosting.shapes import MIN_SPLIT_GAIN, SPLIT, Limits

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row's weight packs its residual into the high bits and a count of 1 into the low bits, so a
# single pass computes both sums exactly.
_COUNT_BITS = 20
_SUM_BITS = 31
_COUNT_MASK = 2**_COUNT_BITS - 1
# Process data in chunks small enough to stay in the fastest CPU caches.
_CELLS_PER_CHUNK = 2**15
_MAX_JOINT_CELLS = 2**14
_ROWS_WORTH_A_PASS = 2**13
# During tree growth, the children of node n are numbered 2n and 2n + 1.
_ROOT = 1


class _Split(NamedTuple):
    gain: float
    feature: int
    cut: int
    weights: tuple[int, int]

    @property
    def smaller_half(self) -> bool:
        return self.weights[1] & _COUNT_MASK < self.weights[0] & _COUNT_MASK


def propose_tree(
    bins: np.ndarray,
    num_bins: np.ndarray,
    residuals: np.ndarray,
    in_bag: np.ndarray,
    limits: Limits,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a best-first tree shape and each row's leaf value in it.

    ``bins`` is a features-by-rows matrix, ``num_bins`` holds each feature's bin count, and only
    ``in_bag`` rows contribute to the histograms. The tree grows level by level, expanding only the
    splits that best-first selection would choose so far. Histograms are built only for the smaller
    of two siblings; the other's is obtained by subtraction from the parent's.
    """
    unit = max(float(np.abs(residuals).sum()) / 2**_SUM_BITS, 1.0)
    limits = limits._replace(l1=limits.l1 / unit)
    partitioner, candidates, level = (
        _RowPartitioner(bins, num_bins, np.rint(residuals / unit), in_bag),
        {},
        [_ROOT],
    )
    hists = partitioner.histograms(1)
    leaf_weights = {_ROOT: hists[0, -1]}
    while True:
        candidates.update(zip(level, partitioner.best_splits(hists, limits)))
        selected = _select_splits_best_first(candidates, limits.max_splits)
        parents = [i for i, node in enumerate(level) if node in selected]
        smaller_children = [
            partitioner.divide(level[i], candidates[level[i]]) for i in parents
        ]
        if not parents or level[0].bit_length() == limits.max_depth:
            break
        child_hists = partitioner.histograms(len(smaller_children))
        hists = np.concatenate([child_hists, hists.take(parents, axis=0) - child_hists])
        level = smaller_children + [node ^ 1 for node in smaller_children]

    node_indices, shape = {_ROOT: 0}, []
    for node, split in selected.items():
        shape.append((node_indices[node], split.feature, split.cut))
        del leaf_weights[node]
        for child, weight in enumerate(split.weights, 2 * node):
            node_indices[child], leaf_weights[child] = len(node_indices), weight
    leaf_values = unit * limits.steps(
        *np.divmod(list(leaf_weights.values()), 2**_COUNT_BITS)
    )
    return np.array(shape, SPLIT), partitioner.values(
        dict(zip(leaf_weights, leaf_values.tolist()))
    )


def _select_splits_best_first(
    candidates: dict[int, _Split], max_splits: float
) -> dict[int, _Split]:
    """Select splits from the candidates evaluated so far, and return them in best-first order."""
    selected = {}
    heap = [(-candidates[_ROOT].gain, _ROOT)]
    while heap and -heap[0][0] > MIN_SPLIT_GAIN and len(selected) < max_splits:
        _, node = heapq.heappop(heap)
        selected[node] = candidates[node]
        if 2 * node in candidates:
            heapq.heappush(heap, (-candidates[2 * node].gain, 2 * node))
            heapq.heappush(heap, (-candidates[2 * node + 1].gain, 2 * node + 1))
    return selected


class _RowPartitioner:
    """Assigns rows to the nodes of a growing tree. A *cell* is a flattened (feature, bin) index.

    Each row carries the tag of its node. Only the smaller child of a split gets a new tag, so the
    next histograms are built from the rows with the most recent tags.
    """

    def __init__(
        self,
        bins: np.ndarray,
        num_bins: np.ndarray,
        residuals: np.ndarray,
        in_bag: np.ndarray,
    ) -> None:
        self._bins = bins
        self._drawn = in_bag
        self._weights = residuals * 2**_COUNT_BITS + 1
        self._borders = [0, *num_bins.cumsum().tolist()]
        self._starts, self._width = np.array(self._borders[:-1]), self._borders[-1]
        self._marks = np.zeros(len(in_bag), np.uint8)
        self._nodes = [_ROOT]
        self._mark_of = {_ROOT: 0}

    def divide(self, node: int, split: _Split) -> int:
        """Split a node and return its smaller child."""
        old = self._mark_of[node]
        new = len(self._nodes)
        is_right = split.smaller_half
        if new in (2**8, 2**16):
            self._marks = self._marks.astype(np.min_scalar_type(new))
        tag_type = self._marks.dtype.type
        child = 2 * node + is_right
        compare = np.greater if is_right else np.less_equal
        in_child = compare(self._bins[split.feature], np.uint8(split.cut))
        in_child &= self._marks == tag_type(old)
        self._marks += in_child.view(np.uint8) * tag_type(new - old)
        self._nodes.append(child)
        self._nodes[old], self._mark_of[child ^ 1], self._mark_of[child] = (
            child ^ 1,
            old,
            new,
        )
        return child

    def values(self, leaf_values: dict[int, float]) -> np.ndarray:
        """Return each row's leaf value, taken from its node or the ancestor that is a leaf."""
        values_by_tag = []
        for node in self._nodes:
            while node not in leaf_values:
                node //= 2
            values_by_tag.append(leaf_values[node])
        return np.array(values_by_tag).take(self._marks, mode="clip")

    def histograms(self, count: int) -> np.ndarray:
        """Build per-feature cumulative histograms of in-bag weights for the last ``count`` tags."""
        first_tag = len(self._nodes) - count
        sums = np.empty((count, self._width), np.int64)
        [rows] = ((self._marks >= first_tag) & self._drawn).nonzero()
        node_indices = self._marks.take(rows, mode="clip") - first_tag
        accumulate = (
            self._add_each if len(rows) >= _ROWS_WORTH_A_PASS else self._add_several
        )
        accumulate(sums, rows, node_indices, self._weights.take(rows, mode="clip"))
        # Subtract the node's total weight at each feature boundary to reset the cumulative sum.
        sums[:, self._starts[1:]] -= sums[:, : self._borders[1]].sum(
            axis=1, keepdims=True
        )
        return sums.cumsum(axis=1, out=sums)

    def _add_several(
        self,
        sums: np.ndarray,
        rows: np.ndarray,
        node_indices: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Sum weights by node and cell for a small set of rows, several features at a time."""
        dtype = np.min_scalar_type(sums.size)
        step = _CELLS_PER_CHUNK // (len(rows) + 1) + 1
        count = len(sums)
        node_indices = node_indices.astype(dtype)
        weights = weights[None].repeat(min(step, len(self._bins)), 0)
        for start in range(0, len(self._bins), step):
            cells = (
                self._bins[start : start + step]
                .take(rows, axis=1, mode="clip")
                .astype(dtype)
            )
            first = self._borders[start]
            end = self._borders[start + len(cells)]
            cells += node_indices * (end - first)
            cells += (self._starts[start : start + step, None] - first).astype(dtype)
            hist = np.bincount(
                cells.ravel(), weights[: len(cells)].ravel(), count * (end - first)
            )
            sums[:, first:end] = hist.reshape(count, -1)

    def _add_each(
        self,
        sums: np.ndarray,
        rows: np.ndarray,
        node_indices: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Like ``_add_several``, for many rows. Features with few bins share a joint histogram."""
        num_bins = np.diff(self._borders).tolist()
        count = len(sums)
        node_indices = node_indices.astype(
            np.min_scalar_type(max(count * max(num_bins), _MAX_JOINT_CELLS))
        )
        for group in _group_features(
            num_bins, min(len(rows) // 4, _MAX_JOINT_CELLS) // count
        ):
            cells = node_indices
            sizes = [num_bins[feature] for feature in group]
            for feature in group:
                cells = cells * num_bins[feature]
                cells += self._bins[feature].take(rows, mode="wrap")
            joint = np.bincount(cells, weights, count * math.prod(sizes))
            for feature in group:
                joint = joint.reshape(count, num_bins[feature], -1)
                first = self._borders[feature]
                sums[:, first : first + num_bins[feature]] = np.einsum("nbr->nb", joint)
                joint = np.einsum("nbr->nr", joint)

    def best_splits(self, hists: np.ndarray, limits: Limits) -> Iterator[_Split]:
        """Yield the best split for each node from its cumulative histogram."""
        l1 = limits.l1
        l2 = limits.l2
        min_rows = limits.min_rows

        def score(weight: int) -> float:
            if weight & _COUNT_MASK < min_rows:
                return -math.inf
            return max(abs(weight >> _COUNT_BITS) - l1, 0) ** 2 / (
                (weight & _COUNT_MASK) + l2
            )

        step = _CELLS_PER_CHUNK // 2 // self._width + 1
        for chunk in (
            hists[start : start + step] for start in range(0, len(hists), step)
        ):
            for node, cell in enumerate(_find_best_split_cells(chunk, limits).tolist()):
                left = chunk.item(node, cell)
                total = chunk.item(node, -1)
                gain = (
                    score(left)
                    + score(total - left)
                    - max(score(total), 0) * (1 + 1e-12)
                )
                feature = bisect_right(self._borders, cell) - 1
                yield _Split(
                    gain, feature, cell - self._borders[feature], (left, total - left)
                )


def _group_features(num_bins: list[int], max_cells: int) -> Iterator[list[int]]:
    """Yield feature groups of up to ``max_cells`` joint bins. Larger features are yielded alone."""
    remaining = sorted(range(len(num_bins)), key=num_bins.__getitem__)
    while remaining:
        group = [remaining.pop()]
        capacity = max_cells // num_bins[group[0]]
        while remaining and num_bins[remaining[0]] <= capacity:
            capacity //= num_bins[remaining[0]]
            group.insert(0, remaining.pop(0))
        yield group


def _find_best_split_cells(hists: np.ndarray, limits: Limits) -> np.ndarray:
    """Return the best cell to split after for each node. Uses float32, which is twice as fast."""
    sums, counts = np.empty((2, 2, *hists.shape), np.float32)
    sums[0], counts[0] = hists >> _COUNT_BITS, hists.astype(np.int32) & _COUNT_MASK
    for left, right in sums, counts:
        np.subtract(left[:, -1:], left, out=right)
    is_allowed = np.minimum(*counts) >= limits.min_rows
    if limits.l1:
        sums -= sums.clip(-limits.l1, limits.l1)
    sums *= sums
    counts += limits.l2
    sums /= counts
    return (np.add(*sums) * is_allowed).argmax(axis=1)
