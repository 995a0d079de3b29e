"""Vectorized row routing and pruning for batches of small trees stored in arrays.

A tree's *shape* is its structure: a row of ``SPLIT`` records, parents first. The root is node 0.
Split j sends the rows in its ``node`` to node 2j + 1, or to 2j + 2 if their bin for ``feature``
exceeds the threshold ``cut``. Shorter shapes are padded with ``NO_SPLIT``.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from gablecast.operators.boosting.trees import TreeSettings

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT = np.dtype([("node", "i4"), ("feature", "u2"), ("cut", "u2")])
NO_SPLIT = np.array((-1, 0, 0), SPLIT)
# A split must reduce the squared error by more than this, in squared label units.
MIN_SPLIT_GAIN = 1.0

# Route in arrays of about this many elements so that they stay in the CPU cache.
_ROUTING_BATCH_SIZE = 2**17


class QuantizedTrees(NamedTuple):
    """Tree shapes with node values quantized to integer label units."""

    shapes: np.ndarray
    values: np.ndarray


class PrunedTrees(NamedTuple):
    """Tree shapes pruned against the full dataset, with node values and split gains."""

    shapes: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    def trees(self) -> QuantizedTrees:
        """Return the trees with excess padding trimmed and values in the smallest dtype."""
        width = (self.shapes["node"] >= 0).any(axis=0).sum()
        return QuantizedTrees(
            self.shapes[:, :width].copy(),
            downcast_integers(self.values[:, : 2 * width + 1]),
        )

    def gains_by_feature(self, num_features: int) -> np.ndarray:
        return np.bincount(
            self.shapes["feature"].ravel(), self.gains.ravel(), num_features
        )


class Limits(NamedTuple):
    """Regularization and size limits in label units: scalars, or column vectors for many trees."""

    rate: np.ndarray
    l1: np.ndarray
    l2: np.ndarray
    min_rows: np.ndarray
    max_splits: np.ndarray
    max_depth: np.ndarray

    @classmethod
    def of(cls, settings: TreeSettings, unit: float, fraction: float = 1.0) -> "Limits":
        """Build limits from full-dataset settings, scaled to a ``fraction`` of the rows."""
        return cls(
            settings.learning_rate,
            settings.l1_penalty / unit * fraction,
            max(settings.l2_penalty * fraction, 1e-9),
            math.ceil(settings.min_leaf_rows * fraction),
            (settings.max_leaves or math.inf) - 1,
            settings.max_depth,
        )

    def steps(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the regularized leaf values before the learning rate is applied."""
        return (sums - sums.clip(-self.l1, self.l1)) / (counts + self.l2)

    def scores(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the loss reduction of each leaf."""
        scores = sums - sums.clip(-self.l1, self.l1)
        scores *= scores
        scores /= counts + self.l2
        return scores

    def gains(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return split gains from child totals on axis 0, or -inf if a child has too few rows."""
        parent_scores = self.scores(sums.sum(axis=0), counts.sum(axis=0)) * (1 + 1e-12)
        gains = self.scores(sums, counts).sum(axis=0) - parent_scores
        return np.where(counts.min(axis=0) >= self.min_rows, gains, -np.inf)


def concat_shapes(batches: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate batches of shapes, padding them to the maximum width."""
    width = max((batch.shape[1] for batch in batches), default=0)
    shapes = np.full((sum(map(len, batches)), width), NO_SPLIT)
    for batch, end in zip(batches, np.cumsum(list(map(len, batches)))):
        shapes[end - len(batch) : end, : batch.shape[1]] = batch
    return shapes


def is_leaf(shapes: np.ndarray) -> np.ndarray:
    """Return a (trees, nodes) leaf mask, with an extra last column for the sentinel node -1."""
    leaf_mask = np.ones((len(shapes), 2 * shapes.shape[1] + 2), bool)
    leaf_mask[:, 1:-1] = (shapes["node"] >= 0).repeat(2, axis=1)
    leaf_mask[np.arange(len(shapes))[:, None], shapes["node"]] = leaf_mask[:, -1] = (
        False
    )
    return leaf_mask


def route_to_leaves(
    shapes: np.ndarray, bins: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each tree batch's slice and leaf assignments, given (features, rows) bins."""
    dtype = np.min_scalar_type(2 * shapes.shape[1] + 1).type
    batch_size = _ROUTING_BATCH_SIZE // max(bins.shape[1], 1) + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(shapes), batch_size)
    ):
        splits = shapes[batch].T
        nodes = splits["node"].astype(dtype)
        thresholds = splits["cut"].astype(np.uint8)
        current_nodes = np.zeros((splits.shape[1], bins.shape[1]), dtype)
        for i, features in enumerate(splits["feature"].astype(np.intp)):
            is_above = bins.take(features, axis=0) > thresholds[i, :, None]
            children = is_above.view(np.uint8) + dtype(2 * i + 1)
            children *= (current_nodes == nodes[i, :, None]).view(np.uint8)
            np.maximum(current_nodes, children, out=current_nodes)
        yield batch, current_nodes


def prune_trees(
    shapes: np.ndarray, leaf_totals: np.ndarray, limits: Limits
) -> PrunedTrees:
    """Prune proposed shapes and compute node values from per-leaf residual sums and row counts.

    Pruning uses only these totals, which cover all rows. Splits are selected best-first as long as
    they leave enough rows in both children, stay within the leaf limit, and have enough gain alone
    or combined with their descendants. An internal node's value is the mean over its rows.
    """
    trees = np.arange(len(shapes))[:, None]
    leaf_mask = is_leaf(shapes)
    totals = np.zeros((2, *leaf_mask.shape))
    totals[:, leaf_mask] = leaf_totals
    sums, counts = (_accumulate_subtree_sums(shapes, stat) for stat in totals)
    gains = _compute_effective_gains(shapes, sums, counts, limits)
    pruned, source_nodes = _select_splits_best_first(shapes, gains, limits.max_splits)
    values = np.rint(limits.rate * limits.steps(sums, counts))[trees, source_nodes]
    counts = counts[trees, source_nodes]
    means = _accumulate_subtree_sums(pruned, values * counts) / counts.clip(1)
    values = np.where(is_leaf(pruned), values, np.rint(means))
    return PrunedTrees(
        pruned,
        values,
        gains[trees, source_nodes[trees, pruned["node"]]] * (pruned["node"] >= 0),
    )


def _accumulate_subtree_sums(shapes: np.ndarray, node_totals: np.ndarray) -> np.ndarray:
    """Set each internal node to the sum of its descendant leaves, in place."""
    trees = np.arange(len(shapes))
    for i in reversed(range(shapes.shape[1])):
        child_sum = node_totals[:, 2 * i + 1] + node_totals[:, 2 * i + 2]
        node_totals[trees, shapes["node"][:, i]] = child_sum
    return node_totals


def _compute_effective_gains(
    shapes: np.ndarray, sums: np.ndarray, counts: np.ndarray, limits: Limits
) -> np.ndarray:
    """Return each node's split gain if above ``MIN_SPLIT_GAIN``, else its best subtree gain."""
    trees = np.arange(len(shapes))
    nodes = shapes["node"]
    gains = limits.gains(
        *(np.array([a[:, 1:-1:2], a[:, 2:-1:2]]) for a in (sums, counts))
    )
    effective_gains, best_gains = np.zeros((2, *sums.shape))
    for i, gain in reversed(list(enumerate(gains.T))):
        subtree_gain = np.maximum(
            gain + best_gains[:, 2 * i + 1] + best_gains[:, 2 * i + 2], 0
        )
        best_gains[trees, nodes[:, i]] = subtree_gain
        effective_gains[trees, nodes[:, i]] = np.where(
            gain > MIN_SPLIT_GAIN, gain, subtree_gain
        )
    return effective_gains


def _select_splits_best_first(
    shapes: np.ndarray, gains: np.ndarray, max_splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shapes formed by the selected splits, and each node's original index."""
    trees, (node_to_split, source_nodes) = np.arange(len(shapes)), np.zeros(
        (2, *gains.shape), np.intp
    )
    node_to_split[trees[:, None], shapes["node"]] = np.arange(shapes.shape[1])
    pruned = np.full(shapes.shape, NO_SPLIT)
    frontier_gains = np.zeros(gains.shape)
    frontier_gains[:, 0] = gains[:, 0]
    for i in range(shapes.shape[1]):
        best = frontier_gains.argmax(axis=1)
        should_split = (frontier_gains[trees, best] > MIN_SPLIT_GAIN) & (
            i < np.ravel(max_splits)
        )
        selected = node_to_split[trees, source_nodes[trees, best]]
        pruned[:, i] = shapes[trees, selected]
        pruned["node"][:, i] = np.where(should_split, best, -1)
        children = np.s_[:, 2 * i + 1 : 2 * i + 3]
        source_nodes[children] = 2 * selected[:, None] + [1, 2]
        frontier_gains[trees, best] = 0
        frontier_gains[children] = (
            gains[trees[:, None], source_nodes[children]] * should_split[:, None]
        )
    return pruned, source_nodes


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integer values to the smallest signed dtype that holds them."""
    return values.astype(np.min_scalar_type(-1 - int(np.abs(values).max(initial=0))))
