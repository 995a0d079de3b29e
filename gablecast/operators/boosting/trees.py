"""Hyperparameters and fitted models for gradient-boosted trees."""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_PARALLEL_STEP_SIZE = 0.75
_MAX_PARALLEL_TREES = 128
_SEQUENTIAL_PROPOSALS = 4


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient boosting with squared loss.

    Each tree samples a fraction ``row_share`` of the rows and ``column_share`` of the features.
    A leaf predicts its residual sum, soft-thresholded by ``l1_penalty``, divided by its row count
    plus ``l2_penalty``. ``max_leaves`` keeps only the best splits. A feature with at most
    ``max_bins`` distinct values can be split between any two; others use that many quantiles.

    ``max_trees`` is an upper bound. Early stopping reserves a tenth of the rows for validation
    until a window of ``patience / learning_rate`` trees reduces their absolute error by less than
    the fraction ``min_gain``. Training then ends with one more such window on all rows.
    With ``patience=None``, all ``max_trees`` trees are trained on all rows.

    Rows are randomly partitioned into blocks of up to about ``block_rows``. Splits are proposed
    within a block, then pruned and assigned values using all rows. Smaller blocks are faster but
    less accurate.
    """

    max_trees: int = 100
    max_depth: int = 30
    max_leaves: int | None = 31
    learning_rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 1.0
    l1_penalty: float = 0.0
    l2_penalty: float = 0.0
    min_leaf_rows: int = 20
    max_bins: int = 127
    min_gain: float = 0.005
    patience: float | None = 6.0
    block_rows: int = 2**17
    seed: int = 42

    def __post_init__(self) -> None:
        count_fields = ("max_trees", "max_depth", "min_leaf_rows")
        fraction_fields = ("learning_rate", "row_share", "column_share")
        in_range = {
            **{name: getattr(self, name) >= 1 for name in count_fields},
            **{name: 0 < getattr(self, name) <= 1 for name in fraction_fields},
            **{
                name: getattr(self, name) >= 0
                for name in ("l1_penalty", "l2_penalty", "seed")
            },
            "max_bins": 2 <= self.max_bins <= 255,
            "block_rows": 100 <= self.block_rows <= 2**19,
            "max_leaves": self.max_leaves is None or self.max_leaves >= 2,
            "min_gain": 0 <= self.min_gain < 1,
            "patience": self.patience is None or self.patience > 0,
        }
        invalid = [
            f"{name}={getattr(self, name)}"
            for name, valid in in_range.items()
            if not valid
        ]
        if invalid:
            raise ValueError(f"settings out of range: {', '.join(invalid)}")

    @property
    def fewest_trees(self) -> int:
        """The early stopping window size, which is also the minimum number of trees."""
        window = (
            math.inf if self.patience is None else self.patience / self.learning_rate
        )
        return math.ceil(min(window, self.max_trees))

    @property
    def trees_abreast(self) -> int:
        """The maximum number of shapes proposed from the same residuals (total step below 1)."""
        return min(
            max(int(_MAX_PARALLEL_STEP_SIZE / self.learning_rate), 1),
            _MAX_PARALLEL_TREES,
        )

    @property
    def trees_per_round(self) -> int:
        """The number of trees finalized in one pass over the table."""
        return _SEQUENTIAL_PROPOSALS * self.trees_abreast


@dataclass
class Tree:
    """A decision tree stored as per-node arrays, root first. ``depth`` excludes the root level.

    A row moves to ``children[node]``, or to the next node if its value in ``columns[node]`` exceeds
    ``cuts[node]``. Missing values always go left. A leaf is its own child and has an infinite
    threshold. An internal node's value is the mean over the training rows that reached it.
    """

    columns: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        columns: np.ndarray,
        thresholds: np.ndarray,
        values: np.ndarray,
    ) -> "Tree":
        """Build a tree in which split j divides ``nodes[j]`` into nodes 2j + 1 and 2j + 2."""
        depths = [0]
        for node in nodes.tolist():
            depths += [depths[node] + 1] * 2
        node_ids = np.arange(len(values), dtype=np.int32)
        tree = cls(
            0 * node_ids,
            np.full(len(values), np.inf),
            node_ids.copy(),
            values,
            max(depths),
        )
        tree.columns[nodes], tree.cuts[nodes], tree.children[nodes] = (
            columns,
            thresholds,
            node_ids[1::2],
        )
        return tree

    def descend(self, matrix: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's node at every level from the root, given a (columns, rows) matrix."""
        num_rows = matrix.shape[1]
        rows = np.arange(num_rows)
        nodes = np.zeros(num_rows, int)
        offsets = self.columns * np.intp(num_rows)
        yield nodes
        for _ in range(self.depth):
            feature_values = matrix.take(
                offsets.take(nodes, mode="clip") + rows, mode="clip"
            )
            is_above = feature_values > self.cuts.take(nodes, mode="clip")
            nodes = np.add(self.children.take(nodes, mode="clip"), is_above, dtype=int)
            yield nodes

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        *_, leaves = self.descend(matrix)
        return self.values.take(leaves)


@dataclass
class Forest:
    """A base prediction plus a sum of trees whose column indices refer to ``features``."""

    settings: TreeSettings
    features: Sequence
    base: float
    trees: Sequence[Tree]

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        matrix, predictions = np.ascontiguousarray(matrix), np.full(
            matrix.shape[1], self.base
        )
        for tree in self.trees:
            predictions += tree.predict(matrix)
        return predictions

    @property
    def expected(self) -> float:
        """The expected prediction when no feature values are known."""
        return self.base + math.fsum(tree.values[0] for tree in self.trees)

    def contributions(
        self, matrix: np.ndarray, groups: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Return (feature groups, rows) contributions to the prediction, relative to ``expected``.

        ``groups`` maps each feature to a group index below ``num_groups``.
        """
        matrix, rows = np.ascontiguousarray(matrix), np.arange(matrix.shape[1])
        contributions = np.zeros((num_groups, len(rows)))
        for tree in self.trees:
            for parents, children in pairwise(tree.descend(matrix)):
                delta = tree.values[children] - tree.values[parents]
                contributions[groups[tree.columns[parents]], rows] += delta
        return contributions
