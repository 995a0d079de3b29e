"""Track a forest's training state across rounds: confirmed trees, proposals and early stopping."""

import math
from dataclasses import dataclass, field

import numpy as np

from gablecast.operators.boosting.shapes import SPLIT, QuantizedTrees, PrunedTrees
from gablecast.operators.boosting.steps import ForestSpec, BoostingStep

MOST_COLUMN_BLOCKS = 8
MIN_SHORTLIST_LENGTH = 4


def count_column_blocks(features: int) -> int:
    """Return how many feature subsets proposers can use to fit different trees to the same rows."""
    return min(features - shortlist_length(features), MOST_COLUMN_BLOCKS)


def shortlist_length(features: int) -> int:
    """Return how many top-gain features each proposer evaluates in addition to its own subset."""
    return max(math.ceil(math.sqrt(features)), MIN_SHORTLIST_LENGTH)


@dataclass
class ForestBuilder:
    """The training state of one forest. It never accesses row data.

    While ``length`` is None, the forest splits on ``watching_features`` and holds out validation
    rows for early stopping; ``lowest`` records the best validation error so far after each tree.
    Once that stops improving, the forest keeps its trees and trains a final phase on all rows,
    using ``features``.

    ``merits`` holds the cumulative split gain of each feature.

    ``unstored`` holds the latest trees until checkpointed residuals reflect them. A forest trained
    only to measure its ``held_out_error`` retains no other trees.
    """

    number: int
    run: ForestSpec
    features: np.ndarray
    watching_features: np.ndarray
    tree_count: int = 0
    settled: list[QuantizedTrees] = field(default_factory=list)
    unstored: list[QuantizedTrees] = field(default_factory=list)
    proposed: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), SPLIT))
    lowest: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    merits: np.ndarray = field(init=False)
    home: int | None = None
    length: int | None = None
    held_out_error: float | None = None

    def __post_init__(self) -> None:
        self.merits = np.zeros(len(self.features))
        self._end_watch_if_due()

    @property
    def keeps_trees(self) -> bool:
        return self.run.held_out_label is None

    @property
    def is_finished(self) -> bool:
        if self.keeps_trees:
            return self.tree_count == self.length
        return self.held_out_error is not None

    def step(self) -> BoostingStep:
        """Build this forest's boosting step for the next round."""
        settings = self.run.settings
        is_validating = self.length is None
        remaining = (
            (self.length or settings.max_trees) - self.tree_count - len(self.proposed)
        )
        top_k = shortlist_length(len(self.features))
        return BoostingStep(
            self.number,
            self.home,
            self.run,
            is_validating,
            self.unstored,
            self.proposed,
            first=self.tree_count,
            wanted=min(remaining, settings.trees_per_round),
            features=self.watching_features if is_validating else self.features,
            shortlisted=np.argsort(-self.merits, kind="stable").argsort() < top_k,
        )

    def advance(
        self, errors: np.ndarray, confirmed: PrunedTrees, proposed: np.ndarray
    ) -> None:
        """Update the training state with the results of a step."""
        if self.length is None and len(errors):
            self.lowest = np.minimum.accumulate(np.append(self.lowest[:-1], errors))
        if len(confirmed.shapes):
            self.tree_count += len(confirmed.shapes)
            self.unstored = [*self.unstored, confirmed.trees()]
            if self.keeps_trees:
                self.settled.append(self.unstored[-1])
        gains = confirmed.gains_by_feature(len(self.run.columns))
        self.merits += np.maximum(gains[self.features], gains[self.watching_features])
        self.proposed = proposed
        self._end_watch_if_due()

    def _end_watch_if_due(self) -> None:
        if self.length is not None:
            return
        settings = self.run.settings
        patience = self.run.settings.fewest_trees
        previous_best = self.lowest[-1 - patience : -patience]
        current_best = self.lowest[-1:]
        if (current_best >= (1 - settings.min_gain) * previous_best).any():
            final_phase_trees = max(patience, len(self.proposed))
            self.length = min(self.tree_count + final_phase_trees, settings.max_trees)
        elif self.tree_count + len(self.proposed) + patience >= settings.max_trees:
            self.length = settings.max_trees
