"""Per-block computation for one boosting round.

Each block first updates its residuals with the finalized trees. It then boosts through the shapes
proposed in the previous round, recording its per-leaf totals. If it is scheduled to propose in this
round, it also fits new shapes to the remaining residuals.

Rows that share the same leaves across a group of consecutive trees form a *cell*. Those trees are
processed per cell, so residuals are aggregated and updated only once per group.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from gablecast.operators.boosting.blocks import Block
from gablecast.operators.boosting.proposals import propose_tree
from gablecast.operators.boosting.shapes import QuantizedTrees, Limits, is_leaf
from gablecast.operators.boosting.trees import TreeSettings
from gablecast.operators.splits import HASH_BUCKETS, EARLY_STOPPING_BUCKETS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_JOINT_CELLS = 2**15
_MIN_ROWS_PER_CELL = 3
_MAX_TREES_PER_GROUP = 8


@dataclass(frozen=True)
class ForestSpec:
    """Training specification for one forest on a table partitioned into ``blocks`` blocks.

    ``unit`` is the label quantization step, which a residual of 1 represents. ``columns`` and the
    labels are indices within a block, and ``widths`` holds each column's bin count. Shapes refer to
    features by their position in ``columns``.
    """

    settings: TreeSettings
    blocks: int
    proposers: int
    columns: np.ndarray
    widths: np.ndarray
    label: int
    origin: float
    unit: float
    held_out_label: int | None = None

    def draw_rows(
        self, row_hashes: np.ndarray, first_tree: int, num_trees: int
    ) -> np.ndarray:
        """Return a (trees, rows) subsampling mask for the trees starting at ``first_tree``."""
        salts = (
            np.random.PCG64(self.settings.seed)
            .advance(first_tree)
            .random_raw(num_trees)
            | 1
        )
        max_bucket = int(self.settings.row_share * (HASH_BUCKETS - 1))
        return salts.astype(np.uint32)[:, None] * row_hashes <= max_bucket

    def draw_features(self, tree_index: int, num_features: int) -> np.ndarray:
        """Return the feature subsampling mask for one tree."""
        order = np.random.default_rng([self.settings.seed, tree_index]).permutation(
            num_features
        )
        return order < max(round(self.settings.column_share * num_features), 1)

    def deal_features(self, first_parallel_tree: int, num_features: int) -> np.ndarray:
        """Randomly assign each feature to one of the trees proposed in parallel.

        Assignments are reshuffled for each set of trees, so any two features eventually co-occur.
        """
        rng = np.random.default_rng(
            [self.settings.seed, first_parallel_tree, self.proposers]
        )
        return rng.permutation(num_features) % self.proposers


class BoostingStep(NamedTuple):
    """The work requested for one forest in a boosting round.

    ``settled`` holds the finalized trees not yet applied to the forest's stored residuals, if any.
    The ``proposed`` shapes start at tree index ``first``, and ``wanted`` new shapes follow them.
    New shapes may split on ``features``, which are partitioned among the proposers, except that
    ``shortlisted`` features are available to all of them.
    """

    forest: int
    home: int
    run: ForestSpec
    is_watching: bool
    settled: Sequence[QuantizedTrees]
    proposed: np.ndarray
    first: int
    wanted: int
    features: np.ndarray
    shortlisted: np.ndarray


class HoldoutEvaluator(NamedTuple):
    """Computes ``errors`` for held-out rows from the label at index ``truth`` and the residuals."""

    truth: int
    errors: Callable[[np.ndarray, np.ndarray], np.ndarray]


class BlockStep:
    """Runs a boosting step on one block.

    ``residuals`` holds the residuals after the finalized trees. ``watched_errors`` holds the total
    absolute validation error before and after each tree in the latest batch. ``by_leaf`` holds the
    residual sum and row count for each leaf of the proposed shapes.
    """

    def __init__(self, step: BoostingStep, block: Block) -> None:
        self._step = step
        self._block = block
        spec = step.run
        has_label = ~np.isnan(block.labels[spec.label])
        is_validation = (
            has_label & (block.tickets < EARLY_STOPPING_BUCKETS) & step.is_watching
        )
        self.residuals = _initial_residuals(step, block)
        self.watched_errors = np.zeros(0, int)
        for trees in step.settled:
            self._apply(trees, is_validation.nonzero()[0])

        [train_rows] = (has_label & ~is_validation).nonzero()
        self._limits = Limits.of(spec.settings, spec.unit, 1 / spec.blocks)
        self._fitted = train_rows
        self._tickets = block.tickets[train_rows]
        self._left_over = self.residuals[train_rows].astype(float)
        self.by_leaf = self._boost_through(step.proposed, step.first)

    def held_out_error(self, evaluator: HoldoutEvaluator) -> tuple[float, int]:
        """Return the total error and the count of the held-out rows."""
        spec, labels = self._step.run, self._block.labels
        held_out = ~np.isnan(labels[spec.held_out_label])
        errors = evaluator.errors(
            labels[evaluator.truth, held_out], self.residuals[held_out] * spec.unit
        )
        return errors.sum(), len(errors)

    def proposals(self, proposer_slice: slice) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (offset among the requested shapes, shape) for a slice of this block's proposers.

        Proposers rotate across blocks round-robin. Each one fits its shapes sequentially, assuming
        that the shapes proposed in parallel make similar predictions.
        """
        step = self._step
        spec = self._step.run
        limits = self._limits
        first_tree = step.first + len(step.proposed)
        slot = (
            self._block.number
            - first_tree // spec.settings.trees_per_round * spec.proposers
        )
        get_train_bins = cache(
            lambda col: self._block.bins[col].take(self._fitted, mode="wrap")
        )
        for proposer in range(slot % spec.blocks, spec.proposers, spec.blocks)[
            proposer_slice
        ]:
            residuals = self._left_over
            for offset in range(proposer, step.wanted, spec.proposers):
                is_sampled = spec.draw_features(first_tree + offset, len(step.features))
                is_assigned = (
                    spec.deal_features(first_tree + offset - proposer, len(is_sampled))
                    == proposer
                )
                is_candidate = is_sampled & (step.shortlisted | is_assigned)
                features = step.features[
                    is_candidate if is_candidate.any() else is_sampled
                ]
                [row_mask] = spec.draw_rows(self._tickets, first_tree + offset, 1)
                bins = np.array(
                    [get_train_bins(col) for col in spec.columns[features].tolist()]
                )
                shape, updates = propose_tree(
                    bins, spec.widths[features], residuals, row_mask, limits
                )
                shape["feature"] = features[shape["feature"]]
                yield offset, shape
                residuals = (
                    residuals - (1 - (1 - limits.rate) ** spec.proposers) * updates
                )

    def _apply(self, trees: QuantizedTrees, val_rows: np.ndarray) -> None:
        val_residuals = self.residuals[val_rows]
        values = iter(trees.values.astype(np.int64))
        errors = [np.abs(val_residuals).sum()]
        for cells, group in _iter_tree_groups(
            self._block.codes(trees.shapes, self._step.run.columns)
        ):
            base_residuals = val_residuals
            val_cells = cells.take(val_rows, mode="wrap")
            cell_values = np.zeros(1, np.int64)
            stride = math.prod(map(len, group))
            for code_to_leaf in group:
                cell_values = np.add.outer(
                    cell_values, next(values)[code_to_leaf]
                ).ravel()
                stride //= len(code_to_leaf)
                val_residuals = base_residuals - cell_values.take(
                    val_cells // stride, mode="wrap"
                )
                errors.append(np.abs(val_residuals).sum())
            self.residuals -= cell_values.take(cells, mode="wrap")
        self.watched_errors = np.array(errors)

    def _boost_through(self, shapes: np.ndarray, first_tree: int) -> np.ndarray:
        """Apply the proposed shapes in order and return per-leaf residual sums and row counts.

        Global leaf values are not known yet, so residuals are updated with block-local values.
        """
        leaf_mask, limits = is_leaf(shapes), self._limits
        totals = np.zeros((2, *leaf_mask.shape))
        tree_totals = iter(totals.swapaxes(0, 1))
        for cells, group in _iter_tree_groups(self._with_draws(shapes, first_tree)):
            cells = cells.take(self._fitted, mode="wrap").astype(np.intp)
            sizes = [*map(len, group)]
            sums = np.bincount(cells, self._left_over, math.prod(sizes))
            counts = np.bincount(cells, minlength=len(sums)).astype(float)
            cell_values = np.zeros(1)
            for code_to_leaf, *marginals in zip(
                group,
                _marginalize_totals(sums, sizes),
                _marginalize_totals(counts, sizes),
            ):
                leaf_sums, leaf_counts = (
                    marginal.sum(axis=0)[1::2] for marginal in marginals
                )
                leaf_sums = (
                    leaf_sums - np.einsum("i,ij->j", cell_values, marginals[1])[1::2]
                )
                next(tree_totals)[:, code_to_leaf[1::2]] = leaf_sums, leaf_counts
                values = limits.rate * limits.steps(leaf_sums, leaf_counts)
                cell_values = np.add.outer(cell_values, values.repeat(2)).ravel()
            self._left_over -= cell_values.take(cells, mode="wrap")
        return np.rint(totals[:, leaf_mask]).astype(np.int64)

    def _with_draws(
        self, shapes: np.ndarray, first_tree: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each shape's leaf codes and lookup, with an extra low bit marking sampled rows."""
        spec = self._step.run
        for tree_index, (codes, code_to_leaf) in enumerate(
            self._block.codes(shapes, spec.columns), first_tree
        ):
            codes = np.add(
                codes, codes, dtype=np.min_scalar_type(2 * len(code_to_leaf) - 1)
            )
            codes += spec.draw_rows(self._block.tickets, tree_index, 1)[0].view(
                np.uint8
            )
            yield codes, code_to_leaf.repeat(2)


def _iter_tree_groups(
    tree_codes: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield each tree group's per-row cell IDs (combined leaf codes) and code-to-leaf lookups."""
    cells, num_cells, group = None, 1, []
    for codes, code_to_leaf in tree_codes:
        max_cells = min(len(codes) // _MIN_ROWS_PER_CELL, _MAX_JOINT_CELLS)
        if group and (
            num_cells * len(code_to_leaf) > max_cells
            or len(group) == _MAX_TREES_PER_GROUP
        ):
            yield cells, group
            num_cells, group = 1, []
        cells = cells * np.uint16(len(code_to_leaf)) + codes if group else codes
        num_cells = num_cells * len(code_to_leaf)
        group = [*group, code_to_leaf]
    if group:
        yield cells, group


def _marginalize_totals(
    cell_totals: np.ndarray, sizes: Sequence[int]
) -> list[np.ndarray]:
    """For each tree in a group, aggregate totals by the preceding trees' cell and its leaf code."""
    marginals = [cell_totals.reshape(-1, sizes[-1])]
    for size in reversed(sizes[:-1]):
        marginals.append(marginals[-1].sum(axis=1).reshape(-1, size))
    return marginals[::-1]


def _initial_residuals(step: BoostingStep, block: Block) -> np.ndarray:
    if step.forest in block.residuals:
        return block.residuals[step.forest].astype(np.int64)
    spec = step.run
    labels = block.labels[step.run.label]
    if spec.held_out_label is not None:
        labels = np.fmax(labels, block.labels[spec.held_out_label])
    with np.errstate(over="ignore"):
        quantized = np.nan_to_num(np.rint((labels - spec.origin) / spec.unit))
    return quantized.clip(-(2**62), 2**62).astype(np.int64)
