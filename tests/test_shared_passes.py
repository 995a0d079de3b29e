"""Aggregating multiple trees or features in a single pass over a large block."""

import numpy as np
import pytest

from gablecast.operators.boosting import TreeSettings, proposals, steps
from gablecast.operators.boosting.blocks import Block
from gablecast.operators.boosting.shapes import (
    QuantizedTrees,
    Limits,
    is_leaf,
    route_to_leaves,
    concat_shapes,
)
from gablecast.operators.splits import EARLY_STOPPING_BUCKETS
from tests.test_blocks import make_random_tree_structure

NUM_ROWS = 100_000


@pytest.fixture
def passes(monkeypatch):
    """Record the input size of each np.bincount call."""
    input_sizes, original_bincount = [], np.bincount

    def bincount_spy(values, *args, **kwargs):
        input_sizes.append(len(values))
        return original_bincount(values, *args, **kwargs)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    return input_sizes


@pytest.mark.parametrize("sizes", [[30] * 6, [0] * 70, [1, 300, 0, 7, 127, 3, 2]])
@pytest.mark.parametrize("row_share", [0.7, 1.0])
def test_batched_tree_totals_match_sequential_totals(passes, sizes, row_share):
    rng = np.random.default_rng(1)
    columns = np.arange(9)
    bins = rng.integers(0, 50, (9, NUM_ROWS), np.uint8)
    row_hashes = rng.integers(0, 2**32, NUM_ROWS, np.uint32)
    labels = np.where(
        rng.random(NUM_ROWS) < 0.2, np.nan, rng.integers(-9999, 9999, NUM_ROWS)
    )
    shapes = concat_shapes(
        [make_random_tree_structure(rng, size, 9, 50)[None] for size in sizes]
    )
    values = rng.integers(-99, 99, (len(sizes), 2 * max(sizes) + 1))
    spec = steps.ForestSpec(
        TreeSettings(row_share=row_share), 1, 1, columns, np.full(9, 50), 0, 0.0, 1.0
    )
    step = steps.BoostingStep(
        0,
        0,
        spec,
        True,
        [QuantizedTrees(shapes, values)],
        shapes,
        0,
        0,
        columns,
        columns,
    )
    block_step = steps.BlockStep(step, Block(0, row_hashes, bins, labels[None], {}))
    assert len(passes) < 2 * len(sizes)

    leaves = np.concatenate([leaf_ids for _, leaf_ids in route_to_leaves(shapes, bins)])
    val_mask, train_mask = (
        ~np.isnan(labels) & ((row_hashes < EARLY_STOPPING_BUCKETS) == is_val)
        for is_val in (1, 0)
    )
    tree_predictions = (
        node_values[leaf_ids] for node_values, leaf_ids in zip(values, leaves)
    )
    residuals = np.subtract.accumulate([np.nan_to_num(labels), *tree_predictions])
    assert np.array_equal(block_step.residuals, residuals[-1])
    assert np.array_equal(
        block_step.watched_errors, abs(residuals[:, val_mask]).sum(axis=1)
    )
    current_residuals = residuals[-1]
    totals = np.zeros((2, *is_leaf(shapes).shape))
    for tree, leaf_ids in enumerate(leaves):
        sample_mask = train_mask & spec.draw_rows(row_hashes, tree, 1)[0]
        np.add.at(
            totals[0, tree], leaf_ids[sample_mask], current_residuals[sample_mask]
        )
        np.add.at(totals[1, tree], leaf_ids[sample_mask], 1.0)
        current_residuals -= (
            0.1 * Limits.of(spec.settings, 1.0).steps(*totals[:, tree])[leaf_ids]
        )
    # Totals are rounded to integers, and ties may round in either direction.
    assert abs(block_step.by_leaf - totals[:, is_leaf(shapes)]).max() <= 0.5 + 1e-4


def test_joint_histograms_of_low_cardinality_features_give_the_same_tree(
    passes, monkeypatch
):
    rng = np.random.default_rng(2)
    num_bins = np.array([3, 256, 2, 12, 128, 3, 2, 30])
    bins = rng.integers(0, num_bins[:, None], (len(num_bins), NUM_ROWS)).astype(
        np.uint8
    )
    residuals = 1e4 * (
        (bins / num_bins[:, None]).sum(axis=0) + rng.normal(size=NUM_ROWS)
    )
    args = (
        bins,
        num_bins,
        residuals,
        rng.random(NUM_ROWS) < 0.9,
        Limits.of(TreeSettings(), 1.0),
    )
    joint_proposal = proposals.propose_tree(*args)
    joint_rows_scanned = sum(passes)
    monkeypatch.setattr(proposals, "_ROWS_WORTH_A_PASS", NUM_ROWS + 1)
    assert all(map(np.array_equal, joint_proposal, proposals.propose_tree(*args)))
    assert joint_rows_scanned < 0.6 * (sum(passes) - joint_rows_scanned)
