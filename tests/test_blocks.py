"""Test how large row blocks are transferred and routed through trees."""

import numpy as np
import pytest

from gablecast.operators.boosting import (
    BoostingTask,
    TreeSettings,
    blocks,
    fit_forests,
    rounds,
)
from gablecast.operators.boosting.shapes import SPLIT, route_to_leaves, concat_shapes


def make_random_tree_structure(rng, num_splits, num_features, num_bins):
    leaves, splits = [0], []
    for i in range(num_splits):
        node = leaves.pop(rng.integers(len(leaves)))
        splits.append((node, rng.integers(num_features), rng.integers(num_bins)))
        leaves += [2 * i + 1, 2 * i + 2]
    return np.array(splits, SPLIT)


@pytest.mark.parametrize("splits", [0, 1, 2, 30, 127, 128, 700])
def test_large_block_leaf_routing_matches_brute_force(splits):
    rng = np.random.default_rng(splits)
    num_rows = blocks.MIN_ROWS_FOR_ROUTER + 3
    bins = rng.integers(0, 256, (30, num_rows), np.uint8)
    columns = rng.permutation(30)[:20]
    sizes = splits, splits // 2, splits
    trees = concat_shapes(
        [make_random_tree_structure(rng, size, 20, 256)[None] for size in sizes]
    )
    block = blocks.Block(
        0, np.zeros(num_rows, np.uint32), bins, np.zeros((1, num_rows)), {}
    )
    expected = np.concatenate(
        [leaves for _, leaves in route_to_leaves(trees, bins[columns])]
    )
    assert np.array_equal(list(block.leaves(trees, columns)), expected)


def test_scan_reads_all_rows_in_a_few_large_chunks(spark, monkeypatch):
    chunk_counts, scan = [], rounds._scan
    monkeypatch.setattr(
        rounds,
        "_scan",
        lambda df, *args: chunk_counts.append(df.count()) or scan(df, *args),
    )
    train_df = spark.range(50_000).selectExpr(
        "id AS sale_id", "id % 2 AS odd", "double(id) AS label"
    )
    settings = TreeSettings(max_trees=1, learning_rate=1.0, block_rows=25_000)
    [forest] = fit_forests(train_df, [BoostingTask(["odd"], "label", settings)])
    assert forest.predict(np.array([[0, 1]])) == pytest.approx(
        [24_999, 25_000], abs=0.05
    )
    assert max(chunk_counts) == 4
