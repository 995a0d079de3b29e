"""Batched scoring and feature contributions for fitted forests."""

import numpy as np
import pytest

from gablecast.operators.boosting import Forest, TreeSettings, scoring
from gablecast.operators.boosting.edges import BELOW_ALL_VALUES
from gablecast.operators.boosting.trees import Tree
from tests.test_blocks import make_random_tree_structure

# More split thresholds than a uint8 can index.
BIN_EDGES = np.append(BELOW_ALL_VALUES, np.linspace(-2, 2, 400))


def make_random_forest(rng, features, sizes):
    structures = [
        make_random_tree_structure(rng, size, len(features), len(BIN_EDGES))
        for size in sizes
    ]
    trees = [
        Tree.of(
            s["node"],
            s["feature"],
            BIN_EDGES[s["cut"]],
            rng.normal(size=2 * len(s) + 1),
        )
        for s in structures
    ]
    return Forest(TreeSettings(), features, rng.normal(), trees)


@pytest.mark.parametrize("folds", [None, [0, 1, 0, 2], [1, None, 7, 1]])
def test_scorer_combines_batches_and_matches_per_forest_predictions(folds, monkeypatch):
    monkeypatch.setattr(scoring, "SCORED_AT_ONCE", 700)
    rng = np.random.default_rng(4)
    specs = ([2, 0], [30, 0, 900]), ([0, 1, 2], [1, 127]), ([1], [5]), ([], [0])
    forests = [make_random_forest(rng, *spec) for spec in specs]
    matrix = rng.choice([*BIN_EDGES, *rng.normal(size=400), *[np.nan] * 50], (3, 1000))
    row_folds = rng.choice([0, 1, 2, np.nan], 1000)
    batches = np.array_split(
        np.vstack([matrix, row_folds]) if folds else matrix, 10, axis=1
    )
    actual = list(scoring.Scorer(forests, 3, folds).predict(map(iter, batches)))
    assert [len(batch) for batch in actual] == [700, 300]
    for i, forest in enumerate(forests):
        in_fold = row_folds == folds[i] if folds else True
        expected = np.where(
            in_fold, forest.predict(matrix[forest.features]), forest.base
        )
        assert np.array_equal(np.concatenate(actual)[:, i], expected)


def test_leaf_lookup_contributions_match_tree_traversal(monkeypatch):
    rng = np.random.default_rng(5)
    groups = np.array([2, 0, 2, 3])
    forest = make_random_forest(rng, range(4), [30, 0, 1, 300])
    matrix = rng.choice([*BIN_EDGES, *rng.normal(size=400), *[np.nan] * 50], (4, 1000))
    expected = forest.contributions(matrix, groups, 4)
    monkeypatch.delattr(Tree, "descend")
    batches = map(iter, np.array_split(matrix, 10, axis=1))
    [actual] = scoring.Explainer(forest, groups, 4).predict(batches)
    assert (
        np.allclose(actual.T, expected, rtol=0, atol=1e-12) and not actual[:, 1].any()
    )
