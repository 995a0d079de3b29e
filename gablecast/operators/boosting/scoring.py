"""Running fitted forests on many rows inside a task."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

from gablecast.operators.boosting.edges import BinIndexer
from gablecast.operators.boosting.routing import LeafRouter
from gablecast.operators.boosting.trees import Forest, Tree
from gablecast.operators.matrices import coalesce_batches

# Tasks receive this module's classes with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORED_AT_ONCE = 2**17


class Scorer:
    """Forests with numbered features, recast in terms of the bins between the cuts that they use.

    A bin takes a byte, so the rows of many batches can wait and go through each tree together. With
    ``folds``, a forest is run only on the rows of its own.
    """

    def __init__(
        self,
        forests: Sequence[Forest],
        features: int,
        folds: Sequence[int | None] | None,
    ) -> None:
        splits = [
            _extract_splits(tree, forest.features)
            for forest in forests
            for tree in forest.trees
        ]
        nodes, tested, cuts = map(np.concatenate, zip(*splits))
        self._cuts, ranks = [], np.zeros(len(cuts), int)
        for own in (tested == feature for feature in range(features)):
            distinct, ranks[own] = np.unique(cuts[own], return_inverse=True)
            self._cuts.append(distinct)
        ends = np.cumsum([len(inner) for inner, _, _ in splits])
        shapes = iter(
            np.split(np.array([nodes, tested, ranks], np.int32), ends, axis=1)
        )
        self._trees = [
            [(next(shapes), tree.values) for tree in f.trees] for f in forests
        ]
        self._bases = np.array([forest.base for forest in forests], float)
        self._folds = list(dict.fromkeys(folds or ()))
        self._teams = [
            [n for n, own in enumerate(folds) if own == fold] for fold in self._folds
        ]

    def predict(self, batches: Iterable[Iterator[np.ndarray]]) -> Iterator[np.ndarray]:
        """Rows by forests, for batches that give each feature's values and then any folds."""
        rulers = [BinIndexer(cuts) for cuts in self._cuts]

        def coded(columns: Iterator[np.ndarray]) -> np.ndarray:
            bins = [ruler.bins(next(columns)) for ruler in rulers]
            return np.array(
                [*bins, *(own == fold for own in columns for fold in self._folds)]
            )

        for matrix in coalesce_batches(map(coded, batches), SCORED_AT_ONCE):
            bins, in_folds = np.split(matrix, [len(rulers)])
            by_row = np.tile(self._bases, (bins.shape[1], 1))
            for team, rows in zip(self._teams, map(np.flatnonzero, in_folds)):
                by_row[np.ix_(rows, team)] = self._run(team, bins.take(rows, axis=1))
            yield by_row if self._folds else self._run(range(len(self._bases)), bins)

    def _run(self, team: Sequence[int], bins: np.ndarray) -> np.ndarray:
        router = LeafRouter(bins)
        totals = self._bases[team, None].repeat(bins.shape[1], axis=1)
        for total, number in zip(totals, team):
            for shape, values in self._trees[number]:
                codes, leaf_of = router.codes(*shape)
                total += values[leaf_of].take(codes, mode="wrap")
        return totals.T


class Explainer(Scorer):
    """Gives rows by groups of features: what ``Forest.contributions`` credits to each group.

    All rows of a leaf have come the same way, so a tree's credits are looked up by the leaf.
    """

    def __init__(self, forest: Forest, groups: np.ndarray, count: int) -> None:
        super().__init__([forest], len(groups), None)
        self._count = count
        self._credits = [_credits(tree, groups, count) for tree in forest.trees]

    def _run(self, team: Sequence[int], bins: np.ndarray) -> np.ndarray:
        router = LeafRouter(bins)
        totals = np.zeros((self._count, bins.shape[1]))
        for (shape, _), credits in zip(self._trees[0], self._credits):
            leaves = router.leaves(*shape)
            for group in np.flatnonzero(credits.any(axis=1)):
                totals[group] += credits[group].take(leaves, mode="wrap")
        return totals.T


def _credits(tree: Tree, groups: np.ndarray, count: int) -> np.ndarray:
    """By group and node, how far the group's splits on the way there have moved the value."""
    credits = np.zeros((count, len(tree.values)))
    for node, group, _ in zip(*_extract_splits(tree, groups)):
        halves = slice(tree.children[node], tree.children[node] + 2)
        credits[:, halves] = credits[:, node, None]
        credits[group, halves] += tree.values[halves] - tree.values[node]
    return credits


def _extract_splits(
    tree: Tree, features: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The inner nodes in the order of their children, with their features and cuts."""
    inner = np.flatnonzero(tree.children != np.arange(len(tree.children)))
    inner = inner[np.argsort(tree.children[inner])]
    return inner, np.asarray(features, int)[tree.columns[inner]], tree.cuts[inner]
