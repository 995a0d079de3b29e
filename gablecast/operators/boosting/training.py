"""Fitting many forests on one table: coding it, growing them, and turning them into models."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablecast.operators.boosting.blocks import RowEncoding, label_scale
from gablecast.operators.boosting.edges import Census, ValueCounts, count_values
from gablecast.operators.boosting.growth import ForestBuilder, count_column_blocks
from gablecast.operators.boosting.rounds import MAX_PROPOSERS, Layout, grow
from gablecast.operators.boosting.steps import HoldoutEvaluator, ForestSpec
from gablecast.operators.boosting.trees import Forest, Tree, TreeSettings
from gablecast.operators.matrices import Bundles, Feature, FeatureMatrix

# A block of a wide table has fewer rows, so that it holds no more bins of one forest than this.
MAX_BLOCK_CELLS = 2**25


@dataclass(frozen=True)
class BoostingTask:
    """One model to fit. Rows whose ``label`` is null are no part of it, which is how folds work.

    If features were learned from the labels, ``watching_features`` has their counterparts that were
    learned without the watched rows, so that no watched label can flatter the forest that it stops.
    ``held_out_label`` is the label of the rows that ``held_out_errors`` judges the model on.
    Columns that the rows also hold in ``bundles`` are read from those. A ``census`` of the same
    rows is counted in their place.
    """

    features: Sequence[Feature]
    label: str
    settings: TreeSettings
    watching_features: Sequence[Feature] | None = None
    held_out_label: str | None = None
    bundles: Bundles = field(default_factory=dict, compare=False)
    census: Census | None = field(default=None, compare=False, repr=False)

    @property
    def all_features(self) -> list[Feature]:
        return list(dict.fromkeys([*self.features, *(self.watching_features or ())]))


def fit_forests(rows: DataFrame, tasks: Sequence[BoostingTask]) -> list[Forest]:
    """Fit one forest per task on all its rows, which must have a ``sale_id``.

    A forest depends neither on which others are fitted with it nor on how the rows are partitioned.
    If the same fit was stopped before, it goes on from its snapshots in the shared folder.
    """
    forests = [Forest(task.settings, [], 0.0, []) for task in tasks]
    if table := _CodedTable.of(rows, tasks):
        for growth in table.grow(tasks):
            forests[growth.number] = table.forest(tasks[growth.number], growth)
    return forests


def held_out_errors(
    rows: DataFrame,
    tasks: Sequence[BoostingTask],
    truth: str,
    errors: Callable[[np.ndarray, np.ndarray], np.ndarray],
    at_once: int = MAX_PROPOSERS,
) -> Iterator[tuple[int, float]]:
    """Each task's number and mean error on its held-out rows, as soon as its forest is grown.

    The forests are those of ``fit_forests``, but none is kept or run again: held-out rows have
    their residuals like all others. Tasks call ``errors`` with the column ``truth`` and with those.
    """
    carried = [truth, *(task.held_out_label for task in tasks)]
    if table := _CodedTable.of(rows, tasks, carried):
        for growth in table.grow(
            tasks, HoldoutEvaluator(table.labels.index(truth), errors), at_once
        ):
            yield growth.number, growth.held_out_error


@dataclass
class _CodedTable:
    """What the tasks have in common: a column per feature and number of bins, and their labels."""

    rows: DataFrame
    row_count: int
    columns: dict[tuple[Feature, int], int]
    labels: list[str]
    origins: Sequence[float]
    coding: RowEncoding

    @classmethod
    def of(
        cls, rows: DataFrame, tasks: Sequence[BoostingTask], carried: Sequence[str] = ()
    ) -> "_CodedTable | None":
        """Learn the coding from all rows; None if there are no rows or no tasks."""
        pairs = (
            (feature, t.settings.max_bins) for t in tasks for feature in t.all_features
        )
        columns = {pair: number for number, pair in enumerate(dict.fromkeys(pairs))}
        features = [feature for feature, _ in columns]
        bins = [most for _, most in columns]
        fitted = list(dict.fromkeys(task.label for task in tasks))

        def finish(
            number: int, values: ValueCounts
        ) -> np.ndarray | tuple[float, float] | int:
            if number < len(bins):
                return values.cuts(bins[number])
            is_label = number < len(bins) + len(fitted)
            return label_scale(values) if is_label else int(values.counts.sum())

        bundles = {name: held for task in tasks for name, held in task.bundles.items()}
        counted = rows.withColumn("_row", F.lit(1))
        if census := next((task.census for task in tasks), None):
            counted = replace(census, rows=census.rows.withColumn("_row", F.lit(1)))
        found = tasks and count_values(
            counted, [*features, *fitted, "_row"], bundles, finish
        )
        if not found:
            return None
        (origins, units), labels = zip(*found[len(bins) : -1]), [
            *fitted,
            *dict.fromkeys(carried),
        ]
        inputs = FeatureMatrix([*features, *labels], bundles)
        coding = RowEncoding(inputs, found[: len(bins)], np.array(units), len(labels))
        return cls(rows, found[-1], columns, labels, origins, coding)

    def grow(
        self,
        tasks: Sequence[BoostingTask],
        judge: HoldoutEvaluator | None = None,
        at_once: int = MAX_PROPOSERS,
    ) -> Iterator[ForestBuilder]:
        """The tasks' forests as they are finished. Those with the same blocks grow together."""
        growths = [
            self._growth(number, task, bool(judge)) for number, task in enumerate(tasks)
        ]
        for blocks in dict.fromkeys(growth.run.blocks for growth in growths):
            alike = [growth for growth in growths if growth.run.blocks == blocks]
            layout = Layout.of(self.rows.sparkSession, self.row_count, alike[:at_once])
            yield from grow(self.rows, self.coding, layout, alike, judge, at_once)

    def _growth(
        self, number: int, task: BoostingTask, is_judged: bool
    ) -> ForestBuilder:
        settings = task.settings
        cells = self.row_count * len(task.features)
        blocks = math.ceil(
            max(self.row_count / settings.block_rows, cells / MAX_BLOCK_CELLS)
        )
        place = {feature: at for at, feature in enumerate(task.all_features)}
        columns = np.array(
            [self.columns[feature, settings.max_bins] for feature in place]
        )
        label = self.labels.index(task.label)
        run = ForestSpec(
            settings,
            blocks,
            min(
                max(blocks, count_column_blocks(len(task.features))),
                settings.trees_abreast,
            ),
            columns,
            np.array([len(self.coding.cuts[column]) + 1 for column in columns]),
            label,
            self.origins[label],
            float(self.coding.units[label]),
            self.labels.index(task.held_out_label) if is_judged else None,
        )
        both = task.features, task.watching_features or task.features
        return ForestBuilder(
            number, run, *(np.array([place[f] for f in features]) for features in both)
        )

    def forest(self, task: BoostingTask, growth: ForestBuilder) -> Forest:
        """The trees in terms of the values of the features that they use, and of the label."""
        run, features = growth.run, task.all_features
        coded = [
            (s[s["node"] >= 0], v) for trees in growth.settled for s, v in zip(*trees)
        ]
        used = np.unique(np.concatenate([shape["feature"] for shape, _ in coded]))
        cuts = np.zeros((len(used), run.widths.max()))
        for own, feature in zip(cuts, used):
            own[: run.widths[feature] - 1] = self.coding.cuts[run.columns[feature]]
        trees = []
        for shape, values in coded:
            columns = np.searchsorted(used, shape["feature"])
            values = values[: 2 * len(shape) + 1].astype(float) * run.unit
            trees.append(
                Tree.of(shape["node"], columns, cuts[columns, shape["cut"]], values)
            )
        return Forest(
            task.settings, [features[number] for number in used], run.origin, trees
        )
