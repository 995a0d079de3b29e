"""Gradient-boosted regression trees, with any number of models trained in the same Spark jobs.

MLlib's ``GBTRegressor`` has no leaf limit, L1 or L2 regularization, or per-tree column subsampling,
and it scans the table for every level of every tree of every model. Here one scan, a *round*, fits
dozens of trees per model. Blocks of rows and columns *propose* tree structures, and the next round
*confirms* them on the full dataset: its aggregates determine the retained splits and leaf values.
"""

from gablecast.operators.boosting.edges import Census
from gablecast.operators.boosting.regressor import (
    BoostedTrees,
    BoostedTreesModel,
    contributions,
    predictions,
)
from gablecast.operators.boosting.training import (
    BoostingTask,
    fit_forests,
    held_out_errors,
)
from gablecast.operators.boosting.trees import Forest, TreeSettings

__all__ = [
    "BoostedTrees",
    "BoostedTreesModel",
    "BoostingTask",
    "Census",
    "Forest",
    "TreeSettings",
    "contributions",
    "fit_forests",
    "held_out_errors",
    "predictions",
]
