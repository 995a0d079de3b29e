"""Lloyd's k-means algorithm for weighted 2D points, sharing scans across initialisations."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gablecast.operators.array_sums import PARTIAL_SCHEMA, sum_and_finalize, partial_sum
from gablecast.operators.matrices import coalesce_batches
from gablecast.workspace import cached

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib, a run stops after MAX_ITERATIONS, or once no centre moves further than TOLERANCE.
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

_POINTS_PER_STRIP = 2**16
_POINTS_PER_TILE = 2**12


def run_kmeans(
    points: DataFrame, starts: Sequence[np.ndarray]
) -> list[tuple[float, list]]:
    """Run k-means from each set of initial centres and return its cost and final centres.

    The cost is the weighted sum of squared distances before the last centre update. ``points`` has
    two coordinates and a weight. This is fastest when its partitions are sorted by the first
    coordinate, because the points then form compact *tiles* with few candidate centres each.
    """
    centres = [np.array(start) for start in starts]
    costs = [0.0] * len(starts)
    active, n_tasks = list(range(len(starts))), points.rdd.getNumPartitions()
    with cached(points.mapInArrow(_build_tiles, "tile binary")) as tiles:
        for _ in range(MAX_ITERATIONS):
            if not active:
                break
            stats, active = (
                zip(active, _scan(tiles, n_tasks, [centres[run] for run in active])),
                [],
            )
            for run, totals in stats:
                *coord_sums, weights, sq_dists = totals.reshape(4, -1)
                non_empty, costs[run] = weights > 0, float(sq_dists.sum())
                means = (
                    np.array(coord_sums)[:, non_empty] * (1 / weights[non_empty])
                ).T
                if (np.hypot(*(means - centres[run][non_empty]).T) > TOLERANCE).any():
                    active.append(run)
                centres[run][non_empty] = means
    return [(cost, run_centres.tolist()) for cost, run_centres in zip(costs, centres)]


def _build_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matrices = (
        np.array([col.to_numpy() for col in batch.columns], float) for batch in batches
    )
    for strip in coalesce_batches(matrices, _POINTS_PER_STRIP):
        order = np.argsort(strip[1], kind="stable")
        tile_indices = np.split(
            order, range(_POINTS_PER_TILE, len(order), _POINTS_PER_TILE)
        )
        yield pa.record_batch(
            {"tile": [strip[:, np.sort(idx)].tobytes() for idx in tile_indices]}
        )


def _scan(tiles: DataFrame, tasks: int, runs: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Aggregate ``_sum_by_cluster`` over all tiles for each run's centres."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((4, len(centres))) for centres in runs]
        with np.errstate(over="ignore", invalid="ignore"):
            for payload in (payload for batch in batches for payload in batch[0]):
                tile = np.frombuffer(payload.as_buffer()).reshape(3, -1)
                bounds = tile[:2].min(axis=1), tile[:2].max(axis=1)
                for centres, run_totals in zip(runs, totals):
                    candidates = _find_candidate_centres(centres, *bounds)
                    run_totals[:, candidates] += _sum_by_cluster(
                        tile, centres[candidates]
                    )
        yield from map(partial_sum, range(len(runs)), totals)

    partials = tiles.mapInArrow(sum_partition, PARTIAL_SCHEMA)
    sizes = [4 * len(r) for r in runs]
    return sum_and_finalize(partials, tasks, sizes, lambda run, totals: totals)


def _find_candidate_centres(
    centres: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the indices of centres that could be nearest to a point in the bounding box."""
    min_sq_dists = np.square(centres - centres.clip(low, high)).sum(axis=1)
    max_sq_dists = np.square(np.maximum(centres - low, high - centres)).sum(axis=1)
    return np.flatnonzero(~(min_sq_dists > max_sq_dists.min()))


def _sum_by_cluster(tile: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    """Sum the weighted coordinates, weights and weighted squared distances by nearest centre."""
    x, y, weights = tile
    nearest = np.zeros(len(weights), np.intp)
    min_sq_dists = np.full(len(weights), np.inf)
    for idx, centre in enumerate(centres.tolist()):
        sq_dists = np.square(x - centre[0]) + np.square(y - centre[1])
        np.maximum(nearest, (sq_dists < min_sq_dists) * idx, out=nearest)
        np.fmin(min_sq_dists, sq_dists, out=min_sq_dists)
    terms = x * weights, y * weights, weights, min_sq_dists * weights
    return [np.bincount(nearest, values, len(centres)) for values in terms]
