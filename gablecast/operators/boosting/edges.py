"""Compute each feature's bin edges from its value counts over all rows."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from gablecast.operators.array_sums import max_source_tasks
from gablecast.operators.matrices import (
    Bundles,
    Feature,
    FeatureMatrix,
    bundle,
    coalesce_batches,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CELLS = 8192
BELOW_ALL_VALUES = -sys.float_info.max

_COUNT_BATCH_SIZE = 2**16
_GRID_STEPS = 2**12


def _flip_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float64 bit patterns to order-preserving integers, or back again."""
    return bits ^ ((bits >> 63) & (2**63 - 1))


def _run_start_indices(cells: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal cells."""
    return np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))[: len(cells)]


class BinIndexer:
    """Maps each value to its bin index: the number of sorted edges it exceeds. NaN maps to 0.

    The range of the edges is divided into equal-width buckets. All values in a bucket without an
    edge share one bin, so only the few values in the other buckets need a binary search.
    """

    def __init__(self, edges: np.ndarray) -> None:
        inner_edges = edges[edges > BELOW_ALL_VALUES].tolist() or [0.0]
        self._cuts, self._least = edges, inner_edges[0]
        self._scale = _GRID_STEPS / min(
            max(inner_edges[-1] - inner_edges[0], 1e-300), 1e300
        )
        edge_counts = np.bincount(self._steps(edges), minlength=_GRID_STEPS + 5)
        self._bins = (edge_counts.cumsum() - edge_counts).astype(
            np.min_scalar_type(len(edges))
        )
        self._has_cut = edge_counts > 0
        # Values in bucket 0 never exceed an edge.
        self._has_cut[0] = False

    def bins(self, values: np.ndarray) -> np.ndarray:
        buckets = self._steps(values)
        bins = self._bins.take(buckets, mode="wrap")
        [search_indices] = self._has_cut.take(buckets, mode="wrap").nonzero()
        bins[search_indices] = np.searchsorted(self._cuts, values[search_indices])
        return bins

    def _steps(self, values: np.ndarray) -> np.ndarray:
        """Map values monotonically to buckets. Bucket 0 is reserved for missing values."""
        with np.errstate(over="ignore"):
            scaled = values - self._least
            scaled *= self._scale
        scaled += 3
        np.copyto(
            scaled.clip(1, _GRID_STEPS + 4, scaled),
            0,
            where=~(values > BELOW_ALL_VALUES),
        )
        return scaled.astype(np.intp)


@dataclass(frozen=True)
class ValueCounts:
    """Row counts per value, with just enough low-order bits dropped to fit ``MAX_CELLS`` cells.

    Unlike sampling or approximate percentiles, this counts every row and does not depend on
    partitioning. Low-cardinality columns are counted exactly.
    """

    dropped_bits: int
    cells: np.ndarray
    counts: np.ndarray
    total: float

    @classmethod
    def of(cls, values: np.ndarray, dropped_bits: int = 0) -> ValueCounts:
        """Count the non-NaN values, dropping at least ``dropped_bits`` low-order bits."""
        valid_values = values[~np.isnan(values)] + 0.0
        cells = np.sort(
            _flip_sortable_bits(valid_values.view(np.int64)) >> dropped_bits
        )
        starts = _run_start_indices(cells)
        counts = np.diff(starts, append=len(cells))
        return cls._narrowed(
            dropped_bits, cells[starts], counts, float(valid_values.sum())
        )

    @classmethod
    def of_repeated(cls, values: np.ndarray, row_counts: np.ndarray) -> ValueCounts:
        """Count pre-aggregated values, weighting each by its row count."""
        is_valid = ~np.isnan(values) & (row_counts > 0)
        valid_values = values[is_valid] + 0.0
        counts = row_counts[is_valid]
        cells = _flip_sortable_bits(valid_values.view(np.int64))
        order = np.argsort(cells)
        return cls._narrowed(
            0, cells[order], counts[order], float(valid_values @ counts)
        )

    def __add__(self, other: ValueCounts) -> ValueCounts:
        bits = max(self.dropped_bits, other.dropped_bits)
        cells = np.concatenate(
            [part.cells >> bits - part.dropped_bits for part in (self, other)]
        )
        order = np.argsort(cells, kind="stable")
        counts = np.concatenate([self.counts, other.counts])
        return self._narrowed(
            bits, cells[order], counts[order], self.total + other.total
        )

    @classmethod
    def _narrowed(cls, bits: int, cells: np.ndarray, counts: np.ndarray, total: float):
        extra_bits = 0
        if len(cells) > MAX_CELLS:
            differences = (cells[1:] ^ cells[:-1]).view(np.uint64)
            if np.count_nonzero(differences) >= MAX_CELLS:
                extra_bits = int(np.sort(differences)[-MAX_CELLS]).bit_length()
        cells = cells >> extra_bits
        starts = _run_start_indices(cells)
        return cls(
            bits + extra_bits, cells[starts], np.add.reduceat(counts, starts), total
        )

    def bounds(self) -> np.ndarray:
        """Return the inclusive lower and upper bounds of each cell as a two-row array."""
        lower = self.cells << self.dropped_bits
        return _flip_sortable_bits(
            np.array([lower, lower + (2**self.dropped_bits - 1)])
        ).view(np.float64)

    def cuts(self, max_bins: int) -> np.ndarray:
        """Return bin edges at the midpoints between cells.

        With more than ``max_bins`` cells, edges are placed only at quantiles. Missing values fall
        below the first edge.
        """
        (lower, upper), edge_indices = self.bounds(), np.arange(len(self.cells) - 1)
        if len(self.cells) > max_bins:
            cum_counts = np.cumsum(self.counts)
            cells = np.searchsorted(
                cum_counts, np.arange(1, max_bins) * cum_counts[-1] / max_bins
            )
            # A cell that spans several quantiles gets an edge on both sides.
            cells[:-1] -= cells[:-1] == cells[1:]
            edge_indices = np.unique(cells.clip(0, len(self.cells) - 2))
        return np.append(
            BELOW_ALL_VALUES, upper[edge_indices] / 2 + lower[edge_indices + 1] / 2
        )


@dataclass(frozen=True)
class Census:
    """A table with some ``bundles`` pre-aggregated for faster counting; ``rows`` excludes them.

    For each such ``bundle``, ``tallies`` holds its ``numbers`` arrays and their ``row_count``.
    """

    rows: DataFrame
    bundles: Bundles
    tallies: DataFrame


def count_values(
    table: DataFrame | Census,
    features: Sequence[Feature],
    bundles: Bundles,
    finalize: Callable[[int, ValueCounts], Any],
) -> list:
    """Count values in one pass and return ``finalize(index, counts)`` for each feature.

    The result is empty if the table has no rows. ``finalize`` runs on executors and must return
    small, plain Python or NumPy data.
    """
    df, preagg = (
        (table.rows, table.bundles) if isinstance(table, Census) else (table, {})
    )
    bundle_by_feature = {
        feature: name for name, members in preagg.items() for feature in members
    }
    bundle_indices: dict[str | None, list[int]] = {}
    for index, feature in enumerate(features):
        bundle_indices.setdefault(bundle_by_feature.get(feature), []).append(index)
    raw_indices = bundle_indices.pop(None)
    raw_bundles = {n: bundles[n] for n in bundles if n not in preagg}
    inputs = FeatureMatrix([features[index] for index in raw_indices], raw_bundles)
    readers = {
        name: FeatureMatrix([features[index] for index in indices], preagg)
        for name, indices in bundle_indices.items()
    }

    def sum_by_feature(
        parts: Iterable[tuple], convert: Callable
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, ValueCounts] = {}
        for index, part in parts:
            totals[index] = totals[index] + part if index in totals else part
        for index, total in totals.items():
            payload = pickle.dumps(convert(index, total))
            yield pa.record_batch({"number": [index], "packed": [payload]})

    def count_raw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, ValueCounts] = {}
        for sources in coalesce_batches(
            (inputs.read(batch[0]) for batch in batches), _COUNT_BATCH_SIZE
        ):
            for index, values in zip(raw_indices, inputs.each(sources)):
                if existing := totals.get(index):
                    totals[index] = existing + ValueCounts.of(
                        values, existing.dropped_bits
                    )
                else:
                    totals[index] = ValueCounts.of(values)
        return sum_by_feature(totals.items(), lambda _, total: vars(total))

    def count_preaggregated_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, ValueCounts]]:
        for name, reader in readers.items():
            rows = batch.filter(pc.equal(batch["bundle"], name))
            for i, values in zip(
                bundle_indices[name], reader.each(reader.read(rows["numbers"]))
            ):
                yield i, ValueCounts.of_repeated(values, rows["row_count"].to_numpy())

    def count_preaggregated(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in count_preaggregated_batch(batch))
        return sum_by_feature(parts, lambda _, total: vars(total))

    def merge_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        return sum_by_feature(
            ((i, ValueCounts(**pickle.loads(payload))) for i, payload in rows), finalize
        )

    schema = "number long, packed binary"
    values_df = df.select(bundle(*inputs.parts)).coalesce(
        max_source_tasks(df.sparkSession)
    )
    partials_df = values_df.mapInArrow(count_raw, schema)
    if readers:
        partials_df = partials_df.union(
            table.tallies.mapInArrow(count_preaggregated, schema)
        )
    results_df = partials_df.repartition("number").mapInArrow(merge_counts, schema)
    return [pickle.loads(payload) for _, payload in sorted(results_df.collect())]
