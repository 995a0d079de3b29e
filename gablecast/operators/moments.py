"""Standard deviations and correlations of many derived features, in one scan per request."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gablecast.functions.arithmetic import DIVISOR_EPSILON, Combination
from gablecast.operators.array_sums import (
    PARTIAL_SCHEMA,
    sum_and_finalize,
    max_source_tasks,
    partial_sum,
)
from gablecast.operators.matrices import (
    Feature,
    FeatureMatrix,
    coalesce_batches,
    number_array,
)
from gablecast.workspace import spread

# Tasks process this many rows and features at a time to limit memory use.
_ROWS_PER_BATCH = 2_500
_FEATURES_AT_ONCE = 256
_FEATURES_IN_CACHE = 16
_PIVOT_ROWS = 101
# Tasks group rows within batches of this size. Small groups fall back to row-wise accumulation.
_GROUPING_BATCH_SIZE = 2**17
_MIN_ROWS_PER_GROUP = 128

# Updates totals in place from a batch of source values and a column vector of feature pivots.
_MomentAccumulator = Callable[[np.ndarray, np.ndarray, np.ndarray], None]


class FeatureMoments:
    """Computes standard deviations and correlations of features over a whole DataFrame.

    Values are shifted by a pivot (the median of a small sample) before summing. The statistics are
    shift-invariant, but this keeps the precision needed to tell low variance from zero variance.

    ``shared`` names columns that are constant within large groups of rows. It only affects speed.
    """

    def __init__(
        self, rows: DataFrame, features: Sequence[Feature], shared: Sequence[str] = ()
    ) -> None:
        self._features, self._shared = features, shared
        self._number = {feature: idx for idx, feature in enumerate(features)}
        self._matrix = FeatureMatrix(features)
        source_df = rows.select(number_array(self._matrix.sources))
        sample = self._matrix.of(
            source_df.limit(_PIVOT_ROWS).toArrow()[0].combine_chunks()
        )
        self._pivots = np.median(sample, axis=1, keepdims=True) if sample.size else None
        spark = rows.sparkSession
        parallelism = max(
            source_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        )
        self._partitions = min(parallelism, max_source_tasks(spark))
        self._numbers = spread(source_df).coalesce(self._partitions)

    def correlate(
        self,
        features: Sequence[Feature],
        partners: Sequence[Feature],
        earlier_only: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's population stddev and its Pearson correlation with each partner.

        A null or non-finite value in any row yields NaN. A constant feature has correlation 0. With
        ``earlier_only``, ``features`` must be a suffix of ``partners``, and each feature's
        correlations with itself and with later partners are NaN.
        """
        if self._pivots is None:
            return np.zeros(len(features)), np.zeros((len(features), len(partners)))
        left, right = (
            [self._number[feature] for feature in side] for side in (features, partners)
        )
        positions = {idx: pos for pos, idx in enumerate(dict.fromkeys(left + right))}
        partner_counts = np.full(len(left), len(right)) - earlier_only * np.arange(
            len(left), 0, -1
        )
        sums = self._sums(np.array(list(positions)), right, partner_counts)
        left, right = ([positions[idx] for idx in side] for side in (left, right))
        with np.errstate(all="ignore"):
            means, squares, products = np.split(
                sums[:, 1:] / sums[:, :1], [1, 2], axis=1
            )
            stddevs = np.sqrt(np.maximum(squares - means**2, 0.0))
            stddevs[~np.isfinite(stddevs)] = np.nan
            scale = stddevs[left] * stddevs[right].T
            covariances = products[left] - means[left] * means[right].T
            correlations = np.where(
                scale == 0, 0.0, np.clip(covariances / scale, -1.0, 1.0)
            )
        correlations[np.arange(len(right)) >= partner_counts[:, None]] = np.nan
        return stddevs[left, 0], correlations

    def _sums(
        self, features: np.ndarray, partners: list[int], partner_counts: np.ndarray
    ) -> np.ndarray:
        """Return each feature's row count, sum, sum of squares and cross-product sum per partner.

        ``partner_counts`` gives how many partners each leading feature needs. The rest need none.
        """
        matrix = self._matrix
        pivots = self._pivots
        width = 3 + len(partners)
        accumulate = _make_row_accumulator(matrix, features, partners, partner_counts)
        if self._shared:
            selected = [self._features[idx] for idx in features]
            accumulate = _make_group_accumulator(
                matrix,
                dict(zip(features, selected)),
                partners,
                self._shared,
                accumulate,
            )
        split_points = range(_FEATURES_AT_ONCE, len(features), _FEATURES_AT_ONCE)

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((len(features), width))
            arrays = (matrix.read(b[0]) for b in batches)
            with np.errstate(all="ignore"):
                for sources in coalesce_batches(arrays, _GROUPING_BATCH_SIZE):
                    accumulate(sources, pivots, totals)
            yield from (
                partial_sum(*item) for item in enumerate(np.split(totals, split_points))
            )

        partials_df = self._numbers.mapInArrow(sum_partition, PARTIAL_SCHEMA)
        block_sizes = [len(block) * width for block in np.split(features, split_points)]
        totals = sum_and_finalize(
            partials_df, self._partitions, block_sizes, lambda key, total: total
        )
        return np.concatenate(totals).reshape(-1, width)


def _make_row_accumulator(
    matrix: FeatureMatrix,
    features: np.ndarray,
    partners: Sequence[int],
    partner_counts: np.ndarray,
) -> _MomentAccumulator:
    """Build an accumulator that evaluates every feature for every row."""
    starts = sorted(
        {*range(0, len(features), _FEATURES_AT_ONCE), len(partner_counts)}
        - {len(features)}
    )
    blocks = np.split(features, starts[1:])
    partners_per_block = [
        int(counts.max(initial=0)) for counts in np.split(partner_counts, starts[1:])
    ]

    def add_rows(rows: np.ndarray, pivots: np.ndarray, totals: np.ndarray) -> None:
        for sources in np.hsplit(
            rows, range(_ROWS_PER_BATCH, rows.shape[1], _ROWS_PER_BATCH)
        ):
            partner_values = matrix.work_out(sources, partners)
            partner_values -= pivots[partners]
            buffer = np.empty((_FEATURES_AT_ONCE, sources.shape[1]))
            for block, num_partners, sums in zip(
                blocks, partners_per_block, np.split(totals, starts[1:])
            ):
                values = buffer[: len(block)]
                for start in range(0, len(block), _FEATURES_IN_CACHE):
                    chunk = slice(start, start + _FEATURES_IN_CACHE)
                    indices, centred = block[chunk], values[chunk]
                    np.subtract(
                        matrix.work_out(sources, indices), pivots[indices], out=centred
                    )
                    sums[chunk, 1] += centred.sum(axis=1)
                    sums[chunk, 2] += np.vecdot(centred, centred)
                sums[:, 0] += sources.shape[1]
                sums[:, 3 : 3 + num_partners] += (
                    values @ partner_values[:num_partners].T
                )

    return add_rows


def _decompose_feature(
    feature: Feature, shared: Sequence[str]
) -> tuple[Feature, str, str]:
    """Return a feature's basis, slope operator and slope column, holding shared columns constant.

    The slope is a shared column's value (``*``), its reciprocal (``/``), -1 (``-``) or 1 (``+``).
    In the basis, the first shared column is a placeholder for the constant 1.
    """
    unit_col = shared[0]
    if isinstance(feature, str):
        return unit_col if feature in shared else feature, "+", unit_col
    left = feature.left_col
    right = feature.right_col
    op = feature.op
    if left in shared and right in shared:
        return unit_col, "+", unit_col
    if left in shared:
        return (
            (Combination(unit_col, right, "/"), "*", left)
            if op == "/"
            else (right, op, left)
        )
    if right in shared:
        return left, "+" if op == "-" else op, right
    return feature, "+", unit_col


def _make_group_accumulator(
    matrix: FeatureMatrix,
    features: dict[int, Feature],
    partners: Sequence[int],
    shared: Sequence[str],
    add_rows: _MomentAccumulator,
) -> _MomentAccumulator:
    """Build an accumulator that groups rows by the shared columns.

    Within a group, many features are affine functions of the same *basis*, so only the bases are
    evaluated and the sums of all features are derived from theirs.
    """
    feature_bases, slope_ops, slope_cols = zip(
        *(_decompose_feature(feature, shared) for feature in features.values())
    )
    basis_positions = {
        basis: pos
        for pos, basis in enumerate(dict.fromkeys([shared[0], *feature_bases]))
    }
    bases = FeatureMatrix(list(basis_positions))
    basis_idx = np.array([basis_positions[b] for b in feature_bases])
    feature_idx = list(features)
    num_bases = len(basis_positions)
    partner_idx = [feature_idx.index(partner) for partner in partners]
    partner_bases, partner_basis_idx = np.unique(
        basis_idx[partner_idx], return_inverse=True
    )
    add_bases = _make_row_accumulator(
        bases,
        np.arange(num_bases),
        partner_bases,
        np.full(num_bases, len(partner_bases)),
    )
    key_idx, input_idx, slope_idx = (
        np.array([matrix.sources.index(name) for name in names])
        for names in (shared, bases.sources, slope_cols)
    )
    op_idx = np.array(["*/-+".index(op) for op in slope_ops])

    def add_group(sources: np.ndarray, pivots: np.ndarray, totals: np.ndarray) -> None:
        size = sources.shape[1]
        first_row = sources[:, 0]
        inputs = sources[input_idx]
        inputs[0], sums = 1.0, np.zeros((num_bases, 3 + len(partner_bases)))
        add_bases(inputs, bases.of_row(inputs[:, 0])[:, None], sums)
        if not np.isfinite(sums).all():
            # A basis can overflow even when a feature with a small slope does not.
            return add_rows(sources, pivots, totals)
        ones = np.ones(len(first_row))
        basis_means = sums[:, 1] / size
        slopes = np.array([first_row, 1 / (first_row + DIVISOR_EPSILON), -ones, ones])[
            op_idx, slope_idx
        ]
        means = (matrix.of_row(first_row) - pivots[:, 0])[
            feature_idx
        ] + slopes * basis_means[basis_idx]
        squares = (
            slopes**2 * (sums[:, 2] - size * basis_means**2)[basis_idx]
            + size * means**2
        )
        totals[:, :3] += np.transpose(
            [np.full(len(means), size), size * means, squares]
        )
        comoments = sums[:, 3:] - np.outer(
            size * basis_means, basis_means[partner_bases]
        )
        products = (comoments.take(partner_basis_idx, axis=1) * slopes[partner_idx])[
            basis_idx
        ]
        products *= slopes[:, None]
        totals[:, 3:] += products
        totals[:, 3:] += np.outer(size * means, means[partner_idx], out=products)

    def add_groups(sources: np.ndarray, pivots: np.ndarray, totals: np.ndarray) -> None:
        order = np.lexsort(sources[key_idx])
        sorted_keys = sources[key_idx].take(order, axis=1)
        starts = np.flatnonzero(
            np.append(True, (sorted_keys[:, 1:] != sorted_keys[:, :-1]).any(axis=0))
        )
        sizes = np.diff(starts, append=len(order))
        is_large = sizes >= _MIN_ROWS_PER_GROUP
        for start, size in zip(starts[is_large], sizes[is_large]):
            add_group(sources.take(order[start : start + size], axis=1), pivots, totals)
        if not is_large.all():
            add_rows(
                sources.take(np.sort(order[~is_large.repeat(sizes)]), axis=1),
                pivots,
                totals,
            )

    return add_groups
