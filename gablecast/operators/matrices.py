"""Conversion of numeric features to NumPy matrices inside Spark tasks.

Only source columns are transferred from the JVM. Feature combinations, of which there may be
thousands, are computed in the Python worker.

A *bundle* is an array of doubles that packs the values of several columns. It passes through joins
as one field, so join cost and generated code size do not grow with the number of features.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from gablecast.functions.arithmetic import DIVISOR_EPSILON, Combination
from gablecast.functions.numeric import quoted

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Feature = str | Combination
# Maps each bundle name to the names of its columns, in order.
Bundles = Mapping[str, Sequence[str]]

_OPERATIONS = {"*": np.multiply, "/": np.divide, "-": np.subtract, "+": np.add}
_TRANSPOSE_CHUNK_ROWS = 256
_MAX_BATCH_BYTES = 2**25


def number_array(columns: Sequence[str]) -> Column:
    """Pack columns into an array of doubles, which Arrow transfers faster than separate columns."""
    return F.expr(
        f"array({', '.join(f'double({quoted(name)})' for name in columns)}) AS numbers"
    )


def bundle(columns: Sequence[str], bundles: Sequence[str] = ()) -> Column:
    """Concatenate numeric columns, then existing bundles, outside whole-stage codegen.

    The lambda adds no elements, but makes Spark compile the projection as small methods. Fused with
    a scan and joins, it would be one method too large for the JVM to optimise, and far slower.
    """
    codegen_barrier = F.expr("filter(array(0D), number -> false)")
    return F.concat(
        number_array(columns), *map(quoted, bundles), codegen_barrier
    ).alias("numbers")


def transpose_chunked(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in chunks that fit in the CPU cache."""
    transposed = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _TRANSPOSE_CHUNK_ROWS):
        chunk = slice(start, start + _TRANSPOSE_CHUNK_ROWS)
        transposed[..., chunk] = matrix[chunk].T
    return transposed


def coalesce_batches(
    matrices: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate (columns, rows) matrices until they reach ``target_rows`` or ``_MAX_BATCH_BYTES``."""
    buffer, n_rows, n_bytes = [], 0, 0
    for matrix in matrices:
        buffer.append(matrix)
        n_rows = n_rows + matrix.shape[1]
        n_bytes = n_bytes + matrix.nbytes
        if n_rows >= target_rows or n_bytes >= _MAX_BATCH_BYTES:
            batch = np.hstack(buffer)
            buffer = []
            n_rows = 0
            n_bytes = 0
            yield batch
    if buffer:
        yield np.hstack(buffer)


class FeatureMatrix:
    """Converts batches of ``number_array(sources)`` into matrices of shape (features, rows).

    If the rows already contain the given ``bundles``, ``bundle(*parts)`` builds that array faster.
    """

    def __init__(
        self, features: Sequence[Feature], bundles: Bundles | None = None
    ) -> None:
        formulas = [
            (
                (feature, feature, None)
                if isinstance(feature, str)
                else (feature.left_col, feature.right_col, feature.op)
            )
            for feature in features
        ]
        required = dict.fromkeys(name for *names, _ in formulas for name in names)
        selected = {
            name: cols
            for name, cols in (bundles or {}).items()
            if required.keys() & cols
        }
        bundled = [name for cols in selected.values() for name in cols]
        unbundled = [name for name in required if name not in bundled]
        self.sources = [*unbundled, *bundled]
        self.parts = (unbundled, list(selected))
        col_index = {name: idx for idx, name in enumerate(self.sources)}
        self._formulas = [
            (col_index[left], col_index[right], op) for left, right, op in formulas
        ]

    def read(self, arrays: pa.Array) -> np.ndarray:
        """Return the source columns as a matrix, replacing non-finite values with NaN."""
        matrix = (
            arrays.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(self.sources))
        )
        return _finite_or_nan(transpose_chunked(matrix))

    def work_out(self, sources: np.ndarray, features: Sequence[int]) -> np.ndarray:
        """Compute features by index. Overflow and division by zero produce non-finite values."""
        values = np.empty((len(features), sources.shape[1]))
        with np.errstate(all="ignore"):
            for row, idx in zip(values, features):
                left, right, op = self._formulas[idx]
                if op is None:
                    row[:] = sources[left]
                else:
                    operand = (
                        sources[right] + DIVISOR_EPSILON
                        if op == "/"
                        else sources[right]
                    )
                    _OPERATIONS[op](sources[left], operand, out=row)
        return values

    def each(self, sources: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one feature at a time, with NaN for non-finite values."""
        for idx, (left, _, op) in enumerate(self._formulas):
            yield (
                _finite_or_nan(self.work_out(sources, [idx])[0])
                if op
                else sources[left]
            )

    def of(self, arrays: pa.Array) -> np.ndarray:
        """Compute all features, replacing non-finite values with NaN."""
        return _finite_or_nan(
            self.work_out(self.read(arrays), range(len(self._formulas)))
        )

    def of_row(self, sources: np.ndarray) -> np.ndarray:
        """Like ``work_out``, but compute all features for a single row."""
        left_idx, right_idx, indices_by_op = self._operands
        values = sources[left_idx]
        with np.errstate(all="ignore"):
            for op, indices in indices_by_op.items():
                operands = (sources + DIVISOR_EPSILON if op == "/" else sources)[
                    right_idx[indices]
                ]
                values[indices] = _OPERATIONS[op](values[indices], operands)
        return values

    @cached_property
    def _operands(self) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
        left_idx, right_idx, ops = map(np.array, zip(*self._formulas))
        return (
            left_idx,
            right_idx,
            {op: np.flatnonzero(ops == op) for op in _OPERATIONS},
        )


def _finite_or_nan(values: np.ndarray) -> np.ndarray:
    values[np.isinf(values)] = np.nan
    return values
