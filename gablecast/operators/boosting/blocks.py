"""The binned training table: rows grouped into blocks, with one byte per feature.

Rows are assigned to blocks by a hash of their id, so each block is a uniform sample of the table
and has the same rows in the same order regardless of the cluster or the input file layout. Rows are
shuffled as packed binary records. Each block is transposed to a columnar layout once, and is then
transferred in large chunks.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat, starmap

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablecast.operators.boosting.edges import BinIndexer, ValueCounts
from gablecast.operators.boosting.routing import LeafRouter
from gablecast.operators.boosting.shapes import route_to_leaves
from gablecast.operators.matrices import FeatureMatrix, bundle, transpose_chunked
from gablecast.operators.splits import ticket

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PIECE_BYTES = 2**18
# Below this row count, it is faster to route rows through many trees at once.
MIN_ROWS_FOR_ROUTER = 2**13


@dataclass
class Block:
    """A block of rows along each array's last axis. Stored ``residuals`` are keyed by forest."""

    number: int
    tickets: np.ndarray
    bins: np.ndarray
    labels: np.ndarray
    residuals: Mapping[int, np.ndarray]

    def leaves(self, shapes: np.ndarray, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the rows' leaf ids for each tree shape. ``columns`` maps features to ``bins``."""
        if len(self.tickets) < MIN_ROWS_FOR_ROUTER:
            for _, leaf_ids in route_to_leaves(shapes, self.bins[columns]):
                yield from leaf_ids
        else:
            yield from starmap(self._router.leaves, _splits(shapes, columns))

    def codes(
        self, shapes: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Like ``leaves``, but dictionary-encoded as a code per row and a code-to-leaf lookup."""
        if len(self.tickets) < MIN_ROWS_FOR_ROUTER:
            return zip(
                self.leaves(shapes, columns), repeat(np.arange(2 * shapes.shape[1] + 1))
            )
        return starmap(self._router.codes, _splits(shapes, columns))

    @cached_property
    def _router(self) -> LeafRouter:
        return LeafRouter(self.bins)


def _splits(
    shapes: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the node ids, column indices and thresholds of each tree shape's splits."""
    for splits in (shape[shape["node"] >= 0] for shape in shapes):
        yield splits["node"], columns[splits["feature"]], splits["cut"]


@dataclass
class RowEncoding:
    """Encodes rows as binary records. ``inputs`` holds the features followed by the labels.

    ``cuts`` holds each feature's bin edges. The leading labels are rounded to multiples of their
    ``units``.
    """

    inputs: FeatureMatrix
    cuts: list[np.ndarray]
    units: np.ndarray
    label_count: int

    @property
    def record(self) -> np.dtype:
        sizes = (len(self.cuts),), (self.label_count,)
        return np.dtype(
            [("ticket", "u4"), ("bins", "u1", sizes[0]), ("labels", "f8", sizes[1])]
        )

    @cached_property
    def _rulers(self) -> list[BinIndexer]:
        return [BinIndexer(edges) for edges in self.cuts]

    def parcels(
        self,
        block_ids: pa.Array,
        row_ids: pa.Array,
        tickets: pa.Array,
        arrays: pa.Array,
    ) -> pa.RecordBatch:
        """Encode a batch into one row per block, holding its packed ``ids`` and ``records``."""
        columns = self.inputs.each(self.inputs.read(arrays))
        bins = np.array(
            [indexer.bins(next(columns)) for indexer in self._rulers], np.uint8
        )
        labels = np.array(list(columns))
        for label, unit in zip(labels, self.units):
            label[:] = unit * np.rint(label / unit) + 0.0
        records = np.empty(len(tickets), self.record)
        records["ticket"], records["bins"], records["labels"] = (
            tickets,
            bins.T,
            labels.T,
        )
        order = np.argsort(block_ids.to_numpy(), kind="stable")
        unique_block_ids, starts = np.unique(
            block_ids.to_numpy()[order], return_index=True
        )
        payloads = {"ids": row_ids.fill_null(-(2**63)).to_numpy(), "records": records}
        packed = {
            name: _runs(items.take(order), starts) for name, items in payloads.items()
        }
        return pa.record_batch({"block": unique_block_ids, **packed})

    def pieces(self, packed_rows: pa.Table) -> list[bytes]:
        """Sort a block's records by id and serialize them as byte chunks in columnar layout."""
        row_ids, records = (
            b"".join(packed_rows[name].to_numpy()) for name in ("ids", "records")
        )
        order = np.argsort(np.frombuffer(row_ids, np.int64), kind="stable")
        records = np.frombuffer(records, self.record).take(order)
        data = b"".join(
            transpose_chunked(records[name]) for name in ("labels", "ticket", "bins")
        )
        return [
            data[start : start + _PIECE_BYTES]
            for start in range(0, len(data), _PIECE_BYTES)
        ]

    def block(
        self, block_id: int, chunks: pa.Table, residuals: Mapping[int, np.ndarray]
    ) -> Block:
        """Deserialize a block from the chunks produced by ``pack``."""
        order = np.argsort(chunks["piece"].to_numpy()).tolist()
        data = np.frombuffer(
            b"".join(chunks["content"][i].as_buffer() for i in order), np.uint8
        )
        num_rows = len(data) // self.record.itemsize
        labels, tickets, bins = np.split(
            data, num_rows * np.cumsum([8 * self.label_count, 4])
        )
        labels = labels.view(np.float64).reshape(-1, num_rows)
        bins = bins.reshape(-1, num_rows)
        return Block(block_id, tickets.view(np.uint32), bins, labels, residuals)


def _runs(items: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Split ``items`` at ``starts`` and return each slice as one binary value."""
    offsets = pa.array(np.append(starts, len(items)) * items.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(items.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def label_scale(histogram: ValueCounts) -> tuple[float, float]:
    """Return a label's offset and quantization unit, both coarse enough to absorb summation error.

    The unit is about a millionth of the interquartile range, so a few extreme outliers do not
    reduce the precision of typical values. It is larger only if a sum over all rows could otherwise
    overflow.
    """
    if not len(histogram.cells):
        return 0.0, 1.0
    (lower, upper), cum_counts = histogram.bounds(), histogram.counts.cumsum()
    mean = np.clip(histogram.total / cum_counts[-1], lower[0], upper[-1])
    q1_index, q3_index = np.searchsorted(
        cum_counts, cum_counts[-1] * np.array([0.25, 0.75])
    )
    iqr_unit = math.ldexp(upper[q3_index], -20) - math.ldexp(lower[q1_index], -20)
    min_safe_unit = np.ldexp(np.maximum(-lower, upper), -58) @ histogram.counts
    unit = 2.0 ** math.ceil(
        math.log2(max(iqr_unit, min_safe_unit, abs(mean) * 2**-40, 1e-30))
    )
    return float(unit * np.rint(mean / unit)), unit


def pack(
    df: DataFrame, coding: RowEncoding, blocks: int, replicas: int, partitions: int
) -> DataFrame:
    """Encode ``df`` as block chunks sorted by ``slot``, with one slot per block replica."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (coding.parcels(*batch.columns) for batch in batches)

    def serialize_block(key: tuple, packed_rows: pa.Table) -> pa.Table:
        chunks = coding.pieces(packed_rows)
        key_columns = {
            "block": [key[0].as_py()] * len(chunks),
            "piece": np.arange(len(chunks)),
        }
        return pa.table({**key_columns, "content": chunks})

    row_id = df["sale_id"].cast("long")
    block_id = F.pmod(F.xxhash64(F.lit("blocks"), row_id), blocks).cast("int")
    slots_expr = (
        f"sequence(int(block) * {replicas}, int(block) * {replicas} + {replicas - 1})"
    )
    return (
        df.select(block_id, row_id, ticket(), bundle(*coding.inputs.parts))
        .mapInArrow(encode_batches, "block int, ids binary, records binary")
        .repartitionById(min(blocks, partitions), "block")
        .groupBy("block")
        .applyInArrow(serialize_block, "block long, piece long, content binary")
        .selectExpr(f"explode({slots_expr}) AS slot", "block", "piece", "content")
        .repartitionById(partitions, "slot")
        .sortWithinPartitions("slot")
    )
