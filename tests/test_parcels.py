"""Packing encoded rows for the shuffle and assembling them into blocks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gablecast.operators.boosting.blocks import RowEncoding
from gablecast.operators.matrices import FeatureMatrix


def test_rows_are_packed_per_block_and_assembled_in_id_order():
    encoding = RowEncoding(
        FeatureMatrix(["x", "label"]), [np.array([99.5])], np.array([1.0]), 1
    )

    def pack_rows(ids):
        arrays = pa.array([[float(row_id), 2.0 * row_id] for row_id in ids])
        ids_with_null = pa.array(ids, mask=ids == 7)
        return encoding.parcels(pa.array(ids % 3), ids_with_null, pa.array(ids), arrays)

    id_batches = np.split(np.random.default_rng(1).permutation(300), 2)
    packed = pa.Table.from_batches(map(pack_rows, id_batches))
    assert packed["block"].to_pylist() == [0, 1, 2] * 2
    chunks = encoding.pieces(packed.filter(pc.field("block") == 1))
    block = encoding.block(
        1, pa.table({"piece": range(len(chunks)), "content": chunks}), {}
    )
    expected = np.array([7, 1, 4, *range(10, 300, 3)])
    assert np.array_equal(block.tickets, expected)
    assert np.array_equal(block.labels, [2 * expected])
    assert np.array_equal(block.bins, [expected > 99])
