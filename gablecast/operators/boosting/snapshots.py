"""Snapshots of partially trained forests in shared storage, used to resume an interrupted fit."""

import io
import time
from collections.abc import Iterable
from dataclasses import astuple
from hashlib import sha256
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast import __version__
from gablecast.operators.boosting.growth import ForestBuilder
from gablecast.operators.boosting.shapes import QuantizedTrees
from gablecast.sources import files
from gablecast.workspace import shared_root

# An interruption loses at most this many seconds of work, plus one round.
SECONDS_BETWEEN_SNAPSHOTS = 60

_LATEST = "_LATEST"


class Snapshots:
    """Stores each forest's snapshots in a directory keyed by all inputs that determine its trees.

    Only a fit with the same data and settings finds them, regardless of session or core count.
    Residuals are not saved, because replaying the trees reproduces them exactly.
    """

    def __init__(self, spark: SparkSession, table_checksum: str) -> None:
        self._spark = spark
        self._taken_at = time.monotonic()
        self._resumable = set()
        self._folder = (
            f"{shared_root(spark)}/gablecast/forest-snapshots/{table_checksum}"
        )

    @classmethod
    def of(cls, table: DataFrame) -> "Snapshots":
        """Return the snapshot store for an encoded table, keyed by its checksum."""
        checksum = F.sum(F.xxhash64("block", "piece", "content").cast("decimal(20)"))
        return cls(table.sparkSession, str(table.agg(checksum).first()[0]))

    def resume(self, builder: ForestBuilder) -> ForestBuilder:
        """Restore the builder from its latest snapshot, if there is one, and return it."""
        folder = self._folder_of(builder)
        if builder.keeps_trees and files.glob_paths(self._spark, f"{folder}/{_LATEST}"):
            pointer = files.read_text(self._spark, f"{folder}/{_LATEST}")
            if pointer.endswith("\n"):
                _restore(
                    builder,
                    files.read_bytes(self._spark, f"{folder}/{pointer.strip()}"),
                )
                self._resumable.add(builder.number)
        return builder

    def update(self, builders: Iterable[ForestBuilder]) -> None:
        """Write snapshots if they are due, and clear the snapshot pointers of finished forests."""
        is_due = time.monotonic() - self._taken_at >= SECONDS_BETWEEN_SNAPSHOTS
        for builder in builders:
            if builder.is_finished and builder.number in self._resumable:
                files.write_text(self._spark, f"{self._folder_of(builder)}/{_LATEST}")
            elif is_due and builder.keeps_trees and not builder.is_finished:
                folder = self._folder_of(builder)
                name = f"{builder.tree_count}-{uuid4().hex}.npz"
                files.write_bytes(self._spark, f"{folder}/{name}", _describe(builder))
                files.write_text(self._spark, f"{folder}/{_LATEST}", f"{name}\n")
                self._resumable.add(builder.number)
        if is_due:
            self._taken_at = time.monotonic()

    def _folder_of(self, builder: ForestBuilder) -> str:
        key_parts = (
            __version__,
            *astuple(builder.run),
            builder.features,
            builder.watching_features,
        )
        normalized = [
            part.tolist() if isinstance(part, np.ndarray) else part
            for part in key_parts
        ]
        return f"{self._folder}/{sha256(repr(normalized).encode()).hexdigest()}"


def _describe(builder: ForestBuilder) -> bytes:
    buffer = io.BytesIO()
    tree_arrays = (array for trees in builder.settled for array in trees)
    np.savez(
        buffer,
        builder.length or 0,
        builder.proposed,
        builder.lowest,
        builder.merits,
        *tree_arrays,
    )
    return buffer.getvalue()


def _restore(builder: ForestBuilder, content: bytes) -> None:
    with np.load(io.BytesIO(content)) as arrays:
        length, builder.proposed, builder.lowest, builder.merits, *tree_arrays = (
            arrays.values()
        )
    builder.settled = list(map(QuantizedTrees, tree_arrays[::2], tree_arrays[1::2]))
    builder.length, builder.unstored = int(length) or None, list(builder.settled)
    builder.tree_count = sum(len(trees.shapes) for trees in builder.settled)
