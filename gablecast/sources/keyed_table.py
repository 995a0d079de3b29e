"""A Parquet table with one row per key that supports versioned, idempotent upserts."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

from gablecast.functions.numeric import constant
from gablecast.sources import files
from gablecast.workspace import cached

_LATEST = "_LATEST"
_MANIFEST = "_MANIFEST"
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Approximate number of keys sampled per new partition when choosing split points.
_SAMPLES_PER_PART = 64


class _Folder(NamedTuple):
    """Manifest entry for a data folder, with its row count and min/max range key."""

    name: str
    rows: int
    least: int
    greatest: int


# Maps each partition's lower bound to its data folders, oldest first.
_Partitions = dict[int, list[_Folder]]


def _new_attempt_folder(version: int) -> str:
    """Return a unique folder for a write attempt, isolated from any interrupted writer's output."""
    return f"{version:010d}/attempt-{uuid4().hex}"


@dataclass(frozen=True)
class KeyedTable:
    """A table range-partitioned by key, so a batch reads and writes only the affected partitions.

    Sequentially assigned IDs land in the last partition regardless of table size. The range key is
    the key itself for a single integral column, and a hash of the key otherwise.

    An upsert writes only its own rows, as a change set. A partition that has accumulated
    ``max_change_sets`` of them is compacted, and one that exceeds ``part_rows`` is split, which
    keeps all partitions small.

    Each version has a manifest of all partitions. A version is committed once the table's pointer
    references it and is immutable from then on, so the table stays readable after an interrupted
    write and retries are idempotent.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    schema: StructType
    max_change_sets: int = 16
    part_rows: int = 1_000_000

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if the table has never been written."""
        if not files.glob_paths(self.spark, f"{self.folder}/{_LATEST}"):
            return None
        pointer = files.read_text(self.spark, f"{self.folder}/{_LATEST}")
        if pointer.endswith("\n"):
            return int(pointer)
        # The last pointer update was interrupted, but its version was already fully written.
        return int(
            files.glob_paths(self.spark, f"{self.folder}/*/{_MANIFEST}")[-1].split("/")[
                -2
            ]
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        partitions = self._parts(before).values()
        base_df = self._scan(
            [folder for partition in partitions for folder in partition[:1]]
        )
        change_sets = [folder for partition in partitions for folder in partition[1:]]
        if not change_sets:
            return base_df.drop("_version")
        changes = self._newest(self._scan(change_sets))
        return self._match(base_df.drop("_version"), changes, "left_anti").unionByName(
            changes
        )

    def read_keys(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but filtered to ``keys``. Uses min/max statistics to skip folders."""
        partitions = self._parts(before)
        key_stats = self._extents(keys, partitions) if any(partitions.values()) else {}
        folders = [
            folder
            for start, (_, min_key, max_key) in key_stats.items()
            for folder in partitions[start]
            if folder.least <= max_key and min_key <= folder.greatest
        ]
        return self._newest(self._match(self._scan(folders), keys, "left_semi"))

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert or update rows by key. Keys in ``changes`` must be unique."""
        if self._is_written(version):
            return
        partitions, attempt_dir = self._parts(), _new_attempt_folder(version)
        with cached(self._stamped(changes, version)) as df:
            stats, to_compact, to_split = self._extents(df, partitions), [], []
            for start, (count, *_) in stats.items():
                needs_split = (
                    count + sum(folder.rows for folder in partitions[start])
                    > self.part_rows
                )
                to_split += [start] * needs_split
                if needs_split or len(partitions[start]) > self.max_change_sets:
                    to_compact += partitions[start]
                    partitions[start] = []
            if to_compact:
                df = self._stamped(
                    self._newest(df.union(self._scan(to_compact))), version
                )
            if to_split:
                partitions |= {
                    start: [] for start in self._cuts(df, partitions, to_split)
                }
            if to_compact or to_split:
                stats = self._extents(df, partitions)
            partitioned_df = df.withColumn(
                "_part", self._part_of(partitions)
            ).repartition("_part")
            partitioned_df.write.partitionBy("_part").parquet(
                f"{self.folder}/{attempt_dir}"
            )
        for start, folder_stats in stats.items():
            partitions[start].append(
                _Folder(f"{attempt_dir}/_part={start}", *folder_stats)
            )
        self._commit(partitions, version)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table without shuffling ``rows``; the next upsert partitions them."""
        if not self._is_written(version):
            attempt_dir = _new_attempt_folder(version)
            self._stamped(rows, version).write.parquet(f"{self.folder}/{attempt_dir}")
            count = (
                self.spark.read.schema(self.schema)
                .parquet(f"{self.folder}/{attempt_dir}")
                .count()
            )
            self._commit(
                {_LOWEST: [_Folder(attempt_dir, count, _LOWEST, _HIGHEST)]}, version
            )

    def _is_written(self, version: int) -> bool:
        latest = self.latest_version()
        return latest is not None and version <= latest

    def _commit(self, partitions: _Partitions, version: int) -> None:
        manifest = json.dumps({"previous": self.latest_version(), "ranges": partitions})
        files.write_text(
            self.spark, f"{self.folder}/{version:010d}/{_MANIFEST}", manifest
        )
        files.write_text(self.spark, f"{self.folder}/{_LATEST}", f"{version}\n")

    def _parts(self, before: int | None = None) -> _Partitions:
        version = self.latest_version()
        while version is not None:
            path = f"{self.folder}/{version:010d}/{_MANIFEST}"
            manifest = json.loads(files.read_text(self.spark, path))
            if before is None or version < before:
                ranges = manifest["ranges"].items()
                return {
                    int(start): [_Folder(*entry) for entry in part]
                    for start, part in ranges
                }
            version = manifest["previous"]
        return {_LOWEST: []}

    def _position(self) -> Column:
        """Return the range key: the value of a single integral key, or a hash of any other key."""
        types = [self.schema[name].dataType for name in self.key]
        key_cols = [
            F.col(name).cast(data_type) for name, data_type in zip(self.key, types)
        ]
        if len(types) == 1 and isinstance(types[0], IntegralType):
            return F.coalesce(key_cols[0].cast("long"), F.lit(_LOWEST))
        return F.xxhash64(*key_cols)

    def _part_of(self, partitions: Collection[int]) -> Column:
        """Find the lower bound of each row's partition by binary search."""
        lower_bounds = constant(sorted(partitions), "array<long>")
        range_key = self._position()
        steps = F.lit(
            [1 << power for power in reversed(range(len(partitions).bit_length()))]
        )

        def advance(idx: Column, step: Column) -> Column:
            return F.when(
                F.get(lower_bounds, idx + step) <= range_key, idx + step
            ).otherwise(idx)

        return lower_bounds[F.aggregate(steps, F.lit(0), advance)]

    def _extents(
        self, rows: DataFrame, partitions: Collection[int]
    ) -> dict[int, list[int]]:
        """Return the count and min/max range key of ``rows`` for each partition they fall in."""
        agg_exprs = F.count("*"), F.min(self._position()), F.max(self._position())
        stats_df = rows.groupBy(self._part_of(partitions).alias("_part")).agg(
            *agg_exprs
        )
        return {start: stats for start, *stats in stats_df.collect()}

    def _cuts(
        self, rows: DataFrame, partitions: Collection[int], to_split: list[int]
    ) -> list[int]:
        """Choose split points that leave partitions about half full, with room to grow."""
        sample_interval = max(self.part_rows // (2 * _SAMPLES_PER_PART), 1)
        step = max(self.part_rows // (2 * sample_interval), 1)
        is_sampled = (
            F.pmod(F.xxhash64(F.lit("cuts"), self._position()), F.lit(sample_interval))
            == 0
        )
        sample_df = rows.filter(is_sampled).select(
            self._part_of(partitions).alias("_part"), self._position()
        )
        sample = sorted(sample_df.filter(F.col("_part").isin(to_split)).collect())
        by_partition = (list(group) for _, group in groupby(sample, itemgetter(0)))
        return [
            range_key for group in by_partition for _, range_key in group[step::step]
        ]

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        return rows.select(
            *self.schema.names, F.lit(version).cast("long").alias("_version")
        )

    def _scan(self, folders: list[_Folder]) -> DataFrame:
        storage_schema = StructType([*self.schema, StructField("_version", LongType())])
        if not folders:
            return self.spark.createDataFrame([], storage_schema).limit(0)
        paths = (f"{self.folder}/{folder.name}" for folder in folders)
        return self.spark.read.schema(storage_schema).parquet(*paths)

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.schema.names), "_version")
        return (
            versioned_df.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")
        )

    def _match(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        join_keys = keys.select(
            *(F.col(name).alias(f"_{name}") for name in self.key)
        ).distinct()
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_{name}")) for name in self.key
        ]
        return rows.join(join_keys, join_condition, how)
