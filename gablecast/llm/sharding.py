"""Dealing records into shards of near-equal size by sampled splitters, with built-in functions.

Keys are sampled in proportion to their records' sizes, and the sample's quantiles cut the key order
into many ranges per shard. The ranges are then measured exactly, and those that came out overfull
are sampled and cut again. Last, whole ranges are dealt to the shards. No task sorts more than a
range at a time, however few the shards or hot a key.
"""

import heapq
from collections.abc import Sequence
from itertools import count, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gablecast.llm.frames import struct_constants
from gablecast.workspace import materialize

RANGES_PER_SHARD = 32
# The sample holds about this many keys per range, and so grows with the ranges and not the rows.
SAMPLES_PER_RANGE = 16
MAX_RANGE_ROWS = 4_000_000
# A range is overfull from this multiple of its intended size or rows on.
MAX_LOAD_FACTOR = 1.75

_MAX_PASSES = 16
# What is overfull after this many passes consists of identical rows, which only a serial parts.
_REPEATABLE_PASSES = 4
_MIN_LONG = -(2**63)
_SORT_KEY_SCHEMA = "key string, id long, serial long"


class _SortKey(NamedTuple):
    """A position in the order of records. The defaults give the start of a key."""

    key: str
    id: int = _MIN_LONG
    serial: int = _MIN_LONG


class _Range(NamedTuple):
    start: _SortKey
    rows: int = 0
    size: int = 0
    largest: int = 0


def assign_shards(
    records: DataFrame, key: Column, size: Column, shards: int
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, gapless from 0 in the order of ``key`` and ``doc_id``.

    Keys are compared as strings. Records with equal keys stay in one shard, unless their ranges
    hold more than a shard's share. A null key is the empty string, a null id sorts first, and a
    size that is null or below 1 counts as 1. Repeated rows each get a slot. All columns are kept,
    but for any called ``shard`` or ``slot``. With few records, some shards stay empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    place = F.struct(
        F.coalesce(key.cast("string"), F.lit("")).alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MIN_LONG)).alias("id"),
        F.monotonically_increasing_id().alias("serial"),
    )
    weight = F.greatest(size.cast("long"), F.lit(1))
    # Writing the serials down keeps them the same when a later task is run again.
    keyed = materialize(
        records.select(
            F.struct("*").alias("record"), place.alias("place"), weight.alias("size")
        ),
        "shard-keys",
    )
    ranges = _split_ranges(keyed, shards * RANGES_PER_SHARD)
    target = F.get(
        struct_constants(_deal(ranges, shards), "shard int, first long"), F.col("range")
    )
    in_range = F.row_number().over(Window.partitionBy("range").orderBy("place"))
    placed = (
        F.col("record")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    return (
        keyed.withColumn("range", _range_number([entry.start for entry in ranges]))
        .withColumns({"shard": target["shard"], "slot": target["first"] + in_range - 1})
        .select(placed.alias("record"))
        .select("record.*")
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write a new folder with Parquet files per shard. In name order, they follow the slots."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _range_number(starts: Sequence[_SortKey]) -> Column:
    """The last of the ascending starts that is not after ``place``, found by bisection."""
    splitters = struct_constants(starts, _SORT_KEY_SCHEMA)
    steps = F.lit([1 << power for power in reversed(range(len(starts).bit_length()))])

    def advance(number: Column, step: Column) -> Column:
        reached = F.get(splitters, number + step) <= F.col("place")
        return F.when(reached, number + step).otherwise(number)

    return F.aggregate(steps, F.lit(0), advance)


def _measure_ranges(keyed: DataFrame, starts: Sequence[_SortKey]) -> list[_Range]:
    totals = keyed.groupBy(_range_number(starts)).agg(
        F.count("*"), F.sum("size"), F.max("size")
    )
    found = {number: figures for number, *figures in totals.collect()}
    return [
        _Range(start, *found.get(number, ())) for number, start in enumerate(starts)
    ]


def _split_ranges(keyed: DataFrame, wanted: int) -> list[_Range]:
    """Subdivide overfull ranges, beginning with the whole table, until none is left."""
    ranges = _measure_ranges(keyed, [_SortKey("")])
    range_size = max(ranges[0].size / wanted, 1)
    range_rows = min(max(2 * ranges[0].rows / wanted, 1), MAX_RANGE_ROWS)
    load = F.greatest(F.col("size") / range_size, F.lit(1 / range_rows))
    for attempt in count():
        overfull = [
            number
            for number, entry in enumerate(ranges)
            if max((entry.size - entry.largest) / range_size, entry.rows / range_rows)
            > MAX_LOAD_FACTOR
        ]
        if not overfull:
            return ranges
        if attempt == _MAX_PASSES:
            raise RuntimeError(
                f"{len(overfull)} ranges are still overfull after {attempt} passes"
            )
        starts = [entry.start for entry in ranges]
        sample = _draw(keyed, load, attempt).withColumn("range", _range_number(starts))
        drawn = sorted(sample.filter(F.col("range").isin(overfull)).collect())
        for number, rows in groupby(drawn, lambda row: row.range):
            starts += _quantiles(
                starts[number], [(_SortKey(*row.place), row.weight) for row in rows]
            )
        ranges = _measure_ranges(keyed, sorted(set(starts)))


def _draw(keyed: DataFrame, load: Column, attempt: int) -> DataFrame:
    """A sample of places by load. One that is sure to be drawn weighs as several."""
    if attempt < _REPEATABLE_PASSES:
        keyed = keyed.withColumn(
            "place", F.col("place").withField("serial", F.lit(_MIN_LONG))
        )
    chance = load * SAMPLES_PER_RANGE
    luck = F.shiftrightunsigned(F.xxhash64("place", F.lit(attempt)), 11) / 2**53
    weight = F.greatest(chance, F.lit(1.0)).alias("weight")
    return keyed.filter(luck < chance).select("place", weight).distinct()


def _quantiles(
    start: _SortKey, sample: Sequence[tuple[_SortKey, float]]
) -> list[_SortKey]:
    """Splitters a range's weight apart. Only a key that fills a whole range is cut inside."""
    splitters, filled = [start], 0.0
    for place, weight in sample:
        if filled and filled + weight > SAMPLES_PER_RANGE:
            splitters.append(
                place if place.key == splitters[-1].key else _SortKey(place.key)
            )
            filled = 0.0
        filled += weight
    return splitters[1:]


def _deal(ranges: Sequence[_Range], shards: int) -> list[tuple[int, int]]:
    """Each range's shard and first slot. The heaviest go first, each to the lightest shard."""

    def size_of(numbers: Sequence[int]) -> int:
        return sum(ranges[number].size for number in numbers)

    share = size_of(range(len(ranges))) / shards
    bundles = []
    for _, same_key in groupby(
        range(len(ranges)), lambda number: ranges[number].start.key
    ):
        numbers = list(same_key)
        bundles += (
            [numbers] if size_of(numbers) <= share else [[number] for number in numbers]
        )

    loads = [(0, shard) for shard in range(shards)]
    shard_of = {}
    for numbers in sorted(bundles, key=size_of, reverse=True):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size_of(numbers), shard))
        shard_of |= dict.fromkeys(numbers, shard)

    slots, targets = [0] * shards, []
    for number, entry in enumerate(ranges):
        targets.append((shard_of[number], slots[shard_of[number]]))
        slots[shard_of[number]] += entry.rows
    return targets
