"""Tree aggregation of per-task partial sums held in NumPy arrays.

Each task emits its partial arrays per key. Spark shuffles the partials by key, using as many
levels as needed so that no task merges more than ``FAN_IN`` partials per key.
"""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = "key int, place int, dtype string, cells binary"
FAN_IN = 64
# Up to this many elements in total, collecting partials to the driver is faster than another stage.
COLLECTED_CELLS = 1_000_000
# Run several tasks per core to mitigate stragglers.
_WAVES = 3


def max_source_tasks(spark: SparkSession) -> int:
    """Return the maximum number of tasks that should emit partials, scaled to the cluster size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(_WAVES * spark.sparkContext.defaultParallelism, shuffle_partitions)


def partial_sum(key: int, *arrays: np.ndarray) -> pa.RecordBatch:
    """Serialize a task's partial sums for one key as ``PARTIAL_SCHEMA`` rows."""
    return pa.record_batch(
        {
            "key": pa.array([key] * len(arrays), pa.int32()),
            "place": pa.array(range(len(arrays)), pa.int32()),
            "dtype": pa.array([array.dtype.str for array in arrays], pa.string()),
            "cells": pa.array([array.tobytes() for array in arrays], pa.binary()),
        }
    )


def _add_partials(batches: Iterable[pa.RecordBatch]) -> dict[int, list[np.ndarray]]:
    """Sum the partials by key into flat 64-bit arrays."""
    totals: dict[int, dict[int, np.ndarray]] = {}
    for batch in batches:
        for key, index, dtype, data in zip(*batch.columns):
            partial = np.frombuffer(data.as_buffer(), dtype.as_py())
            arrays = totals.setdefault(key.as_py(), {})
            if index.as_py() in arrays:
                with np.errstate(invalid="ignore", over="ignore"):
                    arrays[index.as_py()] += partial
            else:
                arrays[index.as_py()] = partial.astype(f"{partial.dtype.kind}8")
    return {
        key: [arrays[index] for index in sorted(arrays)]
        for key, arrays in totals.items()
    }


def _combine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key, arrays in _add_partials(batches).items():
        yield partial_sum(key, *arrays)


def _repartition_by_key(
    partials: DataFrame, num_keys: int, num_tasks: int
) -> DataFrame:
    num_buckets = num_tasks
    while num_buckets > FAN_IN:
        num_buckets = math.ceil(num_buckets / FAN_IN)
        salted_key = F.expr(
            f"key * {num_buckets} + pmod(spark_partition_id(), {num_buckets})"
        )
        partials = (
            partials.withColumn("lane", salted_key)
            .repartitionById(min(num_keys * num_buckets, num_tasks), "lane")
            .drop("lane")
            .mapInArrow(_combine, PARTIAL_SCHEMA)
        )
    return partials.repartitionById(min(num_keys, num_tasks), "key")


def sum_and_finalize(
    partials: DataFrame,
    num_tasks: int,
    cells: Sequence[int],
    finalize: Callable[..., Any],
) -> list[Any]:
    """Sum the partials and return ``finalize(key, *totals)`` for each key.

    ``finalize`` must return small, plain Python or NumPy data. The partials come from ``num_tasks``
    tasks. Keys are zero-based, and ``cells`` gives the number of array elements for each key.
    """
    if num_tasks * sum(cells) <= COLLECTED_CELLS:
        totals = _add_partials(partials.toArrow().to_batches())
        return [finalize(key, *totals[key]) for key in sorted(totals)]

    def finalize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, arrays in _add_partials(batches).items():
            yield pa.record_batch(
                {"key": [key], "result": [pickle.dumps(finalize(key, *arrays))]}
            )

    partitioned_df = _repartition_by_key(partials, len(cells), num_tasks)
    results = partitioned_df.mapInArrow(
        finalize_partition, "key long, result binary"
    ).collect()
    return [pickle.loads(result) for _, result in sorted(results)]
