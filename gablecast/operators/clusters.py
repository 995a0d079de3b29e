"""Location clustering: k-means on raw coordinates, keeping the best of several seeded runs."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablecast.functions.numeric import constant, is_finite
from gablecast.operators.lloyd import run_kmeans
from gablecast.operators.splits import SEED
from gablecast.operators.stages import Fitted, Learner
from gablecast.schemas import COORDINATES
from gablecast.session import run_concurrently
from gablecast.workspace import checkpoint

Centres = Sequence[Sequence[float]]

# The number of clusters at each level of granularity.
CLUSTER_LEVELS = {"medium": 20, "fine": 50}

# Points are partitioned into the preferred number of tasks, subject to these size limits.
_PREFERRED_TASKS = 8
_MIN_POINTS_PER_TASK = 50_000
_MAX_POINTS_PER_TASK = 2_000_000


def _nearest(centres: Centres) -> Column:
    """Return the nearest centre's index. NumPy is far faster than an SQL lambda for dozens."""
    if not centres:
        return F.lit(None).cast("int")
    centroids = np.array(centres).T

    @F.arrow_udf("int")
    def nearest_centre(latitude: pa.Array, longitude: pa.Array) -> pa.Array:
        coords = np.array(
            [axis.to_numpy(zero_copy_only=False) for axis in (latitude, longitude)]
        )
        distances = np.square(coords[:, :, None] - centroids[:, None, :]).sum(axis=0)
        return pa.array(
            distances.argmin(axis=1), pa.int32(), mask=~np.isfinite(coords).all(axis=0)
        )

    return nearest_centre(*COORDINATES)


def _get_centre(centres: Centres, cluster_id: Column | str) -> Column:
    return F.get(constant(centres, "array<array<double>>"), cluster_id)


@dataclass
class LocationClusters(Fitted):
    """Adds ``geo_cluster_<level>``, the nearest centre; null unless both coordinates are finite."""

    centres: dict[str, Centres]

    def centre(self, level: str) -> Column:
        """Return the latitude and longitude of the centre of a row's assigned cluster."""
        return _get_centre(self.centres[level], f"geo_cluster_{level}")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                f"geo_cluster_{level}": _nearest(centres)
                for level, centres in self.centres.items()
            }
        )


@dataclass
class LocationClusterer(Learner):
    """Fits each level's centres, keeping the run with the lowest sum of squared distances.

    Homes sell many times, so k-means runs on the distinct points, weighted by sale count. MLlib
    picks the initial centres, and the runs of all levels are then updated in shared scans.
    """

    levels: Mapping[str, int] = field(default_factory=lambda: dict(CLUSTER_LEVELS))
    starts: int = 10
    seed: int = SEED

    def _fit(self, dataset: DataFrame) -> LocationClusters:
        spark = dataset.sparkSession
        valid_df = dataset.filter(is_finite(*COORDINATES))
        distinct_df = checkpoint(
            valid_df.groupBy(*COORDINATES).agg(F.count("*").alias("sales"))
        )
        point_count = distinct_df.count()

        # Initial centres are sampled per partition, so partitioning must depend only on the data.
        num_partitions = max(
            min(1 + point_count // _MIN_POINTS_PER_TASK, _PREFERRED_TASKS),
            math.ceil(point_count / _MAX_POINTS_PER_TASK),
        )
        sorted_df = distinct_df.repartition(
            num_partitions, *COORDINATES
        ).sortWithinPartitions(*COORDINATES)
        points = checkpoint(
            sorted_df.withColumn("features", array_to_vector(F.array(*COORDINATES)))
        )

        k_values = sorted(
            {k for k in self.levels.values() if k < point_count}, reverse=True
        )
        init_jobs = (
            partial(self._draw, points, k, n)
            for k in k_values
            for n in range(self.starts)
        )
        concurrency = max(
            math.ceil(spark.sparkContext.defaultParallelism / num_partitions),
            len(self.levels),
        )
        initial_centres = run_concurrently(spark, *init_jobs, at_once=concurrency)
        runs = iter(run_kmeans(points.select(*COORDINATES, "sales"), initial_centres))
        best_centres = {k: min(islice(runs, self.starts))[1] for k in k_values}

        def get_final_centres(k: int) -> Centres:
            if point_count <= k:
                return sorted(map(list, distinct_df.select(*COORDINATES).collect()))
            return _fill_empty_clusters(points, best_centres[k], k)

        centres = run_concurrently(
            spark, *(partial(get_final_centres, k) for k in self.levels.values())
        )
        return LocationClusters(dict(zip(self.levels, centres)))

    def _draw(self, points: DataFrame, k: int, run_index: int) -> np.ndarray:
        kmeans = KMeans(
            k=k, seed=self.seed * self.starts + run_index, weightCol="sales"
        )
        return np.array(kmeans.setMaxIter(0).fit(points).clusterCenters())


def _fill_empty_clusters(points: DataFrame, centres: Centres, k: int) -> Centres:
    """Reseed clusters that MLlib omitted or left empty with the highest-cost points."""
    while True:
        used_ids = sorted(
            row[0] for row in points.select(_nearest(centres)).distinct().collect()
        )
        centres = [centres[cluster_id] for cluster_id in used_ids]
        if len(centres) == k:
            return centres
        centre = _get_centre(centres, _nearest(centres))
        distance = F.hypot(
            F.col("latitude") - centre[0], F.col("longitude") - centre[1]
        )
        cost = F.col("sales") * distance * distance
        highest_cost_df = points.orderBy(F.desc(cost), *COORDINATES).limit(
            k - len(centres)
        )
        new_centres = highest_cost_df.filter(cost > 0).select(*COORDINATES).collect()
        if not new_centres:
            return centres
        centres += sorted(map(list, new_centres))
