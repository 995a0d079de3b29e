"""Tests for batched multi-start k-means against individual MLlib runs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from gablecast.operators import lloyd


def test_multi_start_kmeans_shares_scans_and_matches_mllib(spark, monkeypatch):
    rng = np.random.default_rng(8)
    runs_per_scan = []
    original_scan = lloyd._scan
    monkeypatch.setattr(
        lloyd,
        "_scan",
        lambda *args: runs_per_scan.append(len(args[2])) or original_scan(*args),
    )
    x, y = rng.normal([[51.5], [0]], 0.02, (2, 9000))
    arrow_table = pa.table({"x": x, "y": y, "weight": rng.integers(1, 5, 9000)})
    points_df = spark.createDataFrame(arrow_table).repartition(2, "x").checkpoint()
    vectors_df = points_df.withColumn("features", array_to_vector(F.array("x", "y")))
    estimators = [KMeans(k=k, seed=k, weightCol="weight") for k in (3, 20)]
    initial_centroids = [
        kmeans.fit(vectors_df, {kmeans.maxIter: 0}).clusterCenters()
        for kmeans in estimators
    ]
    for kmeans, (cost, centroids) in zip(
        estimators, lloyd.run_kmeans(points_df, initial_centroids), strict=True
    ):
        expected = kmeans.fit(vectors_df)
        assert np.allclose(centroids, expected.clusterCenters(), rtol=0, atol=1e-11)
        assert cost == pytest.approx(expected.summary.trainingCost, rel=1e-9)
    assert runs_per_scan[0] == 2 and len(runs_per_scan) <= lloyd.MAX_ITERATIONS
