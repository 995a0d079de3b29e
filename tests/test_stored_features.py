"""Parquet layout of the materialized features read by every training pass."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gablecast.operators import features
from tests.made_up import create_df, make_sale


def test_feature_files_respect_row_limit_with_skewed_partitions(spark, monkeypatch):
    monkeypatch.setattr(features, "ROWS_PER_FILE", 40)
    sales = create_df(spark, [make_sale(sale_id) for sale_id in range(100)])
    skewed_df = sales.repartition(spark.sparkContext.defaultParallelism, "sale_year")
    _, features_df = features.HomeFeatureBuilder().fit_transform(skewed_df)
    counts_df = (
        features_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert sorted(count for _, count in counts_df.collect()) == [20, 40, 40]


def test_coordinate_and_distance_columns_are_not_dictionary_encoded(spark):
    sales = create_df(
        spark,
        [make_sale(sale_id, latitude=51.5, longitude=0.1) for sale_id in range(400)],
    )
    _, features_df = features.HomeFeatureBuilder().fit_transform(sales)
    chunks = (
        pq.read_metadata(features_df.inputFiles()[0]).row_group(0).to_dict()["columns"]
    )
    dict_encoded = {
        chunk["path_in_schema"] for chunk in chunks if chunk["has_dictionary_page"]
    }
    assert (
        "street_type" in dict_encoded
        and not {"latitude", "dist_to_heathrow"} & dict_encoded
    )
