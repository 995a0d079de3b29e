"""Streaming results are correct regardless of batching, arrival order and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from gablecast.operators.hybrid import COMPACT
from gablecast.operators.price_model import PriceRegressor
from gablecast.sources.tables import sold_homes, stream_table, unpriced_homes
from gablecast.streaming.category_means import StreamingCategoryMeans
from gablecast.streaming.intake import FileIngestion
from gablecast.streaming.monthly_prices import MonthlyPrices
from gablecast.streaming.scoring import HomeScoring
from gablecast.streaming.upsert import SaleUpsert
from tests.comparing import assert_matches_expected_sql, to_pandas_by_id
from tests.made_up import create_df, make_notice, make_sale, write_rows


@pytest.fixture
def bumpy_run(spark, awkward_dir, tmp_path):
    """Stream shuffled rows in three micro-batches; crash and resume after writing the second."""

    def run_with_restart(make_job, table):
        rows = pq.read_table(Path(awkward_dir) / f"{table}.parquet").to_pylist()
        random.Random(1).shuffle(rows)

        def stage_batch(index):
            write_rows(
                tmp_path / f"{table}.parquet" / f"{index}.parquet",
                table,
                rows[index::3],
            )
            return stream_table(spark, str(tmp_path), table, files_per_batch=1)

        failing_job = make_job(f"{tmp_path}/job")
        original_process = failing_job.process

        def process_and_crash(batch_df, batch_id):
            original_process(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

        failing_job.process = process_and_crash
        stage_batch(0)
        with pytest.raises(StreamingQueryException, match="power cut"):
            failing_job.catch_up(stage_batch(1))
        resumed_job = make_job(f"{tmp_path}/job")
        resumed_job.catch_up(stage_batch(2))
        return resumed_job

    return run_with_restart


def test_file_ingestion(spark, awkward_dir, bumpy_run):
    job = bumpy_run(lambda job_dir: FileIngestion(spark, job_dir), "sale_csv_lines")
    assert_matches_expected_sql(job.result(), "stream_file_intake", awkward_dir)
    assert_matches_expected_sql(job.accepted(), "ingest_sale_files", awkward_dir)
    assert_matches_expected_sql(job.quarantine(), "quarantined_sale_lines", awkward_dir)


def test_sale_upsert(spark, awkward_dir, bumpy_run):
    job = bumpy_run(lambda job_dir: SaleUpsert(spark, job_dir), "sale_feed")
    assert_matches_expected_sql(job.result(), "stream_sale_upsert", awkward_dir)


def test_monthly_prices(spark, awkward_dir, bumpy_run):
    job = bumpy_run(lambda job_dir: MonthlyPrices(spark, job_dir), "sold_homes")
    assert_matches_expected_sql(job.result(), "stream_monthly_prices", awkward_dir)


def test_category_means(spark, awkward_dir, bumpy_run):
    sales = sold_homes(spark, awkward_dir)
    job = bumpy_run(
        lambda job_dir: StreamingCategoryMeans(spark, job_dir, sales), "sale_feed"
    )
    assert_matches_expected_sql(job.result(), "stream_category_means", awkward_dir)


def test_home_scoring(spark, awkward_dir, bumpy_run, tmp_path):
    regressor = PriceRegressor({"compact": COMPACT.override(max_trees=3)})
    model = regressor.fit(sold_homes(spark, awkward_dir))
    model_dir = f"{tmp_path}/model"
    model.save(model_dir)
    job = bumpy_run(
        lambda job_dir: HomeScoring(spark, job_dir, model_dir), "unpriced_homes"
    )
    batch_result = to_pandas_by_id(model.transform(unpriced_homes(spark, awkward_dir)))
    assert to_pandas_by_id(job.result()).prediction.equals(batch_result.prediction)


def test_corrected_outlier_is_fully_retracted_from_category_means(spark, tmp_path):
    job = StreamingCategoryMeans(
        spark, f"{tmp_path}/job", create_df(spark, [make_sale(1, price=100.25)])
    )
    notices = [
        make_notice(1, 0, 2, price=1e40, tenure="Mistyped"),
        make_notice(2, 1, 2, price=200.25),
    ]
    for batch_id, notice in enumerate(notices):
        write_rows(
            tmp_path / "sale_feed.parquet" / f"{batch_id}.parquet",
            "sale_feed",
            [notice],
        )
        lookup_df = job.catch_up(stream_table(spark, str(tmp_path), "sale_feed"))
    tenures = lookup_df.where("feature = 'tenure'").collect()
    assert tenures == [("tenure", "Leasehold", 2, 150.25, 150.25)]


def test_empty_stream_returns_empty_result(spark, tmp_path):
    (tmp_path / "sale_csv_lines.parquet").mkdir()
    stream = stream_table(spark, str(tmp_path), "sale_csv_lines")
    assert FileIngestion(spark, f"{tmp_path}/job").catch_up(stream).isEmpty()
