"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from gablecast.cli import main
from tests.comparing import read_output

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "How far above or below the market's log-price trend" in capsys.readouterr().out
    )


def test_runs_query_by_name(small_dir, tmp_path):
    main(["query", "price_skew", "--data", small_dir, "--output", f"{tmp_path}/skew"])
    assert set(read_output(tmp_path / "skew").price_scale) == {"raw", "log"}


def test_trained_model_scores_homes(small_dir, tmp_path):
    model_args = ["--model", f"{tmp_path}/model"]
    main(
        [
            "train",
            "--sales",
            f"{small_dir}/sold_homes.parquet",
            *model_args,
            "--set",
            "max_trees=2",
        ]
    )
    homes_args = ["--homes", f"{small_dir}/unpriced_homes.parquet"]
    main(["score", *homes_args, *model_args, "--output", f"{tmp_path}/prices"])
    assert (read_output(tmp_path / "prices").prediction > 0).sum() == 200


def test_map_view_filters_stored_error_map(small_dir, tmp_path):
    sales_args = ["--sales", f"{small_dir}/sold_homes.parquet"]
    main(
        ["error-map", *sales_args, "--sample", "800", "--output", f"{tmp_path}/errors"]
    )
    view_args = ["--errors", f"{tmp_path}/errors", "--types", "Flat"]
    main(["map-view", *view_args, "--output", f"{tmp_path}/view"])
    errors, view = (read_output(tmp_path / name) for name in ("errors", "view"))
    assert 195 <= len(errors) <= 200
    assert set(view.sale_id) == set(errors.sale_id[errors.property_type == "Flat"])


def test_explore_writes_reports(small_dir, tmp_path):
    main(
        [
            "explore",
            "--sales",
            f"{small_dir}/sold_homes.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    row_counts = {
        report.name: len(read_output(report)) for report in tmp_path.iterdir()
    }
    assert (
        len(row_counts) == 6
        and all(row_counts.values())
        and row_counts["histogram"] == 100
    )
