"""Helpers for reading tables without Spark and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gablecast.plans.expected import expected_sql
from gablecast.sources.tables import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        return pa.table(conn.sql(sql))


def read_finite_table(data_dir: str, table: str) -> pd.DataFrame:
    """Read a table indexed by ``sale_id``, replacing infinite values with NaN."""
    pdf = pd.read_parquet(Path(data_dir) / f"{table}.parquet").set_index("sale_id")
    return pdf.mask(pdf.isin([np.inf, -np.inf]))


def read_usable_sales(data_dir: str) -> pd.DataFrame:
    """Read the sold homes that have a finite, non-negative price."""
    return read_finite_table(data_dir, "sold_homes").query("price >= 0")


def yearly_median_error(data_dir: str) -> float:
    """Return the mean absolute error of a baseline that predicts each year's median price."""
    sales = read_usable_sales(data_dir)
    return abs(
        sales.groupby("sale_year").price.transform("median") - sales.price
    ).mean()


def to_pandas_by_id(df: DataFrame) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by ``sale_id``."""
    return df.toArrow().to_pandas().set_index("sale_id").sort_index()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.5e}" for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def assert_matches_expected_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the result of the query's reference SQL."""
    assert_same_rows(actual, run_sql(data_dir, expected_sql(query)))


def find_latest_output_folder(location: Path) -> Path:
    """Find the latest published version of an output, as a non-Spark consumer would."""
    return max(location.glob("version-*/_PUBLISHED")).parent


def read_output(location: Path) -> pd.DataFrame:
    return pd.read_parquet(find_latest_output_folder(location))
