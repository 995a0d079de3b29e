"""Tests for deriving the bins of encoded string columns from lookup tables instead of rows."""

from dataclasses import replace

import numpy as np
import pytest

from gablecast.operators.boosting.edges import MAX_CELLS, ValueCounts
from gablecast.operators.boosting.training import _CodedTable
from gablecast.operators.hybrid import COMPACT, PreparedTraining
from gablecast.operators.splits import out_of_fold_scopes


@pytest.mark.parametrize("count", [0, 50, 3 * MAX_CELLS])
def test_weighted_value_counts_match_expanded_rows(count):
    rng = np.random.default_rng(count)
    values = np.append(rng.normal(size=count).round(4), [np.nan, 0.0, -0.0])
    repeats = rng.integers(0, 4, len(values))
    actual = ValueCounts.of_repeated(values, repeats)
    expected = ValueCounts.of(values.repeat(repeats))
    assert np.array_equal(actual.bounds(), expected.bounds())
    assert np.array_equal(actual.counts, expected.counts)


@pytest.mark.parametrize("unpriced", [0, 40])
def test_bin_edges_match_encoded_rows_without_lookup_join(spark, unpriced):
    sales_df = spark.range(300).selectExpr(
        "id AS sale_id",
        "int(id % 2) AS fold",
        "2020 AS sale_year",
        "int(1 + id % 12) AS sale_month",
        "if(id % 7 = 0, NULL, string(int(300 / (id + 1)))) AS street",
        "string(id % 3) AS tenure",
        "string(NULL) AS outcode",
        f"if(id < {unpriced}, NULL, 1e5 + id * id) AS price",
    )
    scopes = out_of_fold_scopes(2)
    hybrid_specs = [
        (scope, COMPACT.override(max_bins=bins))
        for scope in scopes
        for bins in (4, 127)
    ]
    _, train_df, tasks = PreparedTraining.of(sales_df, scopes)._with_trends(
        hybrid_specs
    )
    actual = _CodedTable.of(train_df, tasks)
    expected = _CodedTable.of(train_df, [replace(task, census=None) for task in tasks])
    assert (actual.row_count, actual.origins) == (300, expected.origins)
    assert list(map(list, actual.coding.cuts)) == list(map(list, expected.coding.cuts))
    if not unpriced:
        assert train_df.inputFiles() and not tasks[0].census.rows.inputFiles()
