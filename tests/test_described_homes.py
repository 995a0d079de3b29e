"""Tests for static address and location features, which are computed once per sale and reused."""

import pandas as pd
import pytest

from gablecast.operators import features
from gablecast.operators.hybrid import COMPACT
from gablecast.sources.tables import training_sales
from tests.comparing import to_pandas_by_id
from tests.made_up import make_sale

SMALL_ENSEMBLE = {
    "short": COMPACT.override(max_trees=12, l1_penalty=0.0, min_leaf_rows=2)
}


def test_precomputing_static_features_does_not_change_output(spark, awkward_dir):
    sales_df = training_sales(spark, awkward_dir)
    model = features.HomeFeatureBuilder().fit(sales_df)
    actual, expected = (
        to_pandas_by_id(model.transform(df))
        for df in (features.add_static_features(sales_df), sales_df)
    )
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)


@pytest.fixture
def stores(monkeypatch):
    """Record every feature DataFrame that is materialized."""
    materialized_dfs = []
    original_materialize = features.materialize

    def materialize_spy(df, *args, **kwargs):
        materialized_dfs.append(df)
        return original_materialize(df, *args, **kwargs)

    monkeypatch.setattr(features, "materialize", materialize_spy)
    return materialized_dfs
