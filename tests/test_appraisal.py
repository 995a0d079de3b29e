"""Test price ranges and price explanations for edge-case homes."""

import math

import numpy as np
import pytest
from gablecast.operators.explanation import explain_prices
from gablecast.operators.hybrid import COMPACT
from gablecast.operators.price_model import PriceRegressor
from gablecast.sources.tables import sold_homes, unpriced_homes
from tests.comparing import to_pandas_by_id
from tests.made_up import create_df, make_sale


def test_contributions_sum_to_residual_for_edge_case_homes(
    spark, small_dir, awkward_dir
):
    members = {"short": COMPACT.override(max_trees=30)}
    model = PriceRegressor(members).fit(sold_homes(spark, small_dir))
    future_df = create_df(spark, [make_sale(-1, sale_year=2100)], "unpriced_homes")
    rows = to_pandas_by_id(
        explain_prices(model, unpriced_homes(spark, awkward_dir).union(future_df))
    )
    assert np.isfinite(rows).all(axis=None) and (rows.other_log == 0).all()
    assert np.allclose(rows.loc[:, "base_log":].sum(axis=1), rows.residual_log)
