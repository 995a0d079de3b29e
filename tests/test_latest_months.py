"""Tests for the time-based holdout of the latest months."""

import re

import pytest

from gablecast.operators.features import in_latest_months
from gablecast.sources.tables import sold_homes
from tests.made_up import make_sale, write_tables


@pytest.mark.parametrize(("count", "months"), [(36, 12), (29, 12), (25, 1), (5, 12)])
def test_latest_months_filter_is_pushed_down_to_file_scan(
    spark, tmp_path, capsys, count, months
):
    rows = [
        make_sale(n, sale_year=2000 + n // 12, sale_month=1 + n % 12)
        for n in range(count)
    ]
    sales_df = sold_homes(spark, write_tables(tmp_path, sold_homes=rows))
    is_recent = in_latest_months(sales_df, months)
    ids = list(range(count))
    for predicate, expected in (is_recent, ids[-months:]), (~is_recent, ids[:-months]):
        assert (
            sorted(row.sale_id for row in sales_df.filter(predicate).collect())
            == expected
        )
        sales_df.filter(predicate).explain("formatted")
        assert re.search(r"PushedFilters: .*\(sale_year,\d+\)", capsys.readouterr().out)
