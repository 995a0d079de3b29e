"""Physical plan checks that guard query scalability."""

import re

import pytest

from gablecast.plans.catalog import all_queries


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query):
        all_queries()[query](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    ["combo_apply", "holdout_split", "impute_plan", "trend_error_table"],
)
def test_row_wise_queries_avoid_shuffles_joins_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Join|Python|Arrow", plan_of(query))


@pytest.mark.parametrize("query", ["oof_target_encode"])
def test_small_lookups_are_broadcast_without_shuffling_sales(plan_of, query):
    plan = plan_of(query)
    assert "BroadcastHashJoin" in plan
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|hashpartitioning", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("segment_prices")
    assert "GreaterThan(price,-Infinity)" in plan
    assert "percentile" not in plan
    for schema in re.findall(r"ReadSchema: struct<(.*)>", plan):
        assert set(re.findall(r"(\w+):", schema)) <= {
            "outcode",
            "property_type",
            "price",
        }
