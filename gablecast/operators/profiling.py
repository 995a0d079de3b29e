"""Data profiling before training: missing values, categories and correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablecast.functions.numeric import constant, floating_columns, is_finite, quoted
from gablecast.functions.statistics import correlation, deviation
from gablecast.operators.lookups import categories
from gablecast.sources.tables import create_small_df

# HyperLogLog sketches with 2**14 registers estimate cardinality with a standard error below 1%.
_SKETCH_BITS = 14


def count_invalid_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, NaN and infinite values in each column in a single pass."""
    float_cols = floating_columns(df)

    def counts_sql(name: str) -> str:
        value_sql = quoted(name) if name in float_cols else "0D"
        return (
            f"struct(count(*) AS row_count, count_if({quoted(name)} IS NULL) AS null_count,"
            f" count_if(isnan({value_sql})) AS nan_count,"
            f" count_if(abs({value_sql}) = double('inf')) AS infinite_count)"
        )

    profile_df = _aggregate_and_unpivot(
        df, "column_name", {name: counts_sql(name) for name in columns}
    )
    return profile_df.withColumn(
        "has_invalid", F.expr("null_count + nan_count + infinite_count > 0")
    )


def estimate_cardinality(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's exact non-null count and approximate distinct count."""

    def stats_sql(name: str) -> str:
        # Hash the values first because the sketch ignores empty strings.
        hashed = f"CASE WHEN {name} IS NOT NULL THEN xxhash64({name}) END"
        estimate = f"hll_sketch_estimate(hll_sketch_agg({hashed}, {_SKETCH_BITS}))"
        return f"struct(count({name}) AS filled_count, {estimate} AS distinct_estimate)"

    return _aggregate_and_unpivot(
        df, "feature", {name: stats_sql(quoted(name)) for name in features}
    )


def category_counts(combined_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the ``train`` and ``test`` rows per feature and category, including null."""
    counts = (
        F.expr(f"count_if(dataset = '{name}') AS {name}_count")
        for name in ("train", "test")
    )
    return (
        categories(combined_df, features, ["dataset"])
        .groupBy("feature", "category")
        .agg(*counts)
    )


def count_unseen_categories(
    combined_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """For each feature, count the test rows whose category is null or unseen in training."""
    is_unseen = "category IS NOT NULL AND train_count = 0"

    def stats_sql(name: str) -> str:
        def row_count_sql(condition: str) -> str:
            return f"zeroifnull(sum(test_count) FILTER (WHERE feature = '{name}' AND {condition}))"

        return (
            f"struct({row_count_sql('true')} AS test_count,"
            f" {row_count_sql('category IS NULL')} AS null_count,"
            f" {row_count_sql(is_unseen)} AS unseen_count,"
            f" count_if(feature = '{name}' AND {is_unseen}) AS unseen_values)"
        )

    counts_df = category_counts(combined_df, features)
    report_df = _aggregate_and_unpivot(
        counts_df, "feature", {name: stats_sql(name) for name in features}
    )
    return report_df.selectExpr(
        "*", "try_divide(null_count + unseen_count, test_count) AS fallback_share"
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute means, stddevs and correlation per column pair, over rows where both are finite."""
    pairs = list(combinations(columns, 2))
    stack_args = ", ".join(
        f"{pair_id}, double({quoted(left)}), double({quoted(right)})"
        for pair_id, (left, right) in enumerate(pairs)
    )
    stats_df = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
        .filter(is_finite("x", "y"))
        .groupBy("pair")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("x").alias("left_mean"),
            F.avg("y").alias("right_mean"),
            deviation("x").alias("left_sd"),
            deviation("y").alias("right_sd"),
            F.zeroifnull(correlation("x", "y")).alias("correlation"),
        )
    )
    pair_rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pairs_df = create_small_df(
        df.sparkSession, pair_rows, "pair int, left_col string, right_col string"
    )
    return (
        pairs_df.join(F.broadcast(stats_df), "pair", "left")
        .fillna({"row_count": 0})
        .drop("pair")
    )


def _aggregate_and_unpivot(
    df: DataFrame, key_col: str, agg_exprs: dict[str, str]
) -> DataFrame:
    """Aggregate once and unpivot to one row per named struct, even if the input is empty."""
    aggregated_df = df.selectExpr(f"array({', '.join(agg_exprs.values())}) AS figures")
    stats_map = F.map_from_arrays(constant(list(agg_exprs), "array<string>"), "figures")
    return aggregated_df.select(F.explode(stats_map).alias(key_col, "row")).select(
        key_col, "row.*"
    )
