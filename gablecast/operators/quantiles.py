"""Exact, linearly interpolated quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
instead counts a group's values in a bounded number of ranges. The counts identify the few ranges
that contain the target ranks, and only those are split further until each holds a single value.
Only counts are shuffled, so skewed groups add no extra cost.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gablecast.functions.numeric import is_finite, quoted
from gablecast.operators.ranking import join_group_stats
from gablecast.workspace import materialize

HALF = Fraction(1, 2)

# A group or range with at most this many rows is split directly into its distinct values.
SORTED_ROWS = 500_000
# A larger range is split into this many equal-width subranges.
PARTS_PER_RANGE = 4096

# The initial ranges are log-scale buckets about 1.6% wide. No double's logarithm is below -750.
_MAGNITUDE_BUCKET_SQL = (
    "zeroifnull(int(signum(value) * floor(64 * (750 + ln(abs(value))))))"
)


def quantiles(
    rows: DataFrame,
    column: str,
    by: Sequence[str],
    probabilities: Mapping[str, Fraction],
    max_rows: float | None = None,
) -> DataFrame:
    """Compute ``value_count``, ``value_mean`` and the named quantiles of finite values per group.

    Null keys form their own group. ``max_rows`` is an optional upper bound on the group size. It
    only affects the query plan, never the result.
    """
    values_df = rows.filter(is_finite(column)).selectExpr(
        *map(quoted, by), f"double({quoted(column)}) AS value"
    )
    max_rows = _row_bound(values_df) if max_rows is None else max_rows
    if max_rows <= SORTED_ROWS:
        ranges_df = _initial_ranges(values_df, by, "value")
    else:
        ranges_df = _refine_ranges(values_df, by, probabilities.values())
    return ranges_df.groupBy(*by).agg(
        F.max("value_count").alias("value_count"),
        F.max("value_mean").alias("value_mean"),
        *(
            _interpolate_quantile(prob).alias(name)
            for name, prob in probabilities.items()
        ),
    )


def column_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Compute each column's quantiles in shared passes, omitting columns with no finite values."""
    stack_args = ", ".join(
        f"{idx}, double({quoted(name)})" for idx, name in enumerate(columns)
    )
    unpivoted_df = rows.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (place, cell)"
    )
    named_probs = {f"share_{idx}": prob for idx, prob in enumerate(probabilities)}
    result_df = quantiles(
        unpivoted_df, "cell", ["place"], named_probs, max_rows=_row_bound(rows)
    )
    return {
        columns[row.place]: [row[name] for name in named_probs]
        for row in result_df.collect()
    }


def medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the median of each column that has a finite value."""
    return {
        name: values[0]
        for name, values in column_quantiles(rows, columns, [HALF]).items()
    }


def _row_bound(rows: DataFrame) -> float:
    """Return ``SORTED_ROWS``, or infinity if the table has more rows, without a full count."""
    return math.inf if rows.select().offset(SORTED_ROWS).take(1) else SORTED_ROWS


def _aggregate_ranges(
    values_df: DataFrame, by: Sequence[str], bucket_sql: str, *extra_aggs: Column
) -> DataFrame:
    """Compute each bucket's ``low``, ``high`` and ``size``, and the ``rank`` of its last row."""
    window = (
        Window.partitionBy(*by).orderBy("low").rowsBetween(Window.unboundedPreceding, 0)
    )
    range_aggs = map(
        F.expr, ("min(value) AS low", "max(value) AS high", "count(*) AS size")
    )
    ranges_df = values_df.groupBy(*by, F.expr(f"{bucket_sql} AS part")).agg(
        *range_aggs, *extra_aggs
    )
    return ranges_df.withColumn("rank", F.sum("size").over(window)).drop("part")


def _initial_ranges(
    values_df: DataFrame, by: Sequence[str], bucket_sql: str
) -> DataFrame:
    window = Window.partitionBy(*by)
    count = F.sum("size").over(window)
    group_stats = {
        "value_count": count,
        "value_mean": F.sum("total").over(window) / count,
    }
    ranges_df = _aggregate_ranges(
        values_df, by, bucket_sql, F.expr("sum(value) AS total")
    )
    return ranges_df.withColumns(group_stats).drop("total")


def _refine_ranges(
    values_df: DataFrame, by: Sequence[str], probabilities: Collection[Fraction]
) -> DataFrame:
    """Split the ranges that cover the target ranks until each holds a single value."""
    has_target_rank = " OR ".join(
        f"rank - {_lower_index_sql(prob)} BETWEEN 1 AND size + 1"
        for prob in probabilities
    )
    ranges_df = _initial_ranges(values_df, by, _MAGNITUDE_BUCKET_SQL)
    while True:
        candidates_df = materialize(ranges_df.filter(has_target_rank), "ranges")
        [max_size] = candidates_df.filter("low < high").agg(F.max("size")).first()
        if max_size is None:
            return candidates_df
        if max_size <= SORTED_ROWS:
            return _split_ranges(candidates_df, values_df, by, "value")
        equal_width_sql = f"int({PARTS_PER_RANGE} * ((value - start) / (end - start)))"
        ranges_df = _split_ranges(candidates_df, values_df, by, equal_width_sql)


def _split_ranges(
    ranges_df: DataFrame, values_df: DataFrame, by: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Replace each range that has multiple distinct values with its subranges, in one more pass."""
    renames = {"low": "start", "high": "end"}
    parents_df = ranges_df.filter("low < high").withColumnsRenamed(renames)
    in_range_df = join_group_stats(values_df, parents_df, by).filter(
        "value BETWEEN start AND end"
    )
    group_stats = (F.max(name).alias(name) for name in ("value_count", "value_mean"))
    subranges_df = _aggregate_ranges(
        in_range_df,
        [*by, "start"],
        bucket_sql,
        F.expr("max(rank - size) AS before"),
        *group_stats,
    )
    ranked_df = subranges_df.withColumn("rank", F.expr("before + rank")).drop(
        "start", "before"
    )
    return ranked_df.unionByName(ranges_df.filter("low = high"))


def _lower_index_sql(prob: Fraction) -> str:
    """Return SQL for the zero-based index of the value at or just below a quantile."""
    return f"({prob.numerator} * (value_count - 1) div {prob.denominator})"


def _interpolate_quantile(prob: Fraction) -> Column:
    """Interpolate a quantile. Integer index arithmetic keeps it exact when it falls on a value."""
    lower = f"min(low) FILTER (WHERE rank > {_lower_index_sql(prob)})"
    upper = f"coalesce(min(low) FILTER (WHERE rank > {_lower_index_sql(prob)} + 1), {lower})"
    remainder = f"max({prob.numerator} * (value_count - 1) % {prob.denominator})"
    return F.expr(f"{lower} + {remainder} / {prob.denominator} * ({upper} - {lower})")
