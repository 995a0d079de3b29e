"""Ordered running totals that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gablecast.workspace import materialize

# Maximum number of rows to sort in a single task.
ONE_TASK_ROWS = 500_000


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    totals: Mapping[str, str],
    max_rows: int,
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each ``name: column`` in ``totals``.

    ``order_col`` must be unique within each ``by`` group, and no group may exceed ``max_rows``
    rows. Small groups use a plain window. Otherwise the data is range-partitioned evenly,
    regardless of skew, and each partition is offset by the sum of the preceding ones.
    """
    if max_rows <= ONE_TASK_ROWS:
        return _window_totals(df, by, order_col, totals)

    # Range boundaries are sampled, so materialize the result to keep the partition ids stable.
    partitioned_df = df.repartitionByRange(*by, order_col).withColumn(
        "_slice", F.spark_partition_id()
    )
    sliced_df = materialize(partitioned_df, "slices")
    slice_key = [*by, "_slice"]
    subtotals_df = sliced_df.groupBy(*slice_key).agg(
        *(
            F.zeroifnull(F.sum(column)).alias(f"_in_{name}")
            for name, column in totals.items()
        )
    )
    cumulative_df = _window_totals(
        subtotals_df, by, "_slice", {f"_to_{n}": f"_in_{n}" for n in totals}
    )
    joined_df = join_group_stats(
        _window_totals(sliced_df, slice_key, order_col, totals),
        cumulative_df,
        slice_key,
    )
    return joined_df.select(
        *df.columns,
        *(
            F.expr(f"_to_{name} - _in_{name} + zeroifnull({name}) AS {name}")
            for name in totals
        ),
    )


def join_group_stats(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Left-join ``stats_df``, which has at most one row per group, using null-safe equality.

    Spark broadcasts the statistics if they are small at runtime, and splits skewed groups if not.
    """
    join_keys = {name: f"_group_{name}" for name in by}
    conditions = [F.col(name).eqNullSafe(F.col(key)) for name, key in join_keys.items()]
    return df.join(stats_df.withColumnsRenamed(join_keys), conditions, "left").drop(
        *join_keys.values()
    )


def _window_totals(
    df: DataFrame, by: Sequence[str], order_col: str, totals: Mapping[str, str]
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {name: F.sum(column).over(window) for name, column in totals.items()}
    )
