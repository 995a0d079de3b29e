"""Helpers for handling missing and non-finite numbers and for selecting columns by type."""

import json
from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float) -> str:
    """Format a number as an SQL double with full precision."""
    return f"double('{float(value)!r}')"


def constant(value: Any, data_type: str) -> Column:
    """Build a nested literal of any size, sent to Spark as one JSON string, not per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def finite_sql(expression: str) -> str:
    """Wrap an SQL expression so that NaN and infinities become null."""
    return f"CASE WHEN abs({expression}) < double('inf') THEN {expression} END"


def finite(name: str) -> Column:
    """Return the column with NaN and infinities replaced by null."""
    return F.expr(finite_sql(quoted(name)))


def is_finite(*names: str) -> Column:
    """Check that all the columns are finite, using range comparisons for predicate pushdown."""
    predicates = (
        f"{name} > double('-inf') AND {name} < double('inf')"
        for name in map(quoted, names)
    )
    return F.expr(" AND ".join(predicates))


def _columns_of_type(
    df: DataFrame, data_types: type | tuple, skip: Collection[str]
) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_types) and f.name not in skip
    ]


def numeric_columns(df: DataFrame, skip: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return _columns_of_type(df, NumericType, skip)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the floating-point column names in schema order."""
    return _columns_of_type(df, (DoubleType, FloatType), ())


def text_columns(df: DataFrame, skip: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return _columns_of_type(df, StringType, skip)


def finite_or_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns({name: finite(name) for name in floating_columns(df)})


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, such as the components of a prediction."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def array_mean(values: Column) -> Column:
    """Return the arithmetic mean of a non-empty array of doubles."""
    return array_sum(values) / F.size(values)
