"""Calendar features: polynomial trend, month-of-year indicators and quarterly Fourier terms."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.functions.dates import date_literal, months_apart
from gablecast.schemas import FIRST_YEAR, LAST_YEAR

TREND_ORDER = 12
QUARTERLY_FOURIER_ORDER = 4

# SQL expression for each term, in order. ``t`` is the 1-based month index; ``phase`` is the
# fraction of the calendar quarter's days elapsed at the start of the month.
TERMS: Mapping[str, str] = {
    "const": "1D",
    **{f"trend_{power}": f"pow(t, {power})" for power in range(1, TREND_ORDER + 1)},
    **{
        f"season_{month}": f"double(pmod(t - 1, 12) = {month - 1})"
        for month in range(2, 13)
    },
    **{
        f"{func}_{harmonic}": f"{func}(2 * pi() * {harmonic} * phase)"
        for harmonic in range(1, QUARTERLY_FOURIER_ORDER + 1)
        for func in ("sin", "cos")
    },
}


def calendar_table(spark: SparkSession, first_month: date | None) -> DataFrame:
    """Build a table of ``month_start`` and all calendar terms for every supported sale month.

    ``t`` is 1 at ``first_month`` and increments every month, including months without sales.
    """
    months = spark.range(12 * (LAST_YEAR - FIRST_YEAR + 1), numPartitions=1).selectExpr(
        f"add_months(DATE '{FIRST_YEAR}-01-01', int(id)) AS month_start"
    )
    quarter = F.trunc("month_start", "quarter")
    time_columns = {
        "t": months_apart("month_start", date_literal(first_month)) + 1,
        "phase": F.datediff("month_start", quarter)
        / F.datediff(F.add_months(quarter, 3), quarter),
    }
    terms = (f"{sql} AS {name}" for name, sql in TERMS.items())
    return months.withColumns(time_columns).selectExpr("month_start", *terms)


def join_calendar(
    df: DataFrame, first_month: date | None, columns: Mapping[str, Column]
) -> DataFrame:
    """Left join columns derived from the calendar terms to ``df`` on ``month_start``.

    Each expression is computed once per month. The calendar has a fixed size, so it is broadcast.
    """
    calendar = calendar_table(df.sparkSession, first_month).withColumns(dict(columns))
    return df.join(
        F.broadcast(calendar.select("month_start", *columns)), "month_start", "left"
    )
