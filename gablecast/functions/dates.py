"""Date and numeric representations of the sale month."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start() -> Column:
    """Return the first day of the month given by ``sale_year`` and ``sale_month``."""
    return F.make_date("sale_year", "sale_month", F.lit(1))


def days_since(origin: date | None) -> Column:
    """Return the days from ``origin`` to the start of the sale month; null without an origin."""
    return F.datediff(month_start(), date_literal(origin))


def epoch_days() -> Column:
    """Return the start of the sale month in Unix epoch days, for linear fits with any origin."""
    return F.unix_date(month_start())


def date_literal(day: date | None) -> Column:
    """Build a date literal, passed as a string to avoid time zone shifts."""
    return F.lit(day and day.isoformat()).cast("date")


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Return the number of whole calendar months between two month-start dates."""
    return F.months_between(end, start).cast("int")
