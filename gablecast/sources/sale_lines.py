"""Validation of raw CSV lines against the sale schema.

Spark's CSV reader repairs broken quoting and accepts numbers such as ``1d`` or `` 7``. Input files
need stricter validation, so their lines are checked with regular expressions instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from gablecast.schemas import (
    FIRST_YEAR,
    LAST_YEAR,
    LINE_SCHEMA,
    NULL_TOKENS,
    SALE_COLUMNS,
    SALE_SCHEMA,
)
from gablecast.sources.outputs import publish

VALIDATED_SCHEMA = StructType(
    [*LINE_SCHEMA, *SALE_SCHEMA, StructField("outcome", StringType())]
)
REJECTION_REASONS = ("shape", "number", "required")
OUTCOMES = ("accepted", "skipped", *REJECTION_REASONS)

# Possessive quantifiers avoid backtracking, so a line of any length is matched in a single pass.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_PLAIN_TEXT = r'[^,"]*+'
_ANY_FIELD = f'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_INTEGER = "-?[0-9]++"
_DOUBLE = r"-?(?:[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|inf)"
# Captures the next field of a well-formed line, excluding its enclosing quotes and delimiter.
_NEXT_TEXT = f'"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?,'


def _line_pattern(field_patterns: Iterable[str]) -> str:
    return rf"\A{','.join(field_patterns)}\z"


def _typed_field_pattern(field: StructField) -> str:
    """Return a regex that matches a null token or a value of the field's data type."""
    if not isinstance(field.dataType, NumericType):
        return _ANY_FIELD
    number_pattern = _INTEGER if isinstance(field.dataType, IntegralType) else _DOUBLE
    value_pattern = "|".join([number_pattern, *NULL_TOKENS])
    return f'(?:{value_pattern}|"(?:{value_pattern})")'


def _parse_field(index: int, field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return F.expr(f"try_cast(texts[{index}] AS {field.dataType.simpleString()})")
    return F.replace(F.get("texts", index), F.lit('""'), F.lit('"'))


def _has_numeric_overflow() -> Column:
    cast_failures = (
        f"({field.name} IS NULL AND texts[{i}] IS NOT NULL)"
        for i, field in enumerate(SALE_SCHEMA)
        if isinstance(field.dataType, IntegralType)
    )
    return F.expr(" OR ".join(cast_failures))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into typed sale columns and an ``outcome``, in batch or streaming.

    Empty lines and headers are ``skipped``. A line is rejected with the first reason that applies:
    ``shape`` (broken quoting or wrong field count), ``number`` (malformed numeric value) or
    ``required`` (missing ID, or missing or invalid month or year). All others are ``accepted``.
    """
    line = F.col("raw_line")
    has_valid_types = line.rlike(_line_pattern(map(_typed_field_pattern, SALE_SCHEMA)))
    is_well_formed = line.rlike(_line_pattern(_ANY_FIELD for _ in SALE_SCHEMA))
    tokens = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_TEXT), 1)
    values = F.transform(tokens, lambda token: F.when(~token.isin(*NULL_TOKENS), token))
    has_required_fields = (
        F.isnotnull("sale_id")
        & F.col("sale_month").between(1, 12)
        & F.col("sale_year").between(FIRST_YEAR, LAST_YEAR)
    )
    outcome = (
        F.when((line == "") | line.startswith(f"{SALE_COLUMNS[0]},"), "skipped")
        .when(F.isnull("texts"), F.when(is_well_formed, "number").otherwise("shape"))
        .when(_has_numeric_overflow(), "number")
        .when(has_required_fields, "accepted")
        .otherwise("required")
    )
    return (
        lines.withColumn("texts", F.when(has_valid_types, values))
        .withColumns(
            {field.name: _parse_field(i, field) for i, field in enumerate(SALE_SCHEMA)}
        )
        .withColumn("outcome", outcome)
        .drop("texts")
    )


def write_validated_lines(validated_df: DataFrame, location: str) -> str:
    """Publish validated lines in one pass, partitioned by outcome, and return the output path.

    Accepted lines keep their typed columns; all other lines keep their raw text.
    """
    is_accepted = F.col("outcome") == "accepted"
    output_cols = {name: F.when(is_accepted, F.col(name)) for name in SALE_COLUMNS}
    output_cols["raw_line"] = F.when(~is_accepted, F.col("raw_line"))
    writer = validated_df.withColumns(output_cols).write.partitionBy("outcome")
    return publish(validated_df.sparkSession, location, writer.parquet)


def accepted_sales(validated_df: DataFrame) -> DataFrame:
    """Return the accepted sales with their source file names."""
    return validated_df.filter(F.col("outcome") == "accepted").select(
        "file_name", *SALE_COLUMNS
    )


def quarantine(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location, raw text and rejection ``reason``."""
    return validated_df.filter(F.col("outcome").isin(*REJECTION_REASONS)).select(
        "line_id", "file_name", "line_no", "raw_line", F.col("outcome").alias("reason")
    )


def count_lines_by_file(validated_df: DataFrame) -> DataFrame:
    """Count the lines in each file, in total and by outcome."""
    counts = (
        F.count_if(F.col("outcome") == name).alias(f"{name}_count") for name in OUTCOMES
    )
    return validated_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"), *counts
    )
