"""Arithmetic combinations of two numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F

from gablecast.functions.numeric import double_sql, finite_sql, quoted

OPERATIONS = ("*", "/", "-", "+")
# Added to every divisor, so that dividing by a zero count gives a large value instead of null.
DIVISOR_EPSILON = 1e-9


def operation_sql(left: str, right: str, op: str) -> str:
    """Build SQL for ``left op right`` on doubles; null unless operands and result are finite."""
    if op not in OPERATIONS:
        raise ValueError(
            f"unknown operation {op!r}; choose from {', '.join(OPERATIONS)}"
        )
    if op == "/":
        # An infinite divisor is the only non-finite input that gives a finite result.
        return finite_sql(
            f"try_divide({left}, {finite_sql(right)} + {double_sql(DIVISOR_EPSILON)})"
        )
    return finite_sql(f"({left} {op} {right})")


@dataclass(frozen=True)
class Combination:
    """An interaction feature computed as ``left_col op right_col``."""

    left_col: str
    right_col: str
    op: str

    @property
    def name(self) -> str:
        return f"{self.left_col}_{self.op}_{self.right_col}"

    def column(self) -> Column:
        left, right = (
            f"double({quoted(name)})" for name in (self.left_col, self.right_col)
        )
        return F.expr(operation_sql(left, right, self.op))


def all_combinations(columns: Sequence[str]) -> list[Combination]:
    """Pair each column with itself and every later column for each operation, except ``a - a``."""
    return [
        Combination(left, right, op)
        for left, right in combinations_with_replacement(columns, 2)
        for op in OPERATIONS
        if (left, op) != (right, "-")
    ]
