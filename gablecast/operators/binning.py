"""Equal-width and quantile binning. A value on an edge falls in the lower bin."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablecast.functions.numeric import double_sql, finite, quoted
from gablecast.operators.quantiles import column_quantiles
from gablecast.operators.splits import ALL_ROWS, Scope
from gablecast.operators.stages import Fitted, Learner
from gablecast.schemas import COORDINATES

# Fraction of the range by which the lowest bin extends below the training minimum.
_MARGIN = 0.001


@dataclass(frozen=True)
class Edges:
    """Ascending bin edges for column ``source``, including both outer edges; empty if unknown."""

    source: str
    edges: Sequence[float]

    def bin_number(self) -> Column:
        """Return the zero-based bin index, or null for out-of-range values."""
        if not self.edges:
            return F.lit(None).cast("int")
        value = quoted(self.source)
        lowest_edge, *upper_edges = map(double_sql, self.edges)
        cases = " ".join(
            f"WHEN {value} <= {edge} THEN {i}" for i, edge in enumerate(upper_edges)
        )
        return F.expr(f"CASE WHEN {value} < {lowest_edge} THEN NULL {cases} END")


@dataclass
class Bins(Fitted):
    """Adds a bin index column for each entry in ``columns``."""

    columns: dict[str, Edges]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name: e.bin_number() for name, e in self.columns.items()}
        )


@dataclass
class EqualWidthBinner(Learner):
    """Fits equal-width bins over the range of finite training values, output as ``<column>_bin``."""

    columns: Sequence[str] = COORDINATES
    bins: int = 10
    scopes: Sequence[Scope] = ALL_ROWS

    def _fit(self, dataset: DataFrame) -> Bins:
        scoped_columns = [
            (name, scope) for name in self.columns for scope in self.scopes
        ]
        values = [scope.only(finite(name)) for name, scope in scoped_columns]
        ranges = dataset.agg(
            *(F.array(F.min(value), F.max(value)) for value in values)
        ).first()
        return Bins(
            {
                scope.column(f"{name}_bin"): Edges(name, self._edges(*min_max))
                for (name, scope), min_max in zip(scoped_columns, ranges)
            }
        )

    def _edges(self, low: float | None, high: float | None) -> list[float]:
        if low is None:
            return []
        if low == high:
            padding = _MARGIN * (abs(low) or 1.0)
            return equal_width_edges(low - padding, high + padding, self.bins)
        return [
            low - _MARGIN * (high - low),
            *equal_width_edges(low, high, self.bins)[1:],
        ]


def equal_width_edges(low: float, high: float, num_bins: int) -> list[float]:
    """Return ``num_bins + 1`` evenly spaced edges with exact endpoints ``low`` and ``high``."""
    step = (high - low) / num_bins
    return [*(low + i * step for i in range(num_bins)), high]


@dataclass
class QuantileBinner(Learner):
    """Fits bins between exact quantiles, dropping duplicate edges, output as ``<column>_bin``."""

    column: str = "price"
    bins: int = 10

    def _fit(self, dataset: DataFrame) -> Bins:
        probs = [Fraction(i, self.bins) for i in range(self.bins + 1)]
        edges = sorted(
            set(column_quantiles(dataset, [self.column], probs).get(self.column, []))
        )
        if len(edges) == 1:
            edges *= 2
        return Bins({f"{self.column}_bin": Edges(self.column, edges)})
