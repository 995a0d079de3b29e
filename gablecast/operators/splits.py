"""Exact-size random samples, holdout sets and folds, without sorting or shuffling the table.

A seeded 64-bit hash of ``sale_id`` defines a random row order. The hash maps distinct ids to
distinct values, so the order has no ties and does not depend on how the table is stored. A few
counting passes over the ids find the hash values at the split boundaries; each row is then
assigned by comparing its hash with those constants.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
FOLDS = 5
# Each row hashes to one bucket. The lowest 10% form the validation set for early stopping.
HASH_BUCKETS = 2**32
EARLY_STOPPING_BUCKETS = HASH_BUCKETS // 10

# Each counting pass resolves this many more leading bits of the boundary hashes.
_BITS_PER_PASS = 10

PartSizes = Callable[[Mapping[int, int]], Mapping[int, list[int]]]


def hash_sql(seed: int) -> str:
    """Return SQL for the seeded hash that defines the random row order."""
    return f"xxhash64({int(seed)}L, bigint(sale_id))"


def ticket() -> Column:
    """Return the row's hash bucket in ``[0, HASH_BUCKETS)``, derived from its id."""
    return F.expr(f"pmod(xxhash64('tickets', sale_id), {HASH_BUCKETS})")


def is_early_stopping_row() -> Column:
    """Return true for rows in the early-stopping validation set."""
    return ticket() < EARLY_STOPPING_BUCKETS


def sample_exact(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement. Raise if the table has too few rows."""

    def get_split_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        total = counts.get(0, 0)
        if not 0 <= size <= total:
            raise ValueError(f"cannot draw {size} rows from {total}")
        return {0: [size, total - size]}

    return rows.filter(_assign_split(rows, get_split_sizes, seed) == 0)


def sample_at_most(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows, or return all rows if the table has fewer."""
    if size < 0:
        raise ValueError(f"cannot draw {size} rows")

    def get_split_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        return {
            key: [min(size, total), max(total - size, 0)]
            for key, total in counts.items()
        }

    return rows.filter(_assign_split(rows, get_split_sizes, seed) == 0)


def with_holdout(
    rows: DataFrame, fraction: Fraction = Fraction(1, 4), seed: int = SEED
) -> DataFrame:
    """Add ``held_out``, true for exactly ``ceil(fraction * n)`` random rows."""
    if not 0 <= fraction <= 1:
        raise ValueError("the held-out share must lie between 0 and 1")

    def get_split_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        holdout_sizes = {
            key: math.ceil(fraction * total) for key, total in counts.items()
        }
        return {
            key: [holdout_sizes[key], total - holdout_sizes[key]]
            for key, total in counts.items()
        }

    return rows.withColumn("held_out", _assign_split(rows, get_split_sizes, seed) == 0)


def with_folds(
    rows: DataFrame, folds: int = FOLDS, stratum: str | None = None, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most one, larger folds first.

    ``stratum`` names a non-null, low-cardinality integer column, such as a decile. If given, the
    folds are also balanced within each stratum.
    """
    if folds < 2:
        raise ValueError("at least two folds are needed")

    def get_split_sizes(counts: Mapping[int, int]) -> dict[int, list[int]]:
        assigned, sizes = 0, {}
        for key, total in sorted(counts.items()):
            base_size, remainder = divmod(total, folds)
            sizes[key] = [
                base_size + ((fold - assigned) % folds < remainder)
                for fold in range(folds)
            ]
            assigned += total
        return sizes

    return rows.withColumn("fold", _assign_split(rows, get_split_sizes, seed, stratum))


@dataclass(frozen=True)
class _SplitBoundary:
    """The first row of a split: index ``rank`` of the ``among`` rows whose hash has ``prefix``."""

    stratum: int
    prefix: int
    rank: int
    among: int


def _assign_split(
    rows: DataFrame, get_split_sizes: PartSizes, seed: int, stratum: str | None = None
) -> Column:
    """Return each row's split index, given a function from stratum row counts to split sizes."""
    stratum_sql = f"`{stratum}`" if stratum else "0"
    hashes_df = rows.selectExpr(
        f"{stratum_sql} AS stratum", f"{hash_sql(seed)} AS hash"
    )
    boundary_checks = [
        f"int({stratum_sql} = {boundary.stratum} AND {hash_sql(seed)} >= {boundary.prefix}L)"
        for boundary in _find_boundaries(hashes_df, get_split_sizes)
    ]
    return F.expr(" + ".join(boundary_checks) or "0")


def _find_boundaries(
    hashes_df: DataFrame, get_split_sizes: PartSizes
) -> list[_SplitBoundary]:
    """Resolve each boundary to its full hash. A pass collects at most 1,024 counts per boundary."""
    suffix_bits = 64 - _BITS_PER_PASS
    counts = _count_prefixes(hashes_df, suffix_bits)
    totals = {stratum: sum(by_prefix.values()) for stratum, by_prefix in counts.items()}
    boundaries = [
        _locate_boundary(stratum, rank, counts[stratum])
        for stratum, sizes in get_split_sizes(totals).items()
        for rank in accumulate(sizes)
        if rank < sum(sizes)
    ]
    while boundaries and suffix_bits:
        can_collect_all = (
            max(boundary.among for boundary in boundaries) <= 2**_BITS_PER_PASS
        )
        new_bits = suffix_bits if can_collect_all else min(suffix_bits, _BITS_PER_PASS)
        prefixes_sql = ", ".join(
            f"({boundary.stratum}, {boundary.prefix}L)" for boundary in boundaries
        )
        candidates_df = hashes_df.filter(
            f"(stratum, shiftright(hash, {suffix_bits})) IN ({prefixes_sql})"
        )
        suffix_bits -= new_bits
        counts = _count_prefixes(candidates_df, suffix_bits)
        boundaries = [
            _refine_boundary(boundary, counts[boundary.stratum], new_bits)
            for boundary in boundaries
        ]
    return boundaries


def _count_prefixes(
    hashes_df: DataFrame, suffix_bits: int
) -> dict[int, dict[int, int]]:
    counts: dict[int, dict[int, int]] = {}
    counts_df = hashes_df.groupBy("stratum", F.shiftright("hash", suffix_bits)).count()
    for stratum, prefix, count in counts_df.collect():
        counts.setdefault(stratum, {})[prefix] = count
    return counts


def _refine_boundary(
    boundary: _SplitBoundary, counts: Mapping[int, int], new_bits: int
) -> _SplitBoundary:
    child_counts = {
        prefix: n
        for prefix, n in counts.items()
        if prefix >> new_bits == boundary.prefix
    }
    return _locate_boundary(boundary.stratum, boundary.rank, child_counts)


def _locate_boundary(
    stratum: int, rank: int, counts: Mapping[int, int]
) -> _SplitBoundary:
    for prefix, count in sorted(counts.items()):
        if rank < count:
            return _SplitBoundary(stratum, prefix, rank, count)
        rank -= count
    raise RuntimeError("the table changed while it was being split")


@dataclass(frozen=True)
class Scope:
    """The training subset for one instance of an encoder or model: all rows, or all but one fold.

    Estimators accept several scopes and fit every instance in the same pass over the table. Each
    instance writes to its own output columns, named by ``column``. With ``unwatched``, the scope
    also excludes the early-stopping validation rows.
    """

    held_out_fold: int | None = None
    unwatched: bool = False

    @property
    def deciding_columns(self) -> list[str]:
        """The columns that determine whether a row is in this scope."""
        return ["fold"] * (self.held_out_fold is not None) + [
            "sale_id"
        ] * self.unwatched

    def without_watched(self) -> "Scope":
        return Scope(self.held_out_fold, unwatched=True)

    def column(self, name: str) -> str:
        """Return the scope-specific name of a column."""
        name = f"{name}_unwatched" if self.unwatched else name
        return (
            name
            if self.held_out_fold is None
            else f"{name}_without_{self.held_out_fold}"
        )

    def only(self, values: Column) -> Column:
        """Return ``values`` for rows in this scope, and null otherwise."""
        values = F.when(~is_early_stopping_row(), values) if self.unwatched else values
        if self.held_out_fold is None:
            return values
        return F.when(F.expr(f"fold != {self.held_out_fold}"), values)


ALL_ROWS = (Scope(),)


def out_of_fold_scopes(folds: int = FOLDS) -> tuple[Scope, ...]:
    """Return one scope per fold, each holding out that fold."""
    return tuple(Scope(fold) for fold in range(folds))


def out_of_fold_column(name: str, folds: int = FOLDS) -> Column:
    """For each row, select the version of a column that was fitted without the row's own fold."""
    return F.get(
        F.array(*(scope.column(name) for scope in out_of_fold_scopes(folds))), "fold"
    )
