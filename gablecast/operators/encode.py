"""Categorical encoders for string columns. Categories are always matched exactly.

Every encoder takes ``scopes``. By default it replaces each column with its encoding; with one
scope per fold it fits all folds in one pass and outputs a separate column for each.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablecast.functions.numeric import (
    constant,
    double_sql,
    is_finite,
    numeric_columns,
    quoted,
    text_columns,
)
from gablecast.operators.binning import Bins, EqualWidthBinner
from gablecast.operators.lookups import Lookup, categories, size_in_bytes
from gablecast.operators.matrices import Bundles
from gablecast.operators.ranking import running_totals
from gablecast.operators.splits import ALL_ROWS, Scope
from gablecast.operators.stages import Fitted, Learner
from gablecast.schemas import COORDINATES
from gablecast.session import run_concurrently
from gablecast.workspace import materialize

# Energy ratings from worst to best.
RATING_ORDER = ("G", "F", "E", "D", "C", "B", "A")
# Identifier, label and split columns, plus string columns that are not useful as categories.
NON_FEATURE_COLUMNS = (
    "sale_id",
    "dataset",
    "fold",
    "held_out",
    "price",
    "price_bin",
    "full_address",
    "country",
)


def get_non_feature_columns(df: DataFrame) -> list[str]:
    """Return the columns excluded from training. A leading underscore marks a passthrough column."""
    return [
        name
        for name in df.columns
        if name in NON_FEATURE_COLUMNS or name.startswith("_")
    ]


def _non_null_categories(
    df: DataFrame, columns: Sequence[str], scopes: Sequence[Scope], *keep_columns: str
) -> DataFrame:
    scope_columns = sorted(
        {name for scope in scopes for name in scope.deciding_columns}
    )
    return categories(df, columns, [*keep_columns, *scope_columns]).filter(
        "category IS NOT NULL"
    )


def _double_array(values: Sequence[float | None]) -> Column:
    literals = (
        "double(NULL)" if value is None else double_sql(value) for value in values
    )
    return F.expr(f"array({', '.join(literals)})")


class _CategoryEncoding(Fitted):
    """Encodes ``columns`` via a ``lookup``. Each gets a bundle: an array of one value per scope."""

    _data_type = "double"

    @property
    def bundles(self) -> Bundles:
        return {
            f"{name}__all": [s.column(name) for s in self.scopes]
            for name in self.columns
        }

    def with_bundles(self, df: DataFrame) -> DataFrame:
        """Encode like ``transform``, but keep the ``bundles`` columns in the output."""
        lookup = replace(
            self.lookup, table=self.lookup.table.withColumn("all", self._of_entry())
        )
        filled_bundles = {
            bundle: F.coalesce(quoted(bundle), self._without_entry(name))
            for name, bundle in zip(self.columns, self.bundles)
        }
        encodings = {
            name: F.expr(f"{self._data_type}(get({quoted(bundle)}, {index}))")
            for bundle, scoped_names in self.bundles.items()
            for index, name in enumerate(scoped_names)
        }
        return (
            lookup.attach(df, self.columns, ["all"])
            .withColumns(filled_bundles)
            .withColumns(encodings)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_bundles(dataset).drop(*self.bundles)

    @abstractmethod
    def _of_entry(self) -> Column:
        """Return the bundle for a row of the lookup table."""

    @abstractmethod
    def _without_entry(self, name: str) -> Column:
        """Return the bundle for a column value that has no match in the lookup table."""


@dataclass
class CategoryMeans(_CategoryEncoding):
    """Encodes a category as its mean label; null or unseen categories get the column's fallback."""

    columns: Sequence[str]
    scopes: Sequence[Scope]
    lookup: Lookup
    fallbacks: dict[str, float | None]

    def as_table(self) -> DataFrame:
        """Return the lookup table of an encoder fitted on all rows, with per-feature fallbacks."""
        fallback = constant(self.fallbacks, "map<string, double>")[F.col("feature")]
        renames = {"row_count": "sale_count", "mean": "mean_price"}
        return self.lookup.table.withColumnsRenamed(renames).withColumn(
            "fallback_price", fallback
        )

    def tallies(self, row_count: int) -> DataFrame:
        """Return training row counts for the encoded values (``numbers``) of each ``bundle``."""
        table = self.lookup.table
        matched_df = table.select(
            "feature", self._of_entry().alias("numbers"), "row_count"
        )
        totals_df = table.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(self.columns))).alias("feature"),
            F.lit(row_count).alias("rows"),
        )
        unmatched_df = (
            totals_df.union(table.select("feature", -F.col("row_count")))
            .groupBy("feature")
            .sum()
        )
        return (
            matched_df.union(
                unmatched_df.select("feature", self._fallback(), "sum(rows)")
            )
            .filter("row_count > 0")
            .withColumn("bundle", F.concat("feature", F.lit("__all")))
        )

    def _of_entry(self) -> Column:
        fallbacks = self._fallback()
        scopes = enumerate(self.scopes)
        return F.array(
            *(F.coalesce(s.column("mean"), fallbacks[index]) for index, s in scopes)
        )

    def _fallback(self) -> Column:
        """Return the bundle for a null or unseen category of the row's ``feature``."""
        fallback_by_feature = F.map_from_arrays(
            F.lit(list(self.columns)).cast("array<string>"),
            F.array(*map(self._without_entry, self.columns)).cast(
                "array<array<double>>"
            ),
        )
        return fallback_by_feature[F.col("feature")]

    def _without_entry(self, name: str) -> Column:
        return _double_array(
            [self.fallbacks.get(scope.column(name)) for scope in self.scopes]
        )


@dataclass
class TargetEncoder(Learner):
    """Computes each category's unsmoothed mean of the finite labels.

    The fallback is the unweighted mean of a column's category means, so that an unseen category is
    treated as an average category rather than an average sale.
    """

    columns: Sequence[str]
    label: str = "price"
    scopes: Sequence[Scope] = ALL_ROWS

    def _fit(self, dataset: DataFrame) -> CategoryMeans:
        labelled_df = dataset.filter(is_finite(self.label))
        means = {
            s.column("mean"): F.avg(s.only(F.col(self.label))) for s in self.scopes
        }
        table = materialize(
            _non_null_categories(labelled_df, self.columns, self.scopes, self.label)
            .groupBy("feature", "category")
            .agg(
                F.count("*").alias("row_count"),
                *(m.alias(name) for name, m in means.items()),
            ),
            "category-means",
        )
        summary = table.groupBy("feature").agg(
            size_in_bytes(len(means)), F.array(*map(F.avg, means))
        )
        sizes, fallbacks = {}, {}
        for feature, size, scope_means in summary.collect():
            sizes[feature] = size
            fallbacks.update(
                zip((scope.column(feature) for scope in self.scopes), scope_means)
            )
        return CategoryMeans(self.columns, self.scopes, Lookup(table, sizes), fallbacks)


@dataclass
class CategoryCodes(_CategoryEncoding):
    """Encodes a category as its ordinal code; null or unseen categories get ``unknown``."""

    columns: Sequence[str]
    order: Sequence[str]
    unknown: int | None
    scopes: Sequence[Scope]
    lookup: Lookup

    _data_type = "int"

    def _of_entry(self) -> Column:
        codes = (
            F.coalesce(scope.column("code"), F.lit(self.unknown))
            for scope in self.scopes
        )
        return F.array(*codes).cast("array<double>")

    def _without_entry(self, name: str) -> Column:
        """Encode values missing from the lookup table, which include those listed in ``order``."""
        order = F.lit(list(self.order)).cast("array<string>")
        order_index = F.nullifzero(F.array_position(order, F.col(name))) - 1
        code = F.coalesce(order_index, F.lit(self.unknown))
        return F.array_repeat(code.cast("double"), len(self.scopes))


@dataclass
class OrdinalEncoder(Learner):
    """Indexes categories from 0: first those in ``order``, then other training values, sorted.

    Without an ``order`` this is a label encoder. Categories are never collected to the driver.
    """

    columns: Sequence[str]
    order: Sequence[str] = ()
    unknown: int | None = -1
    scopes: Sequence[Scope] = ALL_ROWS

    def _fit(self, dataset: DataFrame) -> CategoryCodes:
        seen_flags = {
            scope.column("code"): scope.column("seen") for scope in self.scopes
        }
        categories_df = materialize(
            _non_null_categories(dataset, self.columns, self.scopes)
            .filter(~F.col("category").isin(*self.order))
            .groupBy("feature", "category")
            .agg(
                *(F.max(s.only(F.lit(1))).alias(s.column("seen")) for s in self.scopes)
            ),
            "categories",
        )
        summary = (
            categories_df.groupBy("feature")
            .agg(size_in_bytes(len(seen_flags)), F.count("*"))
            .collect()
        )
        max_cardinality = max((count for _, _, count in summary), default=0)
        offset = len(self.order)
        codes = {
            code: F.expr(f"{flag} * ({offset} + {code} - 1)")
            for code, flag in seen_flags.items()
        }
        ranked_df = running_totals(
            categories_df, ["feature"], "category", seen_flags, max_cardinality
        )
        table = ranked_df.withColumns(codes).select("feature", "category", *codes)
        lookup = Lookup(table, {name: size for name, size, _ in summary})
        return CategoryCodes(
            self.columns, self.order, self.unknown, self.scopes, lookup
        )


@dataclass
class TableEncoding(Fitted):
    """Applies all of a table's encoders and tracks the resulting feature columns."""

    encoders: Sequence[Fitted]
    plain_columns: Sequence[str]
    encoded_columns: Sequence[str]

    def features(self, scope: Scope = ALL_ROWS[0]) -> list[str]:
        """Return the numeric feature columns for a model trained on this scope."""
        return [*self.plain_columns, *map(scope.column, self.encoded_columns)]

    @property
    def bundles(self) -> Bundles:
        """The bundles that hold the encodings of the string columns."""
        return {
            name: columns
            for enc in self._of_text
            for name, columns in enc.bundles.items()
        }

    @property
    def bins(self) -> Bins:
        """The binning stage, which needs no lookup table."""
        return next((enc for enc in self.encoders if isinstance(enc, Bins)), Bins({}))

    @property
    def means(self) -> CategoryMeans | None:
        """The target encoding stage fitted on prices, if there is one."""
        return next(
            (enc for enc in self.encoders if isinstance(enc, CategoryMeans)), None
        )

    def with_bundles(self, df: DataFrame) -> DataFrame:
        """Encode only the string columns, keeping their ``bundles``."""
        for encoder in self._of_text:
            df = encoder.with_bundles(df)
        return df

    @property
    def _of_text(self) -> list[_CategoryEncoding]:
        return [enc for enc in self.encoders if isinstance(enc, _CategoryEncoding)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for encoder in self.encoders:
            dataset = encoder.transform(dataset)
        return dataset


@dataclass
class TableEncoder(Learner):
    """Fits the encoders for a whole sales table, selecting columns by data type.

    The energy rating is ordinal-encoded, other string columns are target-encoded by mean price,
    and binned coordinates are added. Columns in ``get_non_feature_columns`` or ``skip`` are left
    unchanged.
    """

    skip: Sequence[str] = ()
    scopes: Sequence[Scope] = ALL_ROWS

    def _fit(self, dataset: DataFrame) -> TableEncoding:
        excluded = [*get_non_feature_columns(dataset), *self.skip]
        numeric_cols = numeric_columns(dataset, excluded)
        string_cols = text_columns(dataset, excluded)
        ordinal_cols = [name for name in string_cols if name == "energy_rating"]
        estimators = [
            OrdinalEncoder(ordinal_cols, RATING_ORDER, scopes=self.scopes),
            TargetEncoder(
                [name for name in string_cols if name not in ordinal_cols],
                scopes=self.scopes,
            ),
            EqualWidthBinner(
                [name for name in COORDINATES if name in numeric_cols],
                scopes=self.scopes,
            ),
        ]
        fit_jobs = [
            partial(estimator.fit, dataset)
            for estimator in estimators
            if estimator.columns
        ]
        bin_cols = [f"{name}_bin" for name in estimators[-1].columns]
        return TableEncoding(
            run_concurrently(dataset.sparkSession, *fit_jobs),
            numeric_cols,
            [*string_cols, *bin_cols],
        )
