"""Build model features from raw sales. All stages are fitted on the training rows only."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablecast.functions.address import address_components, address_features
from gablecast.functions.calendar import TERMS
from gablecast.functions.dates import days_since, month_start
from gablecast.functions.geo import location_features
from gablecast.functions.numeric import (
    finite_or_null,
    numeric_columns,
    quoted,
    text_columns,
)
from gablecast.functions.rooms import district_crosses, room_counts
from gablecast.operators.clusters import LocationClusterer, LocationClusters
from gablecast.operators.combinations import CombinationSearch, Recipe
from gablecast.operators.encode import get_non_feature_columns
from gablecast.operators.impute import AttributeImputer, ImputerModel, means
from gablecast.operators.stages import Fitted, Learner
from gablecast.operators.trend import CalendarScaler, CalendarTerms
from gablecast.schemas import COORDINATES
from gablecast.session import run_concurrently
from gablecast.workspace import materialize, spread

# Training on a row costs far more than reading it. Small files give Spark more numerous and better
# balanced tasks than large ones, so fewer cores wait on stragglers at the end of each pass.
ROWS_PER_FILE = 2**16

_NON_NULL_COLUMNS = ("sale_month", "sale_year", "time_numeric")
_LOWERCASE_ADDRESS_COLUMN = "_lowered_address"
_RAW_TEXT_COLUMNS = ("full_address", "postcode", "country")


def month_range(rows: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest sale month."""
    return tuple(rows.agg(F.min(month_start()), F.max(month_start())).first())


def in_latest_months(rows: DataFrame, num_months: int) -> Column:
    """Return a predicate for the ``num_months`` calendar months ending with the latest in ``rows``.

    It compares the stored columns directly, so predicate pushdown can skip data outside the range.
    """
    _, last_month = month_range(rows)
    if last_month is None:
        return F.lit(None).cast("boolean")
    cutoff_year, cutoff_month = divmod(
        12 * last_month.year + last_month.month - num_months, 12
    )
    later_in_cutoff_year = (F.col("sale_year") == cutoff_year) & (
        F.col("sale_month") > cutoff_month
    )
    return (F.col("sale_year") > cutoff_year) | later_in_cutoff_year


def add_static_features(homes: DataFrame) -> DataFrame:
    """Add address, postcode and location features to raw homes and drop the raw text columns.

    These are the most expensive features and need no fitting. ``HomeFeatures`` without extra
    columns accepts the result in place of raw homes and adds only the remaining features.
    """
    return _add_derived_columns(finite_or_null(homes), _static_feature_columns())


def _static_feature_columns() -> dict[str, Column]:
    return {
        **address_components(),
        **address_features(_LOWERCASE_ADDRESS_COLUMN),
        **location_features(),
    }


def _add_derived_columns(
    homes: DataFrame, derived_cols: dict[str, Column]
) -> DataFrame:
    df = homes.withColumn(_LOWERCASE_ADDRESS_COLUMN, F.lower("full_address"))
    return df.withColumns(derived_cols).drop(
        *_RAW_TEXT_COLUMNS, _LOWERCASE_ADDRESS_COLUMN
    )


def materialize_static_features(sales: DataFrame) -> DataFrame:
    """Materialize the output of ``add_static_features`` for reuse across fits on its subsets."""
    return _materialize_features(add_static_features(sales))


def _materialize_features(rows: DataFrame) -> DataFrame:
    high_cardinality_cols = ["sale_id", *COORDINATES, *location_features()]
    return materialize(
        rows, "features", ROWS_PER_FILE, high_cardinality_cols, statistics=False
    )


def _has_static_features(homes: DataFrame) -> bool:
    return "street_type" in homes.columns and "full_address" not in homes.columns


@dataclass
class HomeFeatures(Fitted):
    """Imputes missing attributes and adds time, address, room and location features.

    The raw address, the postcode and the country are dropped. No feature depends on any price.
    User-supplied ``extra_columns`` are renamed to avoid collisions with built-in column names.
    """

    first_month: date | None
    fills: ImputerModel
    clusters: LocationClusters | None = None
    extra_columns: Sequence[str] = ()

    def feature_of(self, extra_column: str) -> str:
        """Return the feature name assigned to a user-supplied column."""
        return f"extra_{list(self.extra_columns).index(extra_column)}"

    def _with_extras(self, rows: DataFrame) -> DataFrame:
        """Rename the extra columns, casting numeric ones to double and all others to string."""
        numeric_cols = numeric_columns(rows)
        base_cols = rows.drop(*self.extra_columns).columns
        extra_exprs = (
            f"{'double' if name in numeric_cols else 'string'}({quoted(name)}) {self.feature_of(name)}"
            for name in self.extra_columns
        )
        return (
            rows.selectExpr(*map(quoted, base_cols), *extra_exprs)
            if self.extra_columns
            else rows
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        derived_cols = {
            "month_start": month_start(),
            "time_numeric": days_since(self.first_month),
            **address_components(),
            **address_features(_LOWERCASE_ADDRESS_COLUMN),
            **room_counts(),
            **district_crosses(),
            **location_features(),
        }
        if _has_static_features(dataset):
            derived_cols |= {name: F.col(name) for name in _static_feature_columns()}
            base_cols = (
                quoted(name) for name in dataset.columns if name not in derived_cols
            )
            ordered_cols = (column.alias(name) for name, column in derived_cols.items())
            features_df = self.fills.transform(dataset).select(
                *base_cols, *ordered_cols
            )
        else:
            imputed_df = self.fills.transform(
                finite_or_null(self._with_extras(dataset))
            )
            features_df = _add_derived_columns(imputed_df, derived_cols)
        return self.clusters.transform(features_df) if self.clusters else features_df


@dataclass
class HomeFeatureBuilder(Learner):
    """Fits the start month for elapsed time, the imputer and, optionally, location clusters."""

    clusterer: LocationClusterer | None = None
    extra_columns: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> HomeFeatures:
        (first_month, _), imputer, clusters = run_concurrently(
            dataset.sparkSession,
            lambda: month_range(dataset),
            lambda: AttributeImputer().fit(dataset),
            lambda: self.clusterer.fit(dataset) if self.clusterer else None,
        )
        return HomeFeatures(first_month, imputer, clusters, self.extra_columns)

    def fit_transform(self, sales: DataFrame) -> tuple[HomeFeatures, DataFrame]:
        """Return the fitted model and the transformed sales, materialized for multi-pass training.

        Output of ``materialize_static_features`` is materialized again only if clusters are added.
        """
        model = self.fit(sales)
        if _has_static_features(sales) and not self.clusterer:
            return model, model.transform(sales)
        return model, _materialize_features(model.transform(spread(sales)))


@dataclass
class SearchedFeatures(Fitted):
    """Imputes remaining nulls in home features, then adds combinations and scaled calendar terms."""

    fills: ImputerModel
    calendar: CalendarTerms
    recipe: Recipe

    def ingredients(self, rows: DataFrame) -> DataFrame:
        """Prepare the combinations' inputs by imputing nulls and adding unscaled calendar terms."""
        return self.calendar.unscaled(self.fills.transform(rows))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        combined_df = self.recipe.transform(self.ingredients(dataset))
        return combined_df.withColumns(self.calendar.scaled_columns())


@dataclass
class FullFeatureSearch(Learner):
    """Searches the combinations of all numeric home features and the unscaled calendar terms.

    A single home without coordinates or an address would invalidate every combination of those
    features, so missing values are first imputed with the training mean.
    """

    def _fit(self, dataset: DataFrame) -> SearchedFeatures:
        numeric_cols = numeric_columns(dataset, get_non_feature_columns(dataset))
        imputer, calendar = run_concurrently(
            dataset.sparkSession,
            lambda: ImputerModel(
                means(
                    dataset,
                    [name for name in numeric_cols if name not in _NON_NULL_COLUMNS],
                )
            ),
            lambda: CalendarScaler().fit(dataset),
        )
        # The first of two correlated candidates is kept, so raw, time and address columns go first.
        split_index = numeric_cols.index("rooms")
        columns = [
            *numeric_cols[:split_index],
            *calendar.scaling,
            *numeric_cols[split_index:],
        ]
        search = CombinationSearch(
            columns, shared=[*_NON_NULL_COLUMNS, *calendar.scaling]
        )
        recipe = search.fit(calendar.unscaled(imputer.transform(dataset)))
        return SearchedFeatures(imputer, calendar, recipe)


def feature_roles(df: DataFrame) -> dict[str, str]:
    """Map each model column to its role: ``label``, ``trend`` input or ``residual`` input."""
    input_cols = {*numeric_columns(df), *text_columns(df)} - {
        *get_non_feature_columns(df)
    }
    roles = {name: "trend" if name in TERMS else "residual" for name in df.columns}
    return {
        "price": "label",
        **{name: role for name, role in roles.items() if name in input_cols},
    }
