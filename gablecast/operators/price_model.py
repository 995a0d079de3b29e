"""End-to-end price model combining feature engineering, encoders and hybrid regressors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from gablecast.operators.clusters import LocationClusterer
from gablecast.operators.features import (
    FullFeatureSearch,
    HomeFeatureBuilder,
    HomeFeatures,
)
from gablecast.operators.hybrid import (
    COMPACT,
    HybridModel,
    HybridRegressor,
    HybridSettings,
)
from gablecast.operators.splits import ALL_ROWS, with_folds, out_of_fold_scopes
from gablecast.operators.stages import Fitted, Learner
from gablecast.sources.tables import has_usable_price


@dataclass
class PriceModel(Fitted):
    """Adds ``prediction`` and the underlying ``members``. Each row is scored independently."""

    features: HomeFeatures
    hybrid: HybridModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.hybrid.transform(self.features.transform(dataset))


@dataclass
class PriceRegressor(Learner):
    """Fits a ``PriceModel`` on the raw sales that have a finite, non-negative price.

    Each of ``members`` is fitted on all those sales, or once per held-out fold if ``folds`` is set.
    ``all_features`` adds two expensive feature groups: location clusters and searched combinations.
    ``extra_columns`` lists caller-supplied features, which are also required at prediction time.
    """

    members: Mapping[str, HybridSettings] = field(
        default_factory=lambda: {"compact": COMPACT}
    )
    folds: int | None = None
    all_features: bool = False
    extra_columns: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> PriceModel:
        return self.fit_with_rows(dataset)[0]

    def fit_with_rows(self, sales: DataFrame) -> tuple[PriceModel, DataFrame]:
        """Return the fitted model and its training features and folds, to evaluate the hybrid."""
        clusterer = LocationClusterer() if self.all_features else None
        builder = HomeFeatureBuilder(clusterer, self.extra_columns)
        feature_model, train_df = builder.fit_transform(
            sales.filter(has_usable_price())
        )
        searched_features = (
            FullFeatureSearch().fit(train_df) if self.all_features else None
        )
        scopes = ALL_ROWS
        if self.folds:
            train_df = with_folds(train_df, self.folds)
            scopes = out_of_fold_scopes(self.folds)
        hybrid = HybridRegressor(self.members, scopes, searched_features).fit(train_df)
        return PriceModel(feature_model, hybrid), train_df


def accepts_static_features(regressor: Estimator) -> bool:
    """Return whether fitting on ``add_static_features`` output matches fitting on raw sales."""
    return isinstance(regressor, PriceRegressor) and not regressor.extra_columns
