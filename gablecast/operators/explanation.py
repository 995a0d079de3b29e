"""Decompose predicted prices into the market trend and contributions per feature group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablecast.functions.address import address_features
from gablecast.functions.geo import location_features
from gablecast.functions.rooms import district_crosses, room_counts
from gablecast.operators.boosting import contributions
from gablecast.operators.price_model import PriceModel
from gablecast.schemas import COORDINATES

OTHER = "other"
# Summed contributions within this tolerance of the trees' output are treated as equal to it.
_ROUNDING_TOLERANCE = 1e-9


def get_feature_groups() -> dict[str, list[str]]:
    """Return feature names grouped by the aspect of a home that they describe."""
    geo_cols = [
        *COORDINATES,
        *(f"{name}_bin" for name in COORDINATES),
        *location_features(),
    ]
    return {
        "size": [
            "floor_area_sqm",
            "bathrooms",
            "bedrooms",
            "living_rooms",
            *room_counts(),
        ],
        "location": [
            *geo_cols,
            "street",
            "inward_code",
            "outcode",
            *district_crosses(),
        ],
        "kind": ["property_type", "tenure", "energy_rating"],
        "time": ["sale_year", "sale_month", "time_numeric"],
        "address": list(address_features()),
    }


def explain_prices(model: PriceModel, homes: DataFrame) -> DataFrame:
    """Return each home's ``prediction`` and its log-scale breakdown, for a single-hybrid model.

    ``trend_log`` and ``residual_log`` are the hybrid's two stages. The latter is the sum of
    ``base_log``, the trees' expected value, and one ``<group>_log`` per feature group. Clusters,
    combinations and user-supplied columns count as ``other``. If the trend extrapolates so far
    that a price has to be clipped, the adjustment is attributed to the ``time`` group.
    """
    if len(model.hybrid.members) != 1:
        raise ValueError("a mean of several hybrids' prices has no parts that add up")
    [hybrid], groups = model.hybrid.members, get_feature_groups()
    group_by_column = {
        scope.column(name): group
        for group, names in groups.items()
        for name in names
        for scope in (hybrid.scope, hybrid.scope.without_watched())
    }
    group_by_feature = {
        feature: group_by_column.get(feature, OTHER)
        for feature in hybrid.forest.features
    }
    bundles = model.hybrid.inputs.bundles
    group_contributions = contributions(
        hybrid.forest, group_by_feature, [*groups, OTHER], bundles
    )
    predictions_df = model.hybrid.transform_with(
        model.features.transform(homes), _credits=group_contributions
    )

    stages = {
        name: F.col("members")[0][f"{name}_log"] for name in ("trend", "residual")
    }
    terms = {"base": F.lit(hybrid.forest.expected)}
    terms |= {group: F.col("_credits")[group] for group in (*groups, OTHER)}
    clip_delta = stages["residual"] - sum(terms.values())
    terms["time"] += F.when(
        F.abs(clip_delta) > _ROUNDING_TOLERANCE, clip_delta
    ).otherwise(0.0)
    log_cols = (
        column.alias(f"{name}_log") for name, column in (stages | terms).items()
    )
    return predictions_df.select("sale_id", "prediction", *log_cols)
