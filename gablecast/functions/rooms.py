"""Room totals, room ratios and district feature crosses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_CATEGORY = "nan"


def _at_least_one(count: Column) -> Column:
    """Clamp a count to a minimum of 1. Unlike ``greatest``, this preserves nulls."""
    return F.when(count < 1, 1.0).otherwise(count)


def room_counts() -> dict[str, Column]:
    """Derive ``rooms``, ``rooms_per_bedroom`` and ``bath_per_room`` from finite or null counts."""
    bedrooms = F.col("bedrooms")
    rooms = bedrooms + F.col("living_rooms")
    return {
        "rooms": rooms,
        "rooms_per_bedroom": rooms / _at_least_one(bedrooms),
        "bath_per_room": F.col("bathrooms") / _at_least_one(rooms),
    }


def cross_features(*names: str) -> Column:
    """Concatenate categorical columns with underscores. The result is never null."""
    return F.concat_ws(
        "_", *(F.coalesce(name, F.lit(MISSING_CATEGORY)) for name in names)
    )


def district_crosses() -> dict[str, Column]:
    """Return the feature crosses of district with property type and with tenure."""
    return {
        "outcode_proptype": cross_features("outcode", "property_type"),
        "outcode_tenure": cross_features("outcode", "tenure"),
    }
