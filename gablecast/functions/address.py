"""Features extracted from ``full_address`` and ``postcode``, without trimming or truncation."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recognised street types.
STREET_TYPES = (
    "road",
    "street",
    "avenue",
    "lane",
    "square",
    "drive",
    "court",
    "place",
    "gardens",
    "mews",
)
# Keywords indicating that a home is part of a larger building.
FLAT_WORDS = ("flat", "apartment", "unit", "floor", "level")
# Keywords suggesting a home's type or surroundings.
KEYWORDS = (
    "mansion",
    "penthouse",
    "cottage",
    "studio",
    "garden",
    "park",
    "view",
    "river",
    "new build",
)

# Use an explicit character class: \b treats non-ASCII letters differently across Java versions.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def street() -> Column:
    """Extract the last two words before the town and postcode; null with fewer than two commas."""
    has_two_commas = F.substring_index("full_address", ",", -2) != F.col("full_address")
    street_part = F.substring_index(F.substring_index("full_address", ",", -3), ",", 1)
    return F.when(
        has_two_commas, F.make_valid_utf8(F.substring_index(street_part, " ", -2))
    )


def inward_code() -> Column:
    """Extract the second space-separated part of the postcode; null if it has no space."""
    second_part = F.substring_index(F.substring_index("postcode", " ", 2), " ", -1)
    return F.when(F.col("postcode").contains(" "), F.make_valid_utf8(second_part))


def _lowercase_address(lowercase_col: str | None) -> Column:
    return F.col(lowercase_col) if lowercase_col else F.lower("full_address")


def street_type(lowercase_col: str | None = None) -> Column:
    """Return the first whole-word street type match in the address, or ``unknown``."""
    whole_word = (
        f"(?<!{_WORD_CHARACTER})(?:{'|'.join(STREET_TYPES)})(?!{_WORD_CHARACTER})"
    )
    # A two-letter lookahead rejects most positions before the much slower word-boundary check.
    first_chars, second_chars = (
        "".join(sorted({word[i] for word in STREET_TYPES})) for i in (0, 1)
    )
    pattern = f"(?=[{first_chars}][{second_chars}]){whole_word}"
    return F.coalesce(
        F.regexp_substr(_lowercase_address(lowercase_col), F.lit(pattern)),
        F.lit("unknown"),
    )


def address_components() -> dict[str, Column]:
    """Return the street and inward code columns."""
    return {"street": street(), "inward_code": inward_code()}


def address_features(lowercase_col: str | None = None) -> dict[str, Column]:
    """Return the street type, flat flag, first number, length and one 0/1 flag per keyword.

    ``lowercase_col`` names a precomputed lowercase address column, to avoid lowercasing three times.
    """
    address = _lowercase_address(lowercase_col)
    first_number = F.regexp_substr("full_address", F.lit("[0-9]+")).cast("double")
    # The lambda also makes Spark split the projection's generated code into small methods. A single
    # method for all features would be too large for the JVM to optimise, and run at half the speed.
    is_flat = F.exists(
        F.array(address), lambda text: reduce(or_, map(text.contains, FLAT_WORDS))
    )
    return {
        "street_type": street_type(lowercase_col),
        "is_flat_or_apt": is_flat.cast("int"),
        "address_number": F.coalesce(first_number, F.lit(0.0)),
        "address_length": F.length("full_address"),
        **{
            f"has_{word.replace(' ', '_')}": address.contains(word).cast("int")
            for word in KEYWORDS
        },
    }
