"""Tests for column expressions against hand-computed values. All addresses are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gablecast.functions.address import address_components, address_features
from gablecast.functions.arithmetic import Combination, all_combinations
from gablecast.functions.calendar import calendar_table
from gablecast.functions.dates import days_since
from gablecast.functions.geo import distance_km
from gablecast.functions.numeric import (
    array_sum,
    finite_or_null,
    numeric_columns,
    text_columns,
)
from gablecast.functions.rooms import district_crosses, room_counts
from tests.made_up import INF, NAN, create_df, make_sale


def compute_sale_features(spark, columns, **overrides):
    return (
        create_df(spark, [make_sale(1, **overrides)])
        .withColumns(columns)
        .select(*columns)
        .first()
    )


@pytest.mark.parametrize(
    ("address", "expected", "flags"),
    [
        (
            "Flat 3, 10 Baker Street, Town, NW1 6XE",
            ("Baker Street", "street", 1, 3, 38),
            set(),
        ),
        (
            "Rose Cottage, Strand, Town, WC2R 0EZ",
            (" Strand", "unknown", 0, 2, 36),
            {"cottage"},
        ),
        (
            "Unity Court, 7 Parkview Gardens, Town, E1 4AB",
            ("Parkview Gardens", "court", 1, 7, 45),
            {"garden", "park", "view"},
        ),
        ("Broadway, NEW BUILD 🏡", (None, "unknown", 0, 0, 21), {"new_build"}),
        (None, (None, "unknown", None, 0, None), set()),
    ],
)
def test_address_features(spark, address, expected, flags):
    row = compute_sale_features(
        spark, {**address_components(), **address_features()}, full_address=address
    )
    names = (
        "street",
        "street_type",
        "is_flat_or_apt",
        "address_number",
        "address_length",
    )
    assert tuple(row[name] for name in names) == expected
    assert {
        name[4:]
        for name, is_set in row.asDict().items()
        if name[:4] == "has_" and is_set
    } == flags


def test_detects_keyword_at_end_of_long_address(spark):
    row = compute_sale_features(
        spark, address_features(), full_address="x " * 100_000 + "9 River Mews"
    )
    assert (row.street_type, row.address_number, row.has_river) == ("mews", 9, 1)


def test_room_ratios_clamp_denominator_to_at_least_one_and_propagate_nulls(spark):
    assert compute_sale_features(
        spark, room_counts(), bedrooms=0.0, living_rooms=2.0
    ) == (2, 2, 0.5)
    assert compute_sale_features(spark, room_counts(), living_rooms=None) == (
        None,
        None,
        None,
    )


def test_feature_crosses_encode_null_as_nan_string(spark):
    assert compute_sale_features(
        spark, district_crosses(), outcode=None, tenure=""
    ) == ("nan_Flat", "nan_")


def test_days_since_includes_leap_days(spark):
    columns = {"days": days_since(date(2020, 1, 1))}
    assert (
        compute_sale_features(spark, columns, sale_year=2020, sale_month=3).days == 60
    )


@pytest.mark.parametrize(
    ("longitude", "expected"),
    [(1.0, 111.194927), (180.0, 20015.086796), (0.0, 0.0), (NAN, None)],
)
def test_great_circle_distance(spark, longitude, expected):
    row = compute_sale_features(
        spark, {"km": distance_km((0, 0))}, latitude=0.0, longitude=longitude
    )
    assert row.km == pytest.approx(expected)


def test_calendar_has_monthly_trend_and_day_of_quarter_fourier_terms(spark):
    terms = {
        row.month_start: row
        for row in calendar_table(spark, date(1999, 11, 1)).collect()
    }
    assert len(terms) == 2412
    leap = terms[date(2000, 2, 1)]
    non_leap = terms[date(2001, 2, 1)]
    assert (leap.trend_1, leap.trend_12, leap.season_4, leap.season_5) == (
        4,
        4**12,
        1,
        0,
    )
    assert (leap.cos_1, non_leap.cos_1) == pytest.approx((-0.5393200, -0.5591929))


def test_combination_order_is_deterministic():
    names = [candidate.name.replace("_", "") for candidate in all_combinations("ab")]
    assert names == [
        "a*a",
        "a/a",
        "a+a",
        "a*b",
        "a/b",
        "a-b",
        "a+b",
        "b*b",
        "b/b",
        "b+b",
    ]


@pytest.mark.parametrize(
    ("left", "op", "right", "expected"),
    [
        (1.0, "/", 0.0, 1e9),
        (1.0, "/", -1e-9, None),
        (1.0, "/", INF, None),
        (1e200, "*", 1e200, None),
    ],
)
def test_combination_is_finite_or_null(spark, left, op, right, expected):
    columns = {"value": Combination("bedrooms", "bathrooms", op).column()}
    row = compute_sale_features(spark, columns, bedrooms=left, bathrooms=right)
    assert row.value == pytest.approx(expected)


def test_non_finite_numbers_become_null_and_columns_are_selected_by_type(spark):
    schema = "a int, b double, c float, d double, e string"
    df = spark.createDataFrame([(1, NAN, -INF, -0.5, "NaN")], schema)
    assert finite_or_null(df).first() == (1, None, None, -0.5, "NaN")
    assert (numeric_columns(df, skip=["a"]), text_columns(df)) == (
        ["b", "c", "d"],
        ["e"],
    )


def test_array_sum_adds_elements(spark):
    assert spark.range(1).select(array_sum(F.lit([12.5, -0.25]))).first()[0] == 12.25
