"""Synthetic test data: sales, notices and raw CSV lines, including malformed text."""

import math
import random
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gablecast.schemas import SALE_COLUMNS
from gablecast.sources.tables import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

DEFAULT_SALE = {
    "full_address": "Flat 3, 10 Orlden Road, Town, QE1 6XE",
    "postcode": "QE1 6XE",
    "country": "Albrenia",
    "outcode": "QE1",
    "latitude": 51.5,
    "longitude": -0.1,
    "bathrooms": 1.0,
    "bedrooms": 2.0,
    "floor_area_sqm": 70.0,
    "living_rooms": 1.0,
    "tenure": "Leasehold",
    "property_type": "Flat",
    "energy_rating": "C",
    "sale_month": 6,
    "sale_year": 2020,
    "price": 300_000.0,
}

EDGE_CASE_VALUES = {
    "full_address": [
        None,
        "",
        ",,",
        "Broadway, Town",
        "Lodge, Kelaby, Town, QE1 6XE",
        "Unity Court, 7 PARKVIEW GARDENS , Town, E1 4AB",
        'The "Old" Mill\\,  River Lane,\nTown, QE2 1AA ',
        "éroad road_ 3road street, New  Build, new build, x",
        "🏡 松風 Mansion 0012345678901234567890123 Mews, Town, QE3 1AB",
        "٣ Studio\r\nPenthouse\rCottage, a b c, d, e",
        "#1 " + "very long " * 900 + "Square, Town, QE1 6XE",
    ],
    "postcode": [None, "", "QE16XE", "QE1  6XE", "qe1 6xe", "QE1 6XE X", " "],
    "country": [None, "NA"],
    "outcode": [None, "", "qe1", "QE1 ", "nan", "Ｑ", "𝐐", "null"],
    "latitude": [None, NAN, INF, 51.5, 51.5],
    "longitude": [None, NAN, -INF, 0.0, -0.1],
    "bathrooms": [None, NAN, INF, 0.0],
    "bedrooms": [None, NAN, -INF, 0.0],
    "floor_area_sqm": [None, NAN, INF, 0.0],
    "living_rooms": [None, NAN, 0.0],
    "tenure": [None, "", "freehold", 'It\'s "shared"'],
    "property_type": [None, "", "flat", "Flat ", "Café", "Café"],
    "energy_rating": [None, "", "d", "D ", "Exempt"],
    "price": [None, NAN, INF, -INF, 0.0, -1.0, 100.0, 250_000.0, 250_000.0],
}

# Values substituted one at a time into VALID_CSV_LINE, keyed by field index.
EDGE_CASE_CSV_FIELDS = {
    0: ["", "NA", '"7"', "+7", " 7", "7.0", "-7", "007", "9223372036854775808", "٧"],
    1: ['"a, ""b"", c"', '""', '"NaN"', '"open', 'in"side', '"shut"x', ' "x"', '""""'],
    2: ["a\\", "é🏡", "a\nb", '","', '"a"""', '"""a"'],
    5: [
        "inf",
        "-inf",
        "Inf",
        "nan",
        "NaN",
        "1e3",
        "-1.5E-2",
        "1d",
        "0x1",
        "one",
        "1 ",
        "--1",
    ],
    14: ["0", "13", "", "2147483648", "-1", "06"],
    15: ["1899", "1900", "2100", "2101", "NaN"],
    16: ["", "1,2", '"1"', "1\r"],
}
VALID_CSV_LINE = (
    "1,x,QE1 6XE,Albrenia,QE1,51.5,-0.1,1.0,2,70.0,,Leasehold,Flat,C,6,2020,3e5"
)


def make_sale(sale_id: int, **overrides) -> dict:
    """Return a default sale record with the given field overrides."""
    return {"sale_id": sale_id, **DEFAULT_SALE, **overrides}


def make_notice(notice_id: int, offset_minutes: int, sale_id: int, **overrides) -> dict:
    """Return a sale notice recorded `offset_minutes` after 2024-01-01 00:00 UTC."""
    recorded_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=offset_minutes)
    return {
        "notice_id": notice_id,
        "recorded_at": recorded_at,
        **make_sale(sale_id, **overrides),
    }


def create_df(
    spark: SparkSession, rows: list[dict], table: str = "sold_homes"
) -> DataFrame:
    """Create a DataFrame from rows using the given table's schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the given table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to `data_dir` and return its path. Unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def _generate_edge_case_values(
    dice: random.Random, first_year: int, last_year: int
) -> dict:
    area = float(dice.randrange(30, 200, 5))
    year = dice.randint(first_year, last_year)
    values = {
        "full_address": f"{dice.randrange(99)} {dice.choice('ABCDE')} Road, Town, QE1 6XE",
        "outcode": dice.choice(["QE1", "QE1", "QE2", "QE3"]),
        "latitude": dice.uniform(51.4, 51.6),
        "longitude": dice.uniform(-0.4, 0.1),
        "bathrooms": 1 + area // 90,
        "bedrooms": area // 40 + dice.randrange(2),
        "floor_area_sqm": area,
        "living_rooms": float(dice.randrange(1, 3)),
        "tenure": dice.choice(["Leasehold", "Freehold"]),
        "property_type": dice.choice(["Flat", "Terraced", "Detached", "Bungalow"]),
        "energy_rating": dice.choice("ACDG"),
        "sale_month": dice.choice([1, 2, 3, 5, 6, 8, 9, 11, 12]),
        "sale_year": year,
        "price": 500 * (area * (year - 2008 + dice.random() * 3) // 2),
    }
    edge_cases = {
        name: dice.choice(choices) for name, choices in EDGE_CASE_VALUES.items()
    }
    return values | {
        name: value for name, value in edge_cases.items() if dice.random() < 0.25
    }


def make_edge_case_lines() -> list[dict]:
    """Return raw CSV line records that exercise each validation rule."""
    valid_fields = VALID_CSV_LINE.split(",")
    lines = [
        ",".join([*valid_fields[:position], field, *valid_fields[position + 1 :]])
        for position, fields in EDGE_CASE_CSV_FIELDS.items()
        for field in fields
    ]
    lines += [VALID_CSV_LINE, VALID_CSV_LINE, VALID_CSV_LINE + ",", VALID_CSV_LINE[:20]]
    lines += ["", " ", ",".join(SALE_COLUMNS), "sale_id", "," * 16]
    lines.append(VALID_CSV_LINE.replace("x", '"' + 'a"",' * 20_000 + '"'))
    return [
        {"line_id": i, "file_name": f"f{i % 3}.csv", "line_no": i, "raw_line": line}
        for i, line in enumerate(lines, 1)
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write tables with gaps, non-finite values, ties, confusable text and overlapping months."""
    rng = random.Random(7)
    make_values = partial(_generate_edge_case_values, rng)
    sold = [make_sale(3 * i - 30, **make_values(2015, 2020)) for i in range(400)]
    unpriced = [make_sale(1100 + i, **make_values(2020, 2021)) for i in range(90)]
    unpriced += [
        make_sale(
            2001,
            outcode="NEW",
            property_type="Houseboat",
            energy_rating="Z",
            latitude=60.0,
        ),
        make_sale(2002, sale_year=1900, sale_month=1, longitude=-1e-9, bedrooms=-1e-9),
    ]
    feed = [
        make_notice(i, rng.randrange(5), rng.randrange(40), **make_values(2021, 2022))
        for i in range(150)
    ]
    feed += rng.sample(feed, 30)
    rng.shuffle(feed)
    recipe = [
        ("floor_area_sqm", "bedrooms", "/"),
        ("floor_area_sqm", "bedrooms", "/"),
        ("sale_year", "sale_month", "*"),
        ("latitude", "longitude", "-"),
        ("bedrooms", "bathrooms", "+"),
        ("bedrooms", "bathrooms", "%"),
        ("Bedrooms", "bathrooms", "+"),
        ("sale_id", "bedrooms", "+"),
        ("tenure", "bedrooms", "*"),
        ("price", "it's `odd`", "*"),
    ]
    return write_tables(
        data_dir,
        sold_homes=sold,
        unpriced_homes=unpriced,
        price_template=[
            {"sale_id": sale_id, "price": None} for sale_id in range(1195, 1105, -1)
        ],
        sale_feed=feed,
        sale_csv_lines=make_edge_case_lines(),
        feature_recipe=[
            {"entry_id": entry_id, "left_col": left, "right_col": right, "op": op}
            for entry_id, (left, right, op) in enumerate(recipe, 1)
        ],
    )
