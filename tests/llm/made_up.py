"""Synthetic test data: random text and edge-case documents."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablecast.sources.tables import create_small_df

SYLLABLES_BY_LANG = {
    "en": ("th", "ing", "er", "wh", "ou", "st", "and", "ly"),
    "fr": ("eau", "é", "oi", "que", "ç", "ment", "aux", "è"),
    "de": ("sch", "ung", "ä", "keit", "tz", "ü", "pf", "ich"),
}
# Intermediate and output column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "row record words windows lines failures n_words kept score size key place range shard slot "
    "digest node class_id n_links length piece ids count template rejected guess payload a.b"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random words from a language's syllables, with occasional line breaks."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.randint(2, 4)))
        + rng.choice(" " * 19 + "\n")
        for _ in range(num_words)
    ).strip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, empty and very long texts, and duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "x"),
        (5, "12 34 !!"),
        (
            6,
            "naïve\u00a0café \u2003 漢字かな 🙂🙂 \x00 İ\u212a it's <|endoftext|> \n\n end  ",
        ),
        (7, generate_text(7, 120)),
        (7, generate_text(7, 120)),
        (8, generate_text(8, 90)),
        (8, generate_text(9, 70, "fr")),
        (None, generate_text(10, 80)),
        (None, None),
        (-(2**63), "same line\n" * 40),
        (2**63 - 1, generate_text(11, 150_000)),
        (12, "z" * 30_000),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with the conflicting columns added."""
    return add_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string").repartition(3)
    )
