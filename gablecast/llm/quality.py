"""Quality rules, evaluated once into a ledger of per-document metrics and failure bits.

A policy is a bitmask over those bits. Once the ledger is persisted, applying a new policy or
running a rule ablation needs only bitwise operations, without rescanning the text. Only built-in
Spark functions are used, and computing the ledger requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablecast.llm.frames import struct_constants, text_or_empty

WORD = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 3
# The character class counted by each metric.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_letters": r"[\p{L}\p{M}]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
}
# Failure condition per rule. Order determines the bits in persisted ledgers, so append new rules.
RULES = {
    "too_short": "n_words < 50",
    "mostly_repeats": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "mostly_repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_capitals": "100 * n_capitals > 50 * n_letters",
    "many_digits": "100 * n_digits > 30 * word_chars",
    "some_repeats": "100 * n_repeat_words > 20 * n_words",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := [rule for rule in self.rules if rule not in RULES]:
            raise ValueError(f"no such rule: {', '.join(unknown)}")

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self) -> Column:
        """Return a predicate matching ledger rows that pass all of the policy's rules."""
        return F.col("failures").bitwiseAND(self.mask) == 0


BASE = Policy(1, ("too_short", "mostly_repeats"))
STANDARD = Policy(
    2,
    (
        *BASE.rules,
        "odd_word_length",
        "many_symbols",
        "mostly_repeated_lines",
        "few_letters",
        "mostly_capitals",
        "many_digits",
    ),
)
STRICT = Policy(3, (*STANDARD.rules, "some_repeats", "some_repeated_lines", "too_long"))
POLICIES = (BASE, STANDARD, STRICT)


def ledger(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, full-text metrics and ``failures`` bitmask (one bit per rule).

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once.

    Null or empty text scores 0 on every metric and fails ``too_short``. Duplicate rows and rows
    with a null id each get their own entry. Empty input returns no rows. Other columns are ignored.
    """
    return _evaluate_rules(docs, F.col("doc_id")).withColumnRenamed("row", "doc_id")


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass the policy, preserving all input columns regardless of name."""
    return _evaluate_rules(docs, F.struct("*")).filter(policy.keeps()).select("row.*")


def compute_ablations(
    ledger_df: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the impact of each rule in each policy, using only the ledger.

    Returns, per ``version`` and ``rule``: counts of documents that pass the policy and that fail
    the rule, the documents and words recovered by removing the rule, and bitmasks of the rules that
    ever and always fail with it (null if it never fails). An empty ledger returns no rows.
    """
    policy_rules = struct_constants(
        [
            (p.version, p.mask, rule, RULE_BITS[rule])
            for p in policies
            for rule in p.rules
        ],
        "version int, mask long, rule string, bit long",
    )
    return (
        ledger_df.groupBy("failures")
        .agg(F.count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("*", F.inline(policy_rules))
        .groupBy("version", "rule")
        .agg(
            F.expr("sum(if(failures & mask = 0, docs, 0)) AS kept_docs"),
            F.expr("sum(if(failures & bit != 0, docs, 0)) AS failing_docs"),
            F.expr("sum(if(failures & mask = bit, docs, 0)) AS regained_docs"),
            F.expr("sum(if(failures & mask = bit, words, 0)) AS regained_words"),
            F.expr(
                "bit_or(failures ^ bit) FILTER (WHERE failures & bit != 0) AS ever_with"
            ),
            F.expr(
                "bit_and(failures ^ bit) FILTER (WHERE failures & bit != 0) AS always_with"
            ),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Compute the metrics and failure bitmask, keeping ``passthrough`` as the ``row`` column."""
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
        **{
            name: _count_characters(pattern)
            for name, pattern in CHARACTER_CLASSES.items()
        },
    }
    metrics_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    failures_sql = " | ".join(
        f"if({RULES[rule]}, {bit}L, 0L)" for rule, bit in RULE_BITS.items()
    )
    return (
        docs.select(passthrough.alias("row"), text_or_empty().alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), 0))
        .withColumn("windows", _sorted_windows(F.col("words")))
        .withColumn("repeats", _repeated_starts(F.col("windows")))
        .withColumn(
            "lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
        )
        # The generator blocks predicate pushdown, which would recompute a metric per reference.
        .select("row", F.inline(F.array(metrics_struct)))
        .withColumn("failures", F.expr(failures_sql))
    )


def _count_characters(pattern: str) -> Column:
    return F.length("text") - F.length(F.regexp_replace("text", f"{pattern}+", ""))


def _sorted_windows(words: Column) -> Column:
    """Return each n-gram's words and start position, sorted so that duplicates are adjacent."""
    count = F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    shifted = [
        F.slice(words, n + 1, count).alias(f"word_{n}") for n in range(WINDOW_WORDS)
    ]
    starts = F.slice(F.sequence(F.lit(0), count), 1, count).alias("start")
    return F.sort_array(F.arrays_zip(*shifted, starts))


def _repeated_starts(ngrams: Column) -> Column:
    def is_equal(left: Column, right: Column) -> Column:
        fields = [f"word_{n}" for n in reversed(range(WINDOW_WORDS))]
        return reduce(and_, (left[field] == right[field] for field in fields))

    def is_repeated(ngram: Column, i: Column) -> Column:
        return is_equal(ngram, F.get(ngrams, i - 1)) | is_equal(
            ngram, F.get(ngrams, i + 1)
        )

    return F.sort_array(F.filter(ngrams, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by n-grams at the sorted ``starts``, counting overlaps once."""

    def count_new_words(start: Column, i: Column) -> Column:
        return F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
    )
