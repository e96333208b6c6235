"""Quality rules as a ledger of failure bits, in built-in functions only.

Reading the texts is the dear part, so it happens once: the ledger keeps each document's
measurements and one bit per rule that it fails. A policy is then a mask over those bits, and
questions such as "what would we keep without this rule?" are sums over the few distinct masks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.documents import select_texts
from ordermill.operators.frames import with_columns_no_pushdown

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRule:
    """`fails` is SQL over the measurements. A rule keeps its `bit`, 0 to 62, for ever."""

    bit: int
    name: str
    fails: str

    def __post_init__(self):
        if not 0 <= self.bit <= 62:
            raise ValueError(f"the bit of rule {self.name} must be from 0 to 62")

    @property
    def mask(self) -> int:
        return 1 << self.bit


@dataclass(frozen=True)
class QualityPolicy:
    """Reject documents that fail any `hard` rule, or more than `tolerated` of the `soft` ones."""

    version: int
    hard: tuple[QualityRule, ...]
    soft: tuple[QualityRule, ...] = ()
    tolerated: int = 1

    def keeps(self, failure_bits: Column) -> Column:
        hard, soft = (
            sum({rule.mask for rule in rules}) for rules in (self.hard, self.soft)
        )
        warnings = bit_count(failure_bits.bitwiseAND(soft))
        return (failure_bits.bitwiseAND(hard) == 0) & (warnings <= self.tolerated)


TOO_SHORT = QualityRule(0, "too_short", "n_words < 10")
REPETITIVE = QualityRule(1, "repetitive", "100 * n_repeat_words > 20 * n_words")
SYMBOL_HEAVY = QualityRule(2, "symbol_heavy", "100 * n_symbols > 25 * n_words")
UPPERCASE_HEAVY = QualityRule(3, "shouting", "100 * n_capitals > 50 * word_chars")
DUPLICATE_LINES = QualityRule(4, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines")
ODD_WORD_LENGTH = QualityRule(
    5, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"
)
DIGIT_HEAVY = QualityRule(6, "digit_heavy", "100 * n_digits > 30 * word_chars")
LIST_LIKE = QualityRule(7, "list_like", "n_lines >= 10 AND n_words < 3 * n_lines")

RULES = (
    TOO_SHORT,
    REPETITIVE,
    SYMBOL_HEAVY,
    UPPERCASE_HEAVY,
    DUPLICATE_LINES,
    ODD_WORD_LENGTH,
    DIGIT_HEAVY,
    LIST_LIKE,
)

BASE_POLICY = QualityPolicy(1, hard=(TOO_SHORT, REPETITIVE))
CURRENT_POLICY = QualityPolicy(
    2,
    hard=(*BASE_POLICY.hard, SYMBOL_HEAVY, UPPERCASE_HEAVY),
    soft=(DUPLICATE_LINES, ODD_WORD_LENGTH, DIGIT_HEAVY, LIST_LIKE),
)


def compute_quality_metrics(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Each row's `doc_id`, measurements and `failure_bits`, without a shuffle. Store the result.

    A null or empty text measures 0 throughout and fails only `too_short`. Texts of any length are
    measured whole. Repeated rows and rows without an id each get their entry.
    """
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("two rules share a bit")
    failures = (when(expr(rule.fails), rule.mask).otherwise(0) for rule in rules)
    failure_bits = reduce(Column.bitwiseOR, failures, lit(0).cast("long"))
    return _compute_text_metrics(select_texts(docs)).withColumn(
        "failure_bits", failure_bits
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add whether the policy has `kept` each document, and the names of its `failed_rules`."""
    bits = col("failure_bits")
    failed = (
        when(_fails_rule(bits, rule), rule.name)
        for rule in (*policy.hard, *policy.soft)
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(bits),
            "policy_version": lit(policy.version),
            "failed_rules": concat_ws(",", *failed),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy]
) -> DataFrame:
    """What each rule of each policy does; no rows for an empty ledger.

    `n_failed` documents fail the rule, the policy keeps `n_kept`, and it would keep
    `n_kept_without` if the rule were waived. `overlap_bits` are the other rules that some of the
    failing documents fail too, and `implied_bits` those that all of them fail.
    """
    bits = col("failure_bits")
    cases = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule.name).alias("rule"),
            policy.keeps(bits).alias("kept"),
            policy.keeps(bits.bitwiseAND(~rule.mask)).alias("kept_without"),
            when(_fails_rule(bits, rule), bits.bitwiseAND(~rule.mask)).alias(
                "other_failures"
            ),
        )
        for policy in policies
        for rule in (*policy.hard, *policy.soft)
    ]
    return (
        ledger.groupBy("failure_bits")
        .agg(F.count("*").alias("documents"))
        .select("documents", inline(array(*cases)))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(IF(other_failures IS NULL, 0, documents)) AS n_failed"),
            expr("sum(IF(kept, documents, 0)) AS n_kept"),
            expr("sum(IF(kept_without, documents, 0)) AS n_kept_without"),
            expr("zeroifnull(bit_or(other_failures)) AS overlap_bits"),
            expr("zeroifnull(bit_and(other_failures)) AS implied_bits"),
        )
    )


def _fails_rule(failure_bits: Column, rule: QualityRule) -> Column:
    return failure_bits.bitwiseAND(rule.mask) != 0


def _compute_text_metrics(texts: DataFrame) -> DataFrame:
    parts = {
        "words": regexp_extract_all("text", lit(_WORD_PATTERN), 0),
        "lines": F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    }
    measurements = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("text", lit("[0-9]")),
    }
    longs = {name: value.cast("long") for name, value in measurements.items()}
    return with_columns_no_pushdown(
        with_columns_no_pushdown(texts, parts), longs
    ).select("doc_id", *longs)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Sorting brings equal windows together. Most texts need no sort, because already the hashes of
    their windows all differ.
    """
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    count = size(words) - _WINDOW_WORDS + 1

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_WINDOW_WORDS)]

    hashes = transform(starts, lambda at: xxhash64(*window(at)))
    windows = transform(
        starts,
        lambda at: struct(concat_ws(" ", *window(at)).alias("words"), at.alias("at")),
    )
    repeated = _bind_once(sort_array(windows), _find_repeat_starts)
    return (
        when(count < 2, 0)
        .when(size(array_distinct(hashes)) == count, 0)
        .otherwise(_bind_once(repeated, _count_covered_words))
    )


def _find_repeat_starts(windows: Column) -> Column:
    def equals_a_neighbour(window: Column, place: Column) -> Column:
        before, after = (get(windows, place + step)["words"] for step in (-1, 1))
        return (window["words"] == before) | (window["words"] == after)

    return sort_array(F.filter(windows, equals_a_neighbour)["at"])


def _count_covered_words(starts: Column) -> Column:
    added = transform(
        starts, lambda at, place: least(at - get(starts, place - 1), lit(_WINDOW_WORDS))
    )
    return aggregate(added, lit(0), lambda total, words: total + words)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often the body's lambdas mention it."""
    return transform(array(value), lambda bound: body(bound))[0]
