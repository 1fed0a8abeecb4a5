"""Heuristic quality rules with a failure bitmask, using only DataFrame operations.

Text metrics and rules are evaluated once, without a shuffle. The metrics table stores the counts
and one failure bit per rule. Policies and ablations read only that table, so trying another policy
never rescans the texts.

Words are split on ASCII whitespace, and blank lines are ignored. Null text has no words, so it
fails ``few_words``. Every row is evaluated independently, regardless of its id. Only the
``doc_id`` and ``text`` columns are read.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    concat_ws,
    count,
    explode,
    expr,
    get,
    least,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from kerbside.llm.documents import text_or_empty
from kerbside.llm.expressions import let, trim_whitespace, word_windows, words

REPEAT_WINDOW = 5

# Failure condition for each rule. Order determines bit position, so add new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "digits": "100 * n_digits > 30 * word_chars",
    "unfinished_lines": "100 * n_sentence_lines < 12 * n_lines",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}

# The rules that reject a document under every policy.
BASE_RULES = ("few_words", "repeated_words")


def rule_bitmask(rules: Iterable[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no base or ``hard`` rules and at most ``tolerance`` soft rules."""

    version: int
    hard: tuple[str, ...] = ()
    soft: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        passes_hard = failure_bits.bitwiseAND(rule_bitmask(BASE_RULES + self.hard)) == 0
        return passes_hard & (
            bit_count(failure_bits.bitwiseAND(rule_bitmask(self.soft)))
            <= self.tolerance
        )


_JUNK_RULES = ("symbols", "shouting")
_WARNING_RULES = tuple(name for name in RULES if name not in BASE_RULES + _JUNK_RULES)
BASE_POLICY = QualityPolicy(version=1)
STANDARD_POLICY = QualityPolicy(
    version=2, hard=_JUNK_RULES, soft=_WARNING_RULES, tolerance=1
)
STRICT_POLICY = QualityPolicy(version=3, hard=_JUNK_RULES + _WARNING_RULES)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics referenced by the rules."""
    text = col("text")
    word_array = col("words")
    lines = col("lines")

    def count_chars(char_class: str) -> Column:
        return length(concat_ws("", regexp_extract_all(text, lit(f"{char_class}+"), 0)))

    def count_matching_lines(substring_fn, pattern: str) -> Column:
        return size(
            F.filter(
                lines,
                lambda line: substring_fn(trim_whitespace(line), lit(3)).rlike(pattern),
            )
        )

    metrics = {
        "n_words": size(word_array),
        "word_chars": length(concat_ws("", word_array)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(
            word_windows(word_array, REPEAT_WINDOW), _count_repeated_words
        ),
        "n_lines": size(lines),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_digits": count_chars("[0-9]"),
        "n_sentence_lines": count_matching_lines(right, "[.!?。\"”']$"),
        "n_bullet_lines": count_matching_lines(left, "^[-*•‣◦]"),
        "n_ellipsis_lines": count_matching_lines(right, r"(\.\.\.|…)$"),
    }
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: trim_whitespace(line) != ""
    )
    return (
        documents.select("doc_id", text_or_empty().alias("text"))
        .select("*", words(text).alias("words"), non_blank_lines.alias("lines"))
        .select(
            "doc_id",
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-gram windows. Sorting keeps this O(n log n)."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                *(get(sorted_windows, index + offset)["window"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    indexed_windows = transform(
        windows, lambda x, index: struct(x.alias("window"), index.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    starts = let(sort_array(indexed_windows), find_duplicate_starts)
    return when(all_distinct, 0).otherwise(let(starts, count_covered_words))


def write_quality_metrics(documents: DataFrame, path: str) -> DataFrame:
    """Write the metrics and ``failure_bits`` to a new Parquet table and return that table."""
    bitmask_expr = " | ".join(
        f"if({RULES[name]}, {bit}L, 0L)" for name, bit in RULE_BITS.items()
    )
    metrics = compute_quality_metrics(documents).withColumn(
        "failure_bits", expr(bitmask_expr)
    )
    metrics.write.parquet(path)
    return documents.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``base_failed``, ``kept``, ``failed_rules`` and ``policy_version`` columns."""
    failure_bits = col("failure_bits")
    return metrics.withColumns(
        {
            "base_failed": failure_bits.bitwiseAND(rule_bitmask(BASE_RULES)) != 0,
            "kept": policy.keeps(failure_bits),
            "failed_rules": _rule_names(failure_bits),
            "policy_version": lit(policy.version),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Measure the effect of disabling each rule under a policy. Empty input yields no rows.

    For each ``rule``, report how many documents fail it, how many documents and words would be
    recovered without it, and which other rules always fail along with it.
    """
    failure_patterns = metrics.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = map_from_arrays(lit(list(RULE_BITS)), lit(list(RULE_BITS.values())))
    failure_bits = col("failure_bits")
    fails_rule = failure_bits.bitwiseAND(col("bit")) != 0
    other_failures = failure_bits.bitwiseAND(bitwise_not("bit"))
    is_recovered = ~policy.keeps(failure_bits) & policy.keeps(other_failures)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        failure_patterns.select("*", explode(rules).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", is_recovered).alias("n_regained"),
            sum_if("words", is_recovered).alias("words_regained"),
            _rule_names(bit_and(when(fails_rule, other_failures))).alias("always_with"),
        )
        .withColumn("policy_version", lit(policy.version))
    )


def _rule_names(bitmask: Column) -> Column:
    names = [
        when(bitmask.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    ]
    return array_compact(array(*names))
