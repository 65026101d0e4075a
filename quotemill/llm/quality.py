"""Threshold-based document quality rules, compiled into a projection with no shuffles or UDFs."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.expressions import WORD_PATTERN, bind, split_lines, words

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a and are as be by for from have in is it of on that the this to was with
    au avec dans de des du elle en est et la le les par pas pour que qui sur un une
    auf das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el es las los no para por se su una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Require the metric named by ``measure`` to be between ``least`` and ``most``, inclusive."""

    measure: str
    least: float = -math.inf
    most: float = math.inf


# Based on the filters in Rae et al., "Scaling Language Models", 2021, appendix A.
RULES = (
    QualityRule("n_words", least=50),
    QualityRule("mean_word_length", least=3, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("letterless_word_ratio", most=0.2),
    QualityRule("upper_case_ratio", most=0.3),
    QualityRule("stop_word_ratio", least=0.02),
    QualityRule("repeat_word_ratio", most=0.5),
    QualityRule("duplicate_line_ratio", most=0.5),
    QualityRule("bullet_line_ratio", most=0.9),
    QualityRule("ellipsis_line_ratio", most=0.3),
)

# Maps each ratio to its (numerator, denominator) count columns.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letterless_word_ratio": ("n_letterless_words", "n_words"),
    "upper_case_ratio": ("n_upper_case", "word_chars"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Compute quality metrics per document and evaluate the rules, which may reference any output count or ratio.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, the counts, the ratios,
    ``failed_rules`` and ``kept``. Null text is treated as empty, ratios with a zero denominator are 0, and thresholds
    are inclusive. Text is never truncated, empty input returns no rows, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines_with_words = F.filter(
        split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized_df = docs.select(
        "doc_id",
        text.alias("text"),
        words(text).alias("words"),
        lines_with_words.alias("lines"),
    )
    count_exprs = _count_expressions(stop_words)
    counts_df = tokenized_df.select(
        "doc_id", *[expr.cast("long").alias(name) for name, expr in count_exprs.items()]
    )

    metrics = {name: F.col(name) for name in count_exprs}
    metrics |= {
        name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
        for name, operands in _RATIOS.items()
    }
    if unknown_metrics := sorted({rule.measure for rule in rules} - metrics.keys()):
        raise ValueError(f"unknown measures: {', '.join(unknown_metrics)}")
    violations = [
        F.when(~metrics[rule.measure].between(rule.least, rule.most), rule.measure)
        for rule in rules
    ]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return counts_df.withColumns(
        metrics | {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    )


def _count_expressions(stop_words: Collection[str]) -> dict[str, Column]:
    """Build count expressions over the ``text``, ``words`` and ``lines`` columns. ``lines`` omits lines with no words."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern)))

    return {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_upper_case": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
        "n_stop_words": F.size(
            F.filter("words", lambda word: word.isin(sorted(stop_words)))
        ),
        "n_repeat_words": _count_repeated_trigram_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_bullet_lines": count_matching_lines(r"\A\s*+[-*•‣◦]"),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*+\z"),
    }


def _count_repeated_trigram_words(tokens: Column) -> Column:
    """Count the words covered by a repeated trigram. Trigrams are sorted so that duplicates are adjacent."""
    n_trigrams = F.size(tokens) - 2
    slices = [
        F.slice(tokens, start, n_trigrams).alias(name)
        for start, name in enumerate(("first", "second", "third"), 1)
    ]
    trigrams = F.arrays_zip(*slices, F.sequence(F.lit(1), n_trigrams).alias("at"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            curr = sorted_trigrams[i]
            prev = sorted_trigrams[i - 1]
            return (
                (curr.third == prev.third)
                & (curr.second == prev.second)
                & (curr.first == prev.first)
            )

        def get_word_positions(i: Column) -> Column:
            return F.array(
                *[
                    sorted_trigrams[i - lag].at + offset
                    for lag in (0, 1)
                    for offset in range(3)
                ]
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_trigrams) - 1), equals_previous
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return F.when(
        n_trigrams >= 2, bind(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)
