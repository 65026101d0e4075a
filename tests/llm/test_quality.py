"""Tests for quality rules against pure-Python reference counts and the sample labels."""

import re
from collections import Counter

import pytest

from quotemill.llm import jobs
from quotemill.llm.quality import QualityRule, apply_quality_rules
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    random_words,
    make_documents_with_edge_cases,
)
from tests.support import values

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_report_matches_reference_and_labels(spark, sample_dir):
    report_df = jobs.quality_report(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange|Generate", get_executed_plan(report_df))
    actual = collect_by_doc_id(report_df, *COUNT_COLUMNS, "base_failed", "kept")
    for doc_id, text in collect_by_doc_id(
        jobs.read_table(spark, sample_dir, "documents"), "text"
    ).items():
        counts = reference_quality_counts(text)
        assert actual[doc_id][:6] == (
            *counts,
            counts[0] < 50 or 100 * counts[4] > 50 * counts[0],
        )
    assert not any(base_failed and kept for *_, base_failed, kept in actual.values())
    labels = collect_by_doc_id(jobs.read_table(spark, sample_dir, "labels"), "quality")
    is_correct = [
        actual[doc_id][6] == bool(label)
        for doc_id, label in labels.items()
        if not actual[doc_id][5]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_case_rows(spark):
    input_texts = {
        1: "a a a a",
        2: "a b c",
        3: "x <y>\nx <y>\n \n \nx <y>\r\n",
        4: "\n".join(random_words(1, 100_000)),
        5: "again and " * 50_000,
    }
    docs_df, _ = make_documents_with_edge_cases(spark, input_texts)
    expected = Counter(
        (row.doc_id, *reference_quality_counts(row.text or ""))
        for row in docs_df.collect()
    )
    assert (
        Counter(
            values(
                apply_quality_rules(docs_df).filter("not kept"),
                "doc_id",
                *COUNT_COLUMNS,
            )
        )
        == expected
    )
    assert apply_quality_rules(make_documents(spark, [])).collect() == []


def test_reports_each_failed_rule_by_name(spark):
    words = [
        word
        for i, stem in enumerate(random_words(2, 40))
        for word in (("the", "of")[i % 2], f"{stem}ra")
    ]
    lines = [" ".join(words[start : start + 8]) for start in range(0, 80, 8)]
    texts = {
        None: " ".join(words[:50]),
        "n_words": " ".join(words[:49]),
        "mean_word_length": " ".join([*words, "x" * 900]),
        "symbols_per_word": " ".join(words) + "#" * 9,
        "letterless_word_ratio": " ".join([*words, *map(str, range(100, 130))]),
        "upper_case_ratio": " ".join(
            word if len(word) < 4 else word.upper() for word in words
        ),
        "stop_word_ratio": " ".join(random_words(3, 80, "ka lo mi ne ta")),
        "repeat_word_ratio": " ".join(words * 2),
        "duplicate_line_ratio": "\nso\nso\n".join(lines),
        "bullet_line_ratio": "\n".join(f"•{line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    actual = collect_by_doc_id(
        apply_quality_rules(make_documents(spark, enumerate(texts.values()))),
        "failed_rules",
    )
    assert actual == {
        doc_id: [rule_name] if rule_name else []
        for doc_id, rule_name in enumerate(texts)
    }


def test_applies_and_validates_custom_rules(spark):
    docs_df = make_documents(spark, [(1, "one\ntwo"), (2, "one")])
    assert collect_by_doc_id(
        apply_quality_rules(docs_df, [QualityRule("n_lines", least=2)]), "kept"
    ) == {1: True, 2: False}
    with pytest.raises(ValueError, match="unknown measures: charm"):
        apply_quality_rules(docs_df, [QualityRule("charm", least=1)])
