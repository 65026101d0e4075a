"""Tests for license detection against a brute-force phrase search."""

import re

import pyarrow.parquet as pq
import pytest

from quotemill.llm import jobs
from quotemill.llm.license_templates import NOTICES, Template
from quotemill.llm.licenses import find_licenses
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    random_words,
    make_documents_with_edge_cases,
)
from tests.support import values

PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}
BASE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")


def reference_license_search(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_sample_report_matches_reference(spark, sample_dir):
    texts = collect_by_doc_id(jobs.read_table(spark, sample_dir, "documents"), "text")
    report_df = jobs.license_scan(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_executed_plan(report_df)
    )
    actual = collect_by_doc_id(report_df, *BASE_COLUMNS, "labels", "score")
    assert {doc_id: row[:5] for doc_id, row in actual.items()} == {
        i: reference_license_search(text) for i, text in texts.items()
    }
    for doc_id, (*_, base_labels, labels, score) in actual.items():
        assert base_labels in labels
        assert ("gpl-3" in labels) == (
            "General Public License, version 3" in texts[doc_id]
        )
        assert score == bool(labels)


def test_handles_edge_case_rows(spark, tmp_path):
    input_texts = {
        1: "CC-BY-NC cc by nc cc by; UNDER the\nMIT_License",
        2: "under the under the mit license the mit license, apache license version 20",
        3: "under the MİT license, cc by nc, cc by",
        4: " ".join(random_words(1, 100_000)) + " Apache License (Version 2.0)",
        5: "cc by nc " * 3000,
    }
    docs_df, texts = make_documents_with_edge_cases(spark, input_texts)
    pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
    actual = collect_by_doc_id(jobs.license_scan(spark, str(tmp_path)), *BASE_COLUMNS)
    assert actual == {
        doc_id: reference_license_search(text) for doc_id, text in texts.items()
    }
    assert actual[1] == (12, 3, 0, 8, "cc-by-nc,mit")
    assert find_licenses(make_documents(spark, [])).collect() == []


def test_matches_edited_notice_across_alignment_diagonals(spark):
    notice = next(template for template in NOTICES if template.label == "mit")
    words = re.findall(r"\w+", notice.text)
    edited = [
        *words[:10],
        "two",
        "more",
        *words[10:25],
        *words[26:35],
        "other",
        *words[36:],
    ]
    shuffled = [
        word
        for start in reversed(range(0, len(words), 4))
        for word in words[start : start + 4]
    ]
    texts = [
        random_words(1, 7) + edited + random_words(2, 5),
        words[: len(words) // 2],
        shuffled,
        words,
    ]
    matches_df = find_licenses(make_documents(spark, enumerate(map(" ".join, texts))))
    assert values(matches_df, "doc_id", "label", "first_word", "n_words", "score") == [
        (0, "mit", 7, len(words) + 1, pytest.approx(1 - 4 / len(words))),
        (3, "mit", 0, len(words), 1.0),
    ]


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        find_licenses(make_documents(spark, []), [Template("mit", "MIT license")])
