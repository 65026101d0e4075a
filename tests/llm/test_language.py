"""Tests for language identification on held-out documents and against naive Bayes without feature hashing."""

import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quotemill.llm import jobs
from quotemill.llm.language import identify_languages, train_language_model
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    make_documents,
    random_words,
)
from tests.support import values

# Syllables for two synthetic languages.
SYLLABLES = {"ka": "ka lo mi ne su", "жу": "жу ра ди ко"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, " ".join(random_words(1, 300, syllables)), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    return train_language_model(
        make_documents(
            spark, [*rows, (3, None, "xx"), (4, "zzz", None), (5, "zzz", "und")]
        )
    )


def test_held_out_accuracy(spark, sample_dir):
    labels = collect_by_doc_id(jobs.read_table(spark, sample_dir, "documents"), "lang")
    predictions = collect_by_doc_id(
        jobs.language_id(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    assert {i: row[0] for i, row in predictions.items()} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in labels
    }
    assert all(0 <= score <= 1 for *_, score in predictions.values())
    is_correct = [
        lang_pred == labels[doc_id]
        for doc_id, (held_out, lang_pred, _) in predictions.items()
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            (i, "secret", "zz")
            if zlib.crc32(str(i).encode()) % 4 == 2
            else (i, "open", "aa")
        )
        for i in range(20)
    ]
    pq.write_table(
        make_documents(spark, rows).toArrow(), tmp_path / "documents.parquet"
    )
    assert set(
        collect_by_doc_id(jobs.language_id(spark, str(tmp_path)), "lang_pred").values()
    ) == {"aa"}


def test_score_matches_naive_bayes_posterior(spark):
    def extract_ngrams(text):
        padded = f" {text} "
        return [
            ngram
            for n in (1, 2, 3)
            for i in range(len(padded) - n + 1)
            if (ngram := padded[i : i + n]).strip()
        ]

    counts = {
        "x": Counter(extract_ngrams("abab ba") + extract_ngrams("aab")),
        "y": Counter(extract_ngrams("bcb cab")),
    }
    vocab = counts["x"] + counts["y"]
    weights = {}
    for lang, prior in {"x": 2 / 3, "y": 1 / 3}.items():
        total = counts[lang].total() + 0.5 * len(vocab)
        likelihood = math.prod(
            (counts[lang][ngram] + 0.5) / total
            for ngram in extract_ngrams("cba b")
            if ngram in vocab
        )
        weights[lang] = prior * likelihood ** (1 / 3)
    trained_model = train_language_model(
        make_documents(
            spark, [(1, "abab ba", "x"), (2, "aab", "x"), (3, "bcb cab", "y")]
        )
    )
    predictions_df = identify_languages(
        make_documents(spark, [(1, "CBA,b")]), trained_model
    )
    best_lang = max(weights, key=weights.get)
    assert values(predictions_df, "lang_pred", "score") == [
        (best_lang, pytest.approx(weights[best_lang] / sum(weights.values())))
    ]


def test_handles_edge_case_rows(spark, model):
    long_text = " ".join(
        random_words(2, 3000, SYLLABLES["ka"])
        + random_words(3, 100_000, SYLLABLES["жу"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² _ 😀 ́"),
        (4, "KALO mine", "жу"),
        (4, "KALO mine", "жу"),
        (None, long_text),
    ]
    docs_df = make_documents(spark, [*rows, (5, "漢")], clashing=True)
    predictions_df = identify_languages(docs_df, model)
    assert model.languages == ("ka", "жу")
    assert set(predictions_df.columns) == {
        *docs_df.columns,
        *CONFLICTING_COLUMNS,
        "lang_pred",
    }
    full_confidence = pytest.approx(1)
    assert values(predictions_df, "doc_id", "lang_pred", "score") == [
        *[(doc_id, "und", 0.0) for doc_id in (1, 2, 3)],
        *[(4, "ka", full_confidence)] * 2,
        (5, "ka", 0.5),
        (None, "жу", full_confidence),
    ]
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = identify_languages(
        make_documents(spark, [(1, "text")]),
        train_language_model(make_documents(spark, [])),
    )
    assert values(predictions_df, "lang_pred", "score") == [("und", 0.0)]
