"""Tests for substring and suffix-array deduplication against a brute-force reference."""

import hashlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import exchange, jobs
from quotemill.llm.arrays import sizes_to_offsets
from quotemill.llm.substring_dedup import remove_repeated_windows
from quotemill.llm.suffix_array import build_suffix_arrays
from quotemill.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    random_words,
    generate_overlapping_texts,
    make_documents_with_edge_cases,
)


def reference_passage_dedup(sequences, window):
    """Return the sequence length, retained items and removed spans for each document ID."""
    first_doc_by_window, result = {}, {}
    for doc_id, items in sorted(sequences.items()):
        removal_mask = [False] * len(items)
        for start in range(len(items) - window + 1):
            if (
                first_doc_by_window.setdefault(items[start : start + window], doc_id)
                < doc_id
            ):
                removal_mask[start : start + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(items)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_items = [
            item for item, is_removed in zip(items, removal_mask) if not is_removed
        ]
        result[doc_id] = (
            len(items),
            kept_items,
            [{"start": run[0], "end": run[-1] + 1} for run in runs],
        )
    return result


def generate_edge_case_texts():
    words = random_words("long", 40_000)
    return generate_overlapping_texts(1, 150) | {
        5001: " ".join(words),
        5003: " ".join(
            [*words[20_000:20_050], "stop", *words[-49:], "stop", *words[-50:]]
        ),
        5005: "la " * 30_000,
        5007: "la " * 60,
        5009: " ".join(random_words("echo", 70) * 3),
        -5: "x" * 100_000 + " " + "é" * 40,
        5011: "y" + "x" * 70 + " è" + "é" * 30,
    }


@pytest.mark.parametrize(("window", "first_length"), [(50, 13), (3, 1)])
def test_word_windows_match_brute_force(spark, window, first_length):
    docs_df, texts = make_documents_with_edge_cases(spark, generate_edge_case_texts())
    actual = collect_by_doc_id(
        remove_repeated_windows(docs_df, window, first_length),
        "n_words",
        "text",
        "removed",
    )
    actual = {
        doc_id: (n_words, text.encode().split(), spans)
        for doc_id, (n_words, text, spans) in actual.items()
    }
    assert actual == reference_passage_dedup(
        {doc_id: tuple(text.encode().split()) for doc_id, text in texts.items()}, window
    )


def test_texts_without_duplicates_are_unchanged(spark):
    texts = {doc_id: "\t".join(random_words(doc_id, 80)) + "\n" for doc_id in range(3)}
    assert (
        collect_by_doc_id(
            remove_repeated_windows(make_documents(spark, texts.items())), "text"
        )
        == texts
    )


@pytest.mark.parametrize(("window", "crowd"), [(50, 64), (19, 2)])
def test_byte_windows_match_brute_force(spark, window, crowd):
    docs_df, texts = make_documents_with_edge_cases(spark, generate_edge_case_texts())
    actual = collect_by_doc_id(
        remove_repeated_bytes(docs_df, window, crowd), "n_bytes", "kept", "removed"
    )
    actual = {
        doc_id: (n_bytes, list(kept_bytes), spans)
        for doc_id, (n_bytes, kept_bytes, spans) in actual.items()
    }
    assert actual == reference_passage_dedup(
        {doc_id: text.encode() for doc_id, text in texts.items()}, window
    )


def test_sample_byte_report_matches_brute_force(spark, sample_dir):
    texts = collect_by_doc_id(jobs.read_table(spark, sample_dir, "documents"), "text")
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(bytes(kept_bytes)).hexdigest(),
        )
        for doc_id, (n_bytes, kept_bytes, spans) in reference_passage_dedup(
            {i: text.encode() for i, text in texts.items()}, 50
        ).items()
    }
    report_df = jobs.suffix_array_dedup(spark, sample_dir)
    assert (
        collect_by_doc_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_bytes])
def test_handles_empty_input_and_rejects_invalid_window(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least"):
        operator(make_documents(spark, []), window=0)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"aab\x00\xff"), max_size=60).map(bytes), max_size=5
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    offsets = sizes_to_offsets([len(text) for text in texts])
    expected = [
        offset + start
        for text, offset in zip(texts, offsets)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert build_suffix_arrays(b"".join(texts), offsets).tolist() == expected


def test_check_values_resolve_key_collisions():
    occurrences = exchange.places(np.arange(4), 0, key=7, check=np.array([1, 2, 1, 2]))
    assert exchange.in_an_earlier_document(occurrences).marked.tolist() == [
        False,
        False,
        True,
        True,
    ]


def test_hot_key_emits_one_representative_per_task_and_resolves_in_bounded_bucket(
    monkeypatch,
):
    monkeypatch.setattr(exchange, "_PLACES_PER_BUCKET", 2)
    shuffle = exchange.Exchange(
        exchange.in_an_earlier_document,
        exchange.BlockPartitioner(3),
        buckets=1,
        short_keys=False,
    )
    map_outputs = [
        shuffle.send(exchange.places(np.arange(start, 1000, 20), 0, key=7))
        for start in reversed(range(20))
    ]
    assert all(
        len(exchange._unpack_occurrences(representatives["places"])) == 1
        for representatives, _ in map_outputs
    )
    result_batches = shuffle._judge_bucket(
        batch.append_column("bucket", batch["target"])
        for pair in map_outputs
        for batch in pair
    )
    duplicates = np.concatenate(
        [exchange._unpack_occurrences(batch["places"]) for batch in result_batches]
    )
    assert sorted(duplicates["doc_id"]) == list(range(1, 1000))
