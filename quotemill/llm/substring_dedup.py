"""Substring deduplication: remove word sequences that already appear in an earlier document.

A long window can only be a duplicate if every shorter window inside it is too, so all short windows are compared first
using cheap hash keys. Only the spans where they repeat are extracted and compared at twice the window length. This
continues until the full window length is reached or no candidates remain. The final pass compares 128-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm import exchange
from quotemill.llm.arrays import HASH_MULTIPLIERS, TextBuffer, mix64, window_positions
from quotemill.llm.corpus import Corpus
from quotemill.llm.exchange import (
    BlockPartitioner,
    Exchange,
    in_an_earlier_document,
    in_several_documents,
)
from quotemill.llm.plumbing import ScratchTables, checkpoint_table

_BYTES_PER_WORD = 6


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, first_length: int = 13
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the original
    input, and repeats within a single document are ignored. ``first_length`` is the initial window length before
    doubling; it only affects performance.

    Returns one row per document: ``doc_id``, the remaining ``text`` with its whitespace preserved, the input word count
    ``n_words``, and the ``removed`` spans as zero-based, end-exclusive word indices. Null text is treated as empty,
    text is never truncated, and empty input returns no rows. Null and duplicate ids are handled by ``Corpus.of``.
    Other columns are ignored.
    """
    if min(window, first_length) < 1:
        raise ValueError("window lengths must be at least one word")
    corpus = Corpus.of(docs)
    partitioner = BlockPartitioner.of(corpus)
    documents_df = exchange.documents_as_passages(corpus)
    candidates_df = documents_df
    n_bytes = corpus.n_bytes
    length = first_length
    with ScratchTables() as scratch:
        while length < window and n_bytes:
            hash_exchange = Exchange.sized(
                docs,
                n_bytes // _BYTES_PER_WORD,
                in_several_documents,
                partitioner,
                short_keys=True,
            )
            duplicates_df = scratch.table(
                hash_exchange.marks(
                    candidates_df,
                    partial(_window_occurrences, length=length, fields=("key",)),
                )
            )
            extract_spans = partial(_find_repeated_spans, length=length, window=window)
            candidates_df = scratch.table(
                partitioner.apply(
                    candidates_df, duplicates_df, extract_spans, exchange.PASSAGE_SCHEMA
                )
            )
            n_bytes = candidates_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
            length *= 2
        hash_exchange = Exchange.sized(
            docs, n_bytes // _BYTES_PER_WORD, in_an_earlier_document, partitioner
        )
        removals_df = checkpoint_table(
            hash_exchange.marks(
                candidates_df,
                partial(_window_occurrences, length=window, fields=("key", "check")),
            )
        )
    schema = f"doc_id long, text binary, n_words long, removed {exchange.SPANS_TYPE}"
    deduplicated_df = partitioner.apply(
        documents_df, removals_df, partial(_remove_words, window=window), schema
    )
    return deduplicated_df.withColumn("text", F.col("text").cast("string"))


def _window_occurrences(
    passages: pa.RecordBatch, length: int, fields: tuple[str, ...]
) -> np.ndarray:
    """Return an occurrence record per window of ``length`` words, with an independent hash in each of ``fields``."""
    texts = TextBuffer(passages["text"])
    words = texts.words()
    word_hashes = texts.hashes(words)
    row_indices, first_word_indices = window_positions(words.offsets, length)
    hashes = {
        name: _hash_windows(word_hashes, length, multiplier)[first_word_indices]
        for name, multiplier in zip(fields, HASH_MULTIPLIERS)
    }
    starts = (
        first_word_indices
        + (passages["start"].to_numpy() - words.offsets[:-1])[row_indices]
    )
    return exchange.places(passages["doc_id"].to_numpy()[row_indices], starts, **hashes)


def _hash_windows(hashes: np.ndarray, length: int, multiplier: np.uint64) -> np.ndarray:
    """Hash each sliding window by combining the hashes of its two halves, which may overlap in the final step."""
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix64(hashes[:-step] * multiplier + hashes[step:])
        hashed_length += step
    return hashes


def _find_repeated_spans(
    passages: pa.Table, marks: np.ndarray, length: int, window: int
) -> pa.Table:
    """Return spans of at least ``window`` words in which every ``length``-word window is marked as a duplicate."""
    spans = exchange.merge_marks(marks)
    spans = spans.compress(spans["count"] + length - 1 >= window)
    texts = TextBuffer(passages["text"])
    words = texts.words()
    row_indices, positions = exchange.locate_marks(passages, spans)
    first_word_indices = words.offsets[row_indices] + positions
    span_texts = texts.pieces(
        words.starts[first_word_indices],
        words.ends[first_word_indices + spans["count"] + length - 2],
    )
    return pa.table(
        {"doc_id": spans["doc_id"], "start": spans["start"], "text": span_texts}
    )


def _remove_words(documents: pa.Table, marks: np.ndarray, window: int) -> pa.Table:
    spans = exchange.merge_marks(marks, reach=window - 1)
    texts = TextBuffer(documents["text"])
    words = texts.words()
    row_indices, starts = exchange.locate_marks(documents, spans)
    ends = starts + spans["count"] + window - 1
    remaining_texts = texts.without(
        words.starts[words.offsets[row_indices] + starts],
        words.ends[words.offsets[row_indices] + ends - 1],
    )
    removed_spans = exchange.build_span_lists(len(documents), row_indices, starts, ends)
    n_words = np.diff(words.offsets)
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "text": remaining_texts,
            "n_words": n_words,
            "removed": removed_spans,
        }
    )
