"""Passage-level TF-IDF vectors and a distributed randomised SVD over all passages in a corpus.

The SVD uses the Nystrom sketch from Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    TextBuffer,
    find_equal_runs,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
)
from quotemill.llm.corpus import Corpus
from quotemill.llm.plumbing import sum_over_tasks

BYTES_PER_SLICE = 2**18

# Lookup table by byte value: 1 for ASCII alphanumerics and all non-ASCII bytes.
_TERM_BYTES = bytes(value > 127 or chr(value).isalnum() for value in range(256))
# Latin-1, general and CJK punctuation.
_OTHER_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_FREQUENCY_BUCKETS = 2**18
_OVERSAMPLING = 16
_LARGE_SUM = 32


class Passages:
    """Texts split into passages of ``length`` words with 50% overlap. Words are lowercased and hashed.

    Each text is split into at least two half-passages, and passage ``i`` consists of halves ``i`` and ``i + 1``. A
    passage that crosses a text boundary is invalid and has a zero vector.
    """

    def __init__(self, texts: pa.Array, length: int) -> None:
        buffer = TextBuffer(
            pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_PUNCTUATION, " ")
        )
        words = buffer.words(_TERM_BYTES)
        self._stride = length // 2
        self.terms = buffer.hashes(words)
        self.offsets = words.offsets
        n_words = np.diff(self.offsets)
        n_halves = np.maximum(-(-n_words // self._stride), 2)
        self._first_half = sizes_to_offsets(n_halves)
        self.text_of = np.arange(len(n_words)).repeat(n_halves)
        self.half_of = (
            concat_ranges(self._first_half[:-1] * self._stride, n_words) // self._stride
        )
        self.buckets = (self.terms & (_FREQUENCY_BUCKETS - 1)).astype(np.intp)

    def first_word(self, passage_idx: int) -> int:
        """Return the word offset of a passage within its text."""
        return (
            int(passage_idx - self._first_half[self.text_of[passage_idx]])
            * self._stride
        )

    def word_range(self, passage_idx: int, margin: int = 0) -> slice:
        """Return a passage's slice of ``terms``, extended by ``margin`` words on each side and clipped to its text."""
        text_start, text_end = self.offsets[self.text_of[passage_idx] :][:2]
        start = text_start + self.first_word(passage_idx)
        return slice(
            max(start - margin, text_start),
            min(start + 2 * self._stride + margin, text_end),
        )

    def holding(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return two passage indices, possibly equal, for each span of ``length`` words.

        These are the passages that contain the span or, if none does, the passages that contain its two ends.
        """
        start_halves = self.half_of[starts]
        end_halves = self.half_of[starts + length - 1]
        text_idx = self.text_of[start_halves]
        return np.clip(
            [start_halves, end_halves - 1],
            self._first_half[text_idx],
            self._first_half[text_idx + 1] - 2,
        ).T


@dataclass(frozen=True)
class Vocabulary:
    """The ``terms`` used as matrix columns, and inverse document frequencies for all terms, indexed by hash bucket."""

    terms: np.ndarray
    idf: np.ndarray


class TfIdfMatrix:
    """Sparse passage-by-term TF-IDF matrix.

    Each row is normalised by the L2 norm of the weights of all its words, including out-of-vocabulary words.
    """

    def __init__(self, passages: Passages, vocabulary: Vocabulary) -> None:
        self._n_halves = len(passages.text_of)
        self._n_terms = len(vocabulary.terms)
        term_buckets = (vocabulary.terms & (_FREQUENCY_BUCKETS - 1)).astype(np.intp)
        self._weights = vocabulary.idf[term_buckets, None]
        is_vocab_bucket = np.zeros(_FREQUENCY_BUCKETS, bool)
        is_vocab_bucket[term_buckets] = True
        candidates = np.flatnonzero(is_vocab_bucket[passages.buckets])
        columns = (
            pc.index_in(passages.terms[candidates], pa.array(vocabulary.terms))
            .fill_null(-1)
            .to_numpy()
        )
        self._halves = passages.half_of[candidates[columns >= 0]]
        self._columns = columns[columns >= 0]

        squared_norms = np.bincount(
            passages.half_of, vocabulary.idf[passages.buckets] ** 2, self._n_halves
        )
        norms = np.sqrt(squared_norms[:-1] + squared_norms[1:]) * (
            np.diff(passages.text_of) == 0
        )
        self.is_filled = norms > 0
        self._scales = (self.is_filled / np.where(self.is_filled, norms, 1)).astype(
            np.float32
        )[:, None]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return ``A @ matrix``, where ``A`` is this TF-IDF matrix and ``matrix`` has one row per term."""
        half_sums = _sum_rows(
            self._weights * matrix,
            self._columns,
            np.bincount(self._halves, minlength=self._n_halves),
        )
        product = half_sums[:-1] + half_sums[1:]
        product *= self._scales
        return product

    def gram_times(self, matrix: np.ndarray) -> np.ndarray:
        """Return ``A.T @ A @ matrix``, where ``A`` is this TF-IDF matrix."""
        product = self.times(matrix)
        product *= self._scales
        half_sums = np.zeros((self._n_halves, matrix.shape[1]), np.float32)
        half_sums[:-1] = product
        half_sums[1:] += product
        halves_by_term = self._halves[np.argsort(self._columns)]
        return self._weights * _sum_rows(
            half_sums,
            halves_by_term,
            np.bincount(self._columns, minlength=self._n_terms),
        )


def compute_idf(corpus: Corpus, length: int) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of each term hash bucket over all half-passages, and the number of half-passages."""

    def count_doc_frequencies(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(_FREQUENCY_BUCKETS + 1, np.int64)
        for batch in split_batches(batches, BYTES_PER_SLICE):
            passages = Passages(batch["text"], length)
            half_bucket_keys = np.sort(
                passages.half_of * _FREQUENCY_BUCKETS + passages.buckets
            )
            np.add.at(
                counts,
                half_bucket_keys[find_equal_runs(half_bucket_keys)[0]]
                & (_FREQUENCY_BUCKETS - 1),
                1,
            )
            counts[-1] += len(passages.text_of)
        return counts

    counts = sum_over_tasks(
        corpus.texts.select("text"),
        corpus.n_bytes,
        count_doc_frequencies,
        (_FREQUENCY_BUCKETS + 1,),
    )
    return (1 + np.log((counts[-1] + 1) / (counts[:-1] + 1))).astype(np.float32), int(
        counts[-1]
    )


def compute_latent_axes(
    corpus: Corpus,
    n_passages: int,
    length: int,
    queries: TfIdfMatrix,
    vocabulary: Vocabulary,
    rank: int,
) -> np.ndarray:
    """Return the top right singular vectors, as columns, of the stacked corpus passage and query matrices.

    The queries get the same total weight as the corpus so that they are represented in the latent space. For the same
    reason, the random test matrix is first biased towards them by a power iteration, which needs no corpus scan.
    """
    n_terms = len(vocabulary.terms)
    n_queries = max(int(queries.is_filled.sum()), 1)
    noise = np.random.default_rng(0).standard_normal(
        (n_terms, min(rank + _OVERSAMPLING, n_terms)), np.float32
    )
    test_matrix = np.ascontiguousarray(
        np.linalg.qr(queries.gram_times(noise) + 1e-3 * noise)[0]
    )
    sketch_inputs_bc = corpus.docs.sparkSession.sparkContext.broadcast(
        (vocabulary.terms, vocabulary.idf, test_matrix)
    )

    def compute_sketch(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        terms, idf, matrix = sketch_inputs_bc.value
        total = np.zeros(matrix.shape)
        for batch in split_batches(batches, 2 * BYTES_PER_SLICE):
            total += TfIdfMatrix(
                Passages(batch["text"], length), Vocabulary(terms, idf)
            ).gram_times(matrix)
        return total

    sketch = sum_over_tasks(
        corpus.texts.select("text"), corpus.n_bytes, compute_sketch, test_matrix.shape
    ) / max(n_passages, 1)
    sketch += queries.gram_times(test_matrix) / n_queries
    sketch_inputs_bc.unpersist()
    eigvals, eigvecs = np.linalg.eigh(test_matrix.T @ sketch)
    is_significant = eigvals > 1e-6 * eigvals[-1]
    axes = np.linalg.svd(
        sketch @ eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant]),
        full_matrices=False,
    )[0]
    return np.ascontiguousarray(axes[:, :rank], np.float32)


def _sum_rows(
    matrix: np.ndarray, row_indices: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Sum the matrix rows for each consecutive group of ``row_indices``. Small groups of equal size are batched."""
    offsets = sizes_to_offsets(group_sizes)
    sums = np.zeros((len(group_sizes), matrix.shape[1]), np.float32)
    for group in np.flatnonzero(group_sizes > _LARGE_SUM):
        sums[group] = matrix.take(
            row_indices[offsets[group] : offsets[group + 1]], axis=0
        ).sum(axis=0)
    for size in np.unique(group_sizes[(group_sizes > 0) & (group_sizes <= _LARGE_SUM)]):
        groups = np.flatnonzero(group_sizes == size)
        first_indices, *remaining_indices = row_indices[
            offsets[groups] + np.arange(size)[:, None]
        ]
        total = matrix.take(first_indices, axis=0)
        for indices in remaining_indices:
            total += matrix.take(indices, axis=0)
        sums[groups] = total
    return sums
