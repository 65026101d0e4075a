"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Corpus passages are projected into a latent space and compared with benchmark passages by cosine similarity. Candidate
pairs are then verified by word overlap. A short excerpt may not reach the similarity threshold, so every word n-gram is
also checked for an exact match. The benchmark is the query set: it is broadcast in blocks of bounded size, and no text
is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.arrays import split_batches, window_positions
from quotemill.llm.corpus import Corpus
from quotemill.llm.latent_space import (
    BYTES_PER_SLICE,
    Passages,
    TfIdfMatrix,
    Vocabulary,
    compute_idf,
    compute_latent_axes,
)
from quotemill.llm.plumbing import checkpoint_table

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "near_word": pa.int64(),
        "cosine": pa.float64(),
        "lcs_ratio": pa.float64(),
        "answer_found": pa.bool_(),
    }
)
_CLOSING_WORDS = 5
_QUERIES_PER_PRODUCT = 1024
_NGRAM_BUCKETS = 2**22


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and size settings for leak detection.

    A document and an item that share ``excerpt_words`` consecutive words are a leak, regardless of cosine similarity.

    Otherwise they must be a similar pair, the document must contain ``min_overlap`` of the item's words by IDF weight,
    and their longest common subsequence must cover ``copy_ratio`` of the item, or ``paraphrase_ratio`` if the item's
    answer is also present. A pair is similar if its cosine reaches ``min_cosine`` times that of an exact copy. Items
    shorter than ``min_words`` words are skipped because they could match by chance.
    """

    passage_words: int = 32
    rank: int = 256
    min_cosine: float = 0.4
    excerpt_words: int = 13
    min_overlap: float = 0.5
    copy_ratio: float = 0.7
    paraphrase_ratio: float = 0.35
    min_words: int = 5
    block_chars: int = 200_000


DEFAULT_SEARCH_CONFIG = LeakSearchConfig()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Find the benchmark items (``item_id``, ``text`` and optional ``answer``) contained in each document.

    Long items are searched passage by passage. An item without an answer is treated as a completion task: the last five
    words of each passage serve as the answer. Case and punctuation are ignored.

    Returns the best match for each document and item, with ties going to the earliest: ``doc_id``, ``item_id``,
    ``near_word``, ``cosine``, ``lcs_ratio`` and ``answer_found``. Null and empty texts match nothing, texts are never
    truncated, and the result is empty if either input is. Null and duplicate document ids are handled by
    ``Corpus.of``; items with the same id, including null, count as one item. Other columns are ignored.
    """
    return _find_leaks(Corpus.of(docs), benchmark, config)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return one row per document with a ``contaminated`` flag, the number of matched items and the best match.

    The best match is the item with the highest ``lcs_ratio``, with ties going to the largest id, and is null for a
    clean document. Edge cases are handled as in ``find_leaks``.
    """
    corpus = Corpus.of(docs)
    best_match = F.max(
        F.struct("lcs_ratio", "item_id", "cosine", "answer_found")
    ).alias("best")
    leaks = (
        _find_leaks(corpus, benchmark, config)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    flagged = (
        corpus.texts.select("doc_id")
        .join(leaks, "doc_id", "left")
        .fillna(0, ["n_items"])
    )
    return flagged.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "best.*"
    )


def lcs_length(left: Sequence[int], right: Iterable[int]) -> int:
    """Return the longest common subsequence length, using one integer as a bit-parallel DP row (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for term in right:
        if matches := row & position_masks.get(term, 0):
            row = ((row + matches) | (row - matches)) & full_mask
    return len(left) - row.bit_count()


def _find_leaks(
    corpus: Corpus, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    length = config.passage_words
    idf, n_passages = compute_idf(corpus, length)
    leak_dfs = [corpus.docs.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())]
    for items in _iter_benchmark_blocks(benchmark, config.block_chars):
        queries = _QueryBlock(items, idf, config)
        if len(queries.sought):
            axes = compute_latent_axes(
                corpus,
                n_passages,
                length,
                queries.matrix,
                queries.vocabulary,
                config.rank,
            )
            leak_dfs.append(_search_block(corpus, items, idf, axes, config))
    ranking_key = F.struct("lcs_ratio", "cosine", -F.col("near_word"), "answer_found")
    pairs = reduce(DataFrame.unionByName, leak_dfs).groupBy("doc_id", "item_id")
    return pairs.agg(
        F.max_by(F.struct(*_LEAK_SCHEMA.names), ranking_key).alias("best")
    ).select("best.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    """Yield sorted items in blocks of about ``block_chars`` characters, fetching one partition at a time."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"),
        F.col("text").cast("string"),
        answer.cast("string"),
    )
    items = (
        items.toDF("item_id", "text", "answer").where(F.length("text") > 0).distinct()
    )
    block, n_chars = [], 0
    for item in items.orderBy(*items.columns).toLocalIterator():
        block.append(item)
        n_chars += len(item.text) + len(item.answer or "")
        if n_chars >= block_chars:
            yield block
            block, n_chars = [], 0
    if block:
        yield block


def _search_block(
    corpus: Corpus,
    items: list[Row],
    idf: np.ndarray,
    axes: np.ndarray,
    config: LeakSearchConfig,
) -> DataFrame:
    broadcast = corpus.docs.sparkSession.sparkContext.broadcast((items, idf, axes))

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, idf_weights, latent_axes = broadcast.value
        queries = _QueryBlock(block, idf_weights, config)
        query_vectors = queries.matrix.times(latent_axes)[queries.sought]
        for batch in split_batches(batches, BYTES_PER_SLICE):
            passages, doc_ids = (
                Passages(batch["text"], config.passage_words),
                batch["doc_id"].to_pylist(),
            )
            leaks = [
                {
                    "doc_id": doc_ids[passages.text_of[passage]],
                    "cosine": round(cosine, 4),
                    **leak,
                }
                for passage, query, cosine, is_excerpt in queries.candidates(
                    passages, latent_axes, query_vectors
                )
                if (leak := queries.check(passages, passage, query, is_excerpt))
            ]
            yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)

    leaks_df = checkpoint_table(
        corpus.texts.mapInArrow(search_partition, from_arrow_schema(_LEAK_SCHEMA))
    )
    broadcast.unpersist()
    return leaks_df


class _ExcerptIndex:
    """Inverted index from n-grams of ``length`` words to the queries in ``query_indices`` that contain them."""

    def __init__(self, items: Passages, query_indices: np.ndarray, length: int) -> None:
        self._length = length
        eligible_queries = set(query_indices.tolist())
        starts, buckets = self._hash_runs(items)
        self._is_used = np.zeros(_NGRAM_BUCKETS, bool)
        self._is_used[buckets] = True
        self._queries: dict[bytes, set[int]] = {}
        for ngram, queries in self._read_runs(items, starts):
            self._queries.setdefault(ngram, set()).update(
                eligible_queries.intersection(queries)
            )

    def pairs(self, passages: Passages) -> set[tuple[int, int]]:
        """Return (passage, query) pairs sharing an n-gram, prefiltering by hash bucket before the exact lookup."""
        starts, buckets = self._hash_runs(passages)
        candidates = self._read_runs(passages, starts[self._is_used[buckets]])
        return {
            pair
            for ngram, passage_indices in candidates
            for pair in product(passage_indices, self._queries.get(ngram, ()))
        }

    def _hash_runs(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's start position and hash bucket, computed from the sum of its terms."""
        _, starts = window_positions(passages.offsets, self._length)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), passages.terms.cumsum()])
        return starts, (
            (prefix_sums[starts + self._length] - prefix_sums[starts])
            & (_NGRAM_BUCKETS - 1)
        ).astype(np.intp)

    def _read_runs(
        self, passages: Passages, starts: np.ndarray
    ) -> Iterator[tuple[bytes, list[int]]]:
        """Return the n-grams at ``starts`` as bytes, each paired with the passages that contain it."""
        ngrams = (
            passages.terms[start : start + self._length].tobytes()
            for start in starts.tolist()
        )
        return zip(ngrams, passages.holding(starts, self._length).tolist())


class _QueryBlock:
    """A block of benchmark items, split at twice the corpus passage length so that most items fit in one passage."""

    def __init__(
        self, items: list[Row], idf: np.ndarray, config: LeakSearchConfig
    ) -> None:
        self._item_ids = [item.item_id for item in items]
        self._search = config
        self._passages = Passages(
            pa.array([item.text for item in items]), 2 * config.passage_words
        )
        self._answers = Passages(
            pa.array([item.answer for item in items], pa.string()), config.passage_words
        )
        self.vocabulary = Vocabulary(np.unique(self._passages.terms), idf)
        self.matrix = TfIdfMatrix(self._passages, self.vocabulary)
        half_sizes = np.bincount(
            self._passages.half_of, minlength=len(self._passages.text_of)
        )
        word_counts = (half_sizes[:-1] + half_sizes[1:]) * self.matrix.is_filled
        self.sought = np.flatnonzero(word_counts >= max(config.min_words, 1))
        # If one passage contains the other, their cosine is roughly the square root of their length ratio.
        length_ratios = word_counts[self.sought] / config.passage_words
        self._thresholds = (
            config.min_cosine * np.sqrt(np.minimum(length_ratios, 1 / length_ratios))
        ).astype(np.float32)
        self._excerpts = _ExcerptIndex(
            self._passages, self.sought, config.excerpt_words
        )

    def candidates(
        self, passages: Passages, axes: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[tuple[int, int, float, bool]]:
        """Yield (passage, query, cosine, is_excerpt) for each pair that is similar or shares an excerpt."""
        passage_vectors = TfIdfMatrix(passages, self.vocabulary).times(axes)
        excerpt_pairs = self._excerpts.pairs(passages)
        for passage, query, cosine in self._close_pairs(passage_vectors, query_vectors):
            yield passage, query, cosine, (passage, query) in excerpt_pairs
            excerpt_pairs.discard((passage, query))
        for passage, query in excerpt_pairs:
            query_vector = query_vectors[self.sought.searchsorted(query)]
            query_norm = np.linalg.norm(query_vector)
            scale = query_norm * max(
                np.linalg.norm(passage_vectors[passage]), query_norm
            )
            yield passage, query, (
                float(passage_vectors[passage] @ query_vector / scale) if scale else 0.0
            ), True

    def _close_pairs(
        self, passage_vectors: np.ndarray, query_vectors: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (passage, query, cosine) for each pair whose latent vectors meet the similarity threshold.

        A passage that shares just one word with the benchmark has a vector aligned with that item's. To avoid inflating
        its similarity, the passage norm is clamped to at least the query norm.
        """
        query_norms = np.linalg.norm(query_vectors, axis=1)
        for start in range(0, len(query_vectors), _QUERIES_PER_PRODUCT):
            chunk = slice(start, start + _QUERIES_PER_PRODUCT)
            dot_products = passage_vectors @ query_vectors[chunk].T
            is_candidate = (
                dot_products > self._thresholds[chunk] * query_norms[chunk] ** 2
            )
            rows, columns = np.divmod(
                np.flatnonzero(is_candidate), dot_products.shape[1]
            )
            norms = query_norms[chunk][columns]
            cosines = dot_products[rows, columns] / (
                norms * np.maximum(np.linalg.norm(passage_vectors[rows], axis=1), norms)
            )
            is_similar = cosines >= self._thresholds[chunk][columns]
            yield from zip(
                rows[is_similar].tolist(),
                self.sought[chunk][columns[is_similar]].tolist(),
                cosines[is_similar].tolist(),
            )

    def check(
        self, passages: Passages, passage: int, query: int, is_excerpt: bool
    ) -> dict | None:
        """Verify a query against a passage's context and return the leak record, or None. Excerpts are always leaks."""
        config = self._search
        item = self._passages.text_of[query]
        query_span = self._passages.word_range(query)
        query_terms = self._passages.terms[query_span].tolist()
        context_terms = passages.terms[
            passages.word_range(passage, margin=len(query_terms))
        ].tolist()
        lcs_len = lcs_length(query_terms, context_terms)
        if not is_excerpt and lcs_len >= config.excerpt_words:
            is_excerpt = _has_common_ngram(
                query_terms, context_terms, config.excerpt_words
            )
        if (
            not is_excerpt
            and self._share_found(self._passages, query_span, context_terms)
            < config.min_overlap
        ):
            return None

        source = self._answers
        answer_span = slice(*self._answers.offsets[item : item + 2])
        if answer_span.start == answer_span.stop:
            source = self._passages
            answer_span = slice(
                max(query_span.stop - _CLOSING_WORDS, query_span.start), query_span.stop
            )
        search_span = passages.word_range(
            passage,
            margin=len(query_terms)
            + answer_span.stop
            - answer_span.start
            + config.passage_words,
        )
        answer_found = (
            self._share_found(source, answer_span, passages.terms[search_span].tolist())
            > config.min_overlap
        )
        if not is_excerpt and lcs_len < len(query_terms) * (
            config.paraphrase_ratio if answer_found else config.copy_ratio
        ):
            return None
        return {
            "item_id": self._item_ids[item],
            "near_word": passages.first_word(passage),
            "lcs_ratio": lcs_len / len(query_terms),
            "answer_found": answer_found,
        }

    def _share_found(
        self, source: Passages, span: slice, context_terms: list[int]
    ) -> float:
        """Return the IDF-weighted fraction of the terms in ``span`` that appear in ``context_terms``."""
        context_set = set(context_terms)
        weights = self.vocabulary.idf[source.buckets[span]]
        return float(
            weights[[term in context_set for term in source.terms[span].tolist()]].sum()
            / weights.sum()
        )


def _has_common_ngram(left: list[int], right: list[int], length: int) -> bool:
    def iter_ngrams(terms: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(terms[offset:] for offset in range(length)))

    return not set(iter_ngrams(left)).isdisjoint(iter_ngrams(right))
