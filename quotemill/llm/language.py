"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import slice_by_bytes, sizes_to_offsets, split_batches
from quotemill.llm.plumbing import sum_over_tasks

UNDETERMINED = "und"

# The log probability matrix is broadcast, so cap its number of entries (64 MB as float32).
_MAX_MATRIX_SIZE = 2**24
_BYTES_PER_SLICE = 2**17
_HASH_FACTOR = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and log probabilities of hashed n-grams of up to ``longest`` characters."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest: int


def train_language_model(
    docs: DataFrame, max_ngram: int = 3, hash_bits: int = 16, smoothing: float = 0.5
) -> LanguageModel:
    """Train a naive Bayes model on ``text`` labelled by ``lang``, hashing n-grams into ``2 ** hash_bits`` features.

    Rows with a null label, null text or the label ``und`` are ignored. Duplicate rows are each counted. If no rows
    remain, the model has no languages.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string").cast("binary")
    )
    labelled = labelled.toDF("lang", "text").filter(
        F.col("text").isNotNull() & (F.col("lang") != UNDETERMINED)
    )
    max_languages = _MAX_MATRIX_SIZE >> hash_bits
    totals = labelled.groupBy("lang").agg(
        F.count("*").alias("n_docs"), F.sum(F.octet_length("text")).alias("n_bytes")
    )
    totals = sorted(totals.limit(max_languages + 1).collect())
    if len(totals) > max_languages:
        raise ValueError(
            f"with {hash_bits} bits, a model can hold {max_languages} languages at most"
        )
    languages = tuple(row.lang for row in totals)
    shape = (len(totals), 2**hash_bits)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(shape, np.int64)
        for batch in split_batches(batches, _BYTES_PER_SLICE):
            ngrams = _CharNgrams(batch["text"])
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            row_offsets = (labels.astype(np.intp) << hash_bits).repeat(
                np.diff(ngrams.offsets)
            )
            for features in ngrams.features(max_ngram, hash_bits):
                np.add.at(counts.reshape(-1), row_offsets + features, 1)
        return counts

    counts = sum_over_tasks(
        labelled, sum(row.n_bytes for row in totals), count_ngrams, shape
    )
    # Exclude features unseen in training, which carry no signal, and feature 0, the sentinel for "no n-gram".
    is_observed = counts.any(axis=0) & (np.arange(2**hash_bits) > 0)
    smoothed = counts[:, is_observed] + smoothing
    n_docs = np.array([row.n_docs for row in totals], float)
    log_probabilities = np.zeros(shape, np.float32)
    log_probabilities[:, is_observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    return LanguageModel(
        languages, np.log(n_docs / n_docs.sum()), log_probabilities, max_ngram
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred`` and its posterior probability as ``score``.

    Null texts and texts without letters get ``und`` and a score of 0, as does every row if the model has no languages.
    Ties are broken by language sort order. Only ``text`` is read. All rows and other columns are preserved, except
    that existing ``lang_pred`` and ``score`` columns are overwritten. Empty input returns no rows.
    """
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    languages = model.languages
    log_priors = model.log_priors
    max_ngram = model.longest

    def predict(texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        for chunk in slice_by_bytes(texts, _BYTES_PER_SLICE) if languages else ():
            ngrams = _CharNgrams(texts[chunk])
            # Each character starts one n-gram of every length, so divide by max_ngram to avoid overcounting.
            logits = (
                log_priors[:, None]
                + ngrams.log_likelihoods(log_probs_bc.value, max_ngram) / max_ngram
            )
            lang_indices[chunk] = np.where(
                ngrams.has_letter, logits.argmax(axis=0), len(languages)
            )
            scores[chunk] = ngrams.has_letter / np.exp(logits - logits.max(axis=0)).sum(
                axis=0
            )
        labels = pa.array([*languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

    prediction = F.arrow_udf(predict, "language string, score double")(
        F.col("text").cast("string").cast("binary")
    )
    scored = docs.withColumn("lang_pred", prediction)
    return scored.withColumns(
        {"lang_pred": F.col("lang_pred.language"), "score": F.col("lang_pred.score")}
    )


class _CharNgrams:
    """Character n-gram extractor over texts concatenated into one array of code points.

    Each text is lowercased and padded with a space on both sides. Anything but a letter or mark becomes a space.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded_texts = [
            f" {(text or b'').decode(errors='replace').lower()} "
            for text in texts.to_pylist()
        ]
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        charset = np.flatnonzero(np.bincount(code_points))
        categories = np.array(
            [
                unicodedata.category(chr(code_point))[0]
                for code_point in charset.tolist()
            ]
        )
        char_map = np.zeros(charset[-1] + 1, np.uint32)
        is_letter = np.zeros(charset[-1] + 1, bool)
        char_map[charset], is_letter[charset] = (
            np.where(np.isin(categories, ["L", "M"]), charset, _SPACE),
            categories == "L",
        )
        self.offsets = sizes_to_offsets([len(text) for text in padded_texts])
        self.has_letter = np.logical_or.reduceat(
            is_letter[code_points], self.offsets[:-1]
        )
        self._points = char_map[code_points]

    def features(self, max_ngram: int, hash_bits: int) -> Iterator[np.ndarray]:
        """Yield one array per n-gram length, holding the feature index of the n-gram at each position.

        N-grams that are all spaces or cross a text boundary map to feature 0.
        """
        n_chars = len(self._points)
        padded = np.append(self._points, np.full(max_ngram, _SPACE, np.uint32))
        hashes = np.zeros(n_chars, np.uint32)
        has_content = np.zeros(n_chars, bool)
        in_bounds = np.ones(n_chars, bool)
        for shift in range(max_ngram):
            code_points = padded[shift : shift + n_chars]
            hashes = ((hashes ^ (hashes >> 15)) + code_points) * _HASH_FACTOR
            has_content |= code_points != _SPACE
            yield ((hashes >> (32 - hash_bits)) * (has_content & in_bounds)).astype(
                np.intp
            )
            in_bounds[np.maximum(self.offsets[1:] - shift - 1, 0)] = False

    def log_likelihoods(self, log_probs: np.ndarray, max_ngram: int) -> np.ndarray:
        """Multiply the languages-by-features log probability matrix by the texts' sparse feature counts."""
        totals = np.zeros((len(log_probs), len(self.offsets) - 1))
        for features in self.features(max_ngram, log_probs.shape[1].bit_length() - 1):
            for total, weights in zip(totals, log_probs):
                total += np.add.reduceat(
                    weights[features], self.offsets[:-1], dtype=float
                )
        return totals
