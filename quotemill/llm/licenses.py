"""License detection by diagonal voting, using only built-in Spark functions.

Each document's word n-grams (trigrams by default) are hashed and joined to the template n-grams. Every match votes for
a diagonal: the word offset at which the template would start. An exact match puts all its votes on one diagonal, while
an inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are merged into candidate
spans, and each span is verified by its word-level edit distance from the template.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.corpus import Corpus
from quotemill.llm.expressions import ascii_lower, words
from quotemill.llm.license_templates import TEMPLATES, Template

# A word is a sequence of ASCII alphanumerics and non-ASCII characters.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Templates are broadcast, so their size is limited.
_MAX_TEMPLATE_WORDS = 20_000
_MAX_TOTAL_WORDS = 500_000


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 8,
) -> DataFrame:
    """Find license template matches in documents, ignoring ASCII case and ASCII punctuation.

    Diagonals up to ``max_shift`` words apart are merged. Exact matches are never merged, so all are reported even if
    they overlap.

    Returns one row per match: ``doc_id``, ``template`` (its index), ``label``, ``first_word`` (zero-based), ``n_words``
    and ``score`` (1 for an exact match). Null texts, empty texts and empty input produce no rows. Texts are never
    truncated. Null and duplicate ids are handled by ``Corpus.of``. Other columns are ignored.
    """
    word_counts = [
        len(re.findall(LICENSE_WORD, template.text)) for template in templates
    ]
    if not word_counts or not 1 <= ngram_size <= min(word_counts):
        raise ValueError(
            f"there must be templates, each of at least {ngram_size} words"
        )
    if max(word_counts) > _MAX_TEMPLATE_WORDS or sum(word_counts) > _MAX_TOTAL_WORDS:
        raise ValueError(
            "the templates are too long to broadcast; scan for them in several calls"
        )
    templates_df = _build_template_table(docs.sparkSession, templates)
    doc_words = Corpus.of(docs).texts.select(
        "doc_id", _license_words(F.col("text")).alias("words")
    )
    spans = _merge_diagonals(
        _vote_on_diagonals(doc_words, templates_df, ngram_size), ngram_size, max_shift
    )
    return _score_spans(spans, templates_df, max(word_counts))


def _license_words(text: Column) -> Column:
    return words(ascii_lower(text), LICENSE_WORD)


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    template_array = F.from_json(
        F.lit(json.dumps([asdict(template) for template in templates])),
        "array<struct<label: string, text: string, min_score: double>>",
    )
    df = spark.range(0, 1, 1, 1).select(
        F.posexplode(template_array).alias("template", "given")
    )
    return df.select(
        "template",
        "given.label",
        "given.min_score",
        _license_words(F.col("given.text")).alias("words"),
    )


def _explode_ngrams(df: DataFrame, ngram_size: int) -> DataFrame:
    """Explode ``words`` into one row per n-gram, adding its ``position`` and its hash as ``gram``."""
    last_start = F.size("words") - ngram_size
    exploded = df.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return exploded.withColumn(
        "gram",
        F.xxhash64(*[F.get("words", F.col("position") + i) for i in range(ngram_size)]),
    )


def _vote_on_diagonals(
    doc_words: DataFrame, templates_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Count n-gram matches per diagonal, keeping the surrounding words to avoid joining back to the documents."""
    position = F.col("position")
    size = F.col("size")
    prev_word = F.get("words", F.col("position") - 1)
    index = _explode_ngrams(templates_df, ngram_size).select(
        "gram",
        "template",
        position.alias("offset"),
        F.size("words").alias("size"),
        prev_word.alias("expected"),
    )
    hits = (
        _explode_ngrams(doc_words, ngram_size)
        .join(F.broadcast(index), "gram")
        .withColumn("diagonal", position - F.col("offset"))
    )
    hits = hits.withColumn(
        "context_start", F.greatest(F.col("diagonal") - F.shiftright(size, 1), F.lit(0))
    )
    # Attach the context only to the first hit in a consecutive run.
    continues_run = F.coalesce(prev_word == F.col("expected"), F.lit(False))
    hits = hits.withColumn(
        "context",
        F.when(~continues_run, F.slice("words", F.col("context_start") + 1, 2 * size)),
    )
    return hits.groupBy("doc_id", "template", "size", "diagonal", "context_start").agg(
        F.count("*").alias("votes"),
        F.min(position).alias("first"),
        (F.max(position) + ngram_size).alias("end"),
        F.first("context", ignorenulls=True).alias("context"),
    )


def _merge_diagonals(
    diagonals: DataFrame, ngram_size: int, max_shift: int
) -> DataFrame:
    """Merge each band of nearby diagonals into a word span, clipped to the context of its top-voted diagonal."""
    diagonals = diagonals.withColumn(
        "whole", F.col("votes") == F.col("size") - ngram_size + 1
    )
    window = Window.partitionBy("doc_id", "template", "whole").orderBy("diagonal")
    is_new_band = F.col("whole") | (
        F.col("diagonal") - F.lag("diagonal").over(window) > max_shift
    )
    bands = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    best_context = F.max_by(
        F.struct("context_start", "context"), F.struct("votes", "diagonal")
    )
    merged = bands.groupBy("doc_id", "template", "whole", "band").agg(
        F.min("first").alias("first"),
        F.max("end").alias("end"),
        best_context.alias("best"),
    )
    span_start = F.greatest("first", "best.context_start")
    span = F.slice(
        "best.context",
        span_start - F.col("best.context_start") + 1,
        F.col("end") - span_start,
    )
    return merged.select(
        "doc_id", "template", span_start.alias("first_word"), span.alias("span")
    )


def _score_spans(
    spans: DataFrame, templates_df: DataFrame, max_template_words: int
) -> DataFrame:
    """Score spans by word-level edit distance and keep those that reach the template's ``min_score``.

    ``levenshtein`` compares characters, so each word is encoded as a single character.
    """
    alphabet = F.lit("".join(chr(0x100 + i) for i in range(max_template_words + 1)))

    def encode_words(col_name: str) -> Column:
        chars = F.transform(
            col_name,
            lambda word: F.substr(
                alphabet, F.array_position("words", word) + 1, F.lit(1)
            ),
        )
        return F.array_join(chars, "")

    score = 1 - F.levenshtein(encode_words("span"), encode_words("words")) / F.size(
        "words"
    )
    scored = spans.join(F.broadcast(templates_df), "template").withColumn(
        "score", score
    )
    return scored.filter(F.col("score") >= F.col("min_score")).select(
        "doc_id",
        "template",
        "label",
        F.col("first_word").cast("long"),
        F.size("span").cast("long").alias("n_words"),
        "score",
    )
