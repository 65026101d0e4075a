"""Filters that apply the operators' results: each function takes documents and returns those to keep.

All filters preserve the input columns, regardless of name, and return one row per ``doc_id`` as defined by
``Corpus.of``. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import Corpus
from quotemill.llm.decontamination import find_leaks
from quotemill.llm.language import UNDETERMINED, LanguageModel, identify_languages
from quotemill.llm.line_dedup import drop_common_lines
from quotemill.llm.simhash import find_near_duplicate_groups


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents whose detected language scores at least ``min_score`` and is in ``languages``, if provided.

    Texts that are null or contain no letters are dropped. If the model has no languages, all other documents are kept.
    """
    docs = Corpus.of(docs).docs
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_allowed = (
        F.col("lang_pred") != UNDETERMINED
        if languages is None
        else F.col("lang_pred").isin(*languages)
    )
    return predictions.filter(is_allowed & (F.col("score") >= min_score)).select(
        "row.*"
    )


def strip_common_lines(docs: DataFrame) -> DataFrame:
    """Apply line deduplication to ``text`` and update ``n_chars`` if present. Null text becomes an empty string."""
    docs = Corpus.of(docs).docs
    metadata = docs.withColumn("text", F.lit("")).select(
        "doc_id", F.struct("*").alias("row")
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length("text").cast("long"))
    return (
        drop_common_lines(docs)
        .join(metadata, "doc_id")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return _exclude_docs(
        docs, find_near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain any benchmark item."""
    return _exclude_docs(docs, find_leaks(docs, benchmark))


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    rows = Corpus.of(docs).docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(excluded_docs.select("doc_id"), "doc_id", "left_anti").select(
        "row.*"
    )
