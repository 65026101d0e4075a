"""Corpus pipeline: language ID, line deduplication, near-deduplication, benchmark decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input directory, and returns one row per
``doc_id``. Rows with a null id are dropped, and duplicate ids keep the row with the maximum text. Columns outside
``DOCUMENT_COLUMNS`` are dropped, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import filters
from quotemill.llm.jobs import load_piece_model, read_table
from quotemill.llm.language import train_language_model
from quotemill.llm.plumbing import ScratchTables, checkpoint_table
from quotemill.llm.tokenization import encode

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on labelled documents and drop texts that are null, have no letters or match no language."""
    return filters.filter_by_language(
        docs.select(*DOCUMENT_COLUMNS), train_language_model(docs)
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents. All documents are kept, and null texts become empty."""
    return filters.strip_common_lines(docs.select(*DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return filters.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return filters.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check. Null and empty texts produce no tokens."""
    return encode(docs, load_piece_model())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", strip_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchTables() as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return checkpoint_table(final_stage(spark, docs, sf_dir))
