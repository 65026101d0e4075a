"""Job entry points that run each operator on a data directory.

The directory holds the ``documents``, ``pages`` and ``benchmark`` tables as ``<name>.parquet``. The jobs report on
every row. For operators that remove text, the report includes the SHA-256 of the remaining text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.corpus import Corpus
from quotemill.llm.decontamination import flag_contaminated
from quotemill.llm.expressions import words
from quotemill.llm.html_extraction import extract_main_text
from quotemill.llm.language import identify_languages, train_language_model
from quotemill.llm.license_templates import BASE_PHRASES, TEMPLATES
from quotemill.llm.licenses import LICENSE_WORD, find_licenses
from quotemill.llm.line_dedup import drop_common_lines
from quotemill.llm.piece_model import PieceModel
from quotemill.llm.quality import apply_quality_rules
from quotemill.llm.simhash import find_near_duplicate_groups
from quotemill.llm.substring_dedup import remove_repeated_windows
from quotemill.llm.suffix_dedup import remove_repeated_bytes
from quotemill.llm.tokenization import encode
from quotemill.sources.inputs import Inputs, scan_table

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return scan_table(spark, Inputs(spark, data_dir).path(name))


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``path``, or the default model in ``TOKENIZER_DIR`` if no path is given."""
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in an earlier document, and report word counts and a hash of the remaining text."""
    deduped = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.concat_ws(" ", words(F.col("text"))), 256)
    return deduped.select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        digest.alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within a Hamming distance of three.
    """
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, with the count and the first and last positions of base phrase matches."""
    docs = read_table(spark, data_dir, "documents")
    is_base = F.col("template").isin(
        [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    )
    matches_by_doc = find_licenses(docs).groupBy("doc_id")
    match_stats = matches_by_doc.agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
        F.array_join(
            F.sort_array(F.collect_set(F.when(is_base, F.col("label")))), ","
        ).alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    n_words = F.regexp_count("text", F.lit(LICENSE_WORD)).cast("long").alias("n_words")
    report = (
        Corpus.of(docs)
        .texts.select("doc_id", n_words)
        .join(match_stats, "doc_id", "left")
    )
    return report.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report each document's best match."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return encode(
        read_table(spark, data_dir, "documents"), load_piece_model(model_path)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, and report line counts and a hash of the remaining text."""
    deduped = drop_common_lines(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document, and report counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or mostly repetitive.
    """
    rule_results = apply_quality_rules(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["n_words", "repeat_word_ratio"])
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return rule_results.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept", failed_rules
    )


def _total_span_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
