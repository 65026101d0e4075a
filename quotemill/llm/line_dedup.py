"""Cross-document line deduplication, using only built-in Spark functions.

Documents are processed in batches in descending id order. Each batch is anti-joined against the sorted runs of earlier
batches and then added as a new run, so each line is retained in the first document processed that contains it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus import Corpus
from quotemill.llm.expressions import WHITE_SPACE, ascii_lower, bind, split_lines
from quotemill.llm.plumbing import ScratchTables, group_count, checkpoint_table
from quotemill.llm.sorted_runs import SortedRuns
from quotemill.operators.skew import skew_safe_lookup

_LINES_PER_BUCKET = 4_000_000
_HASH_BYTES = 16


def drop_common_lines(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Drop lines that occur in at least ``min_docs`` documents from all but the one with the largest id.

    The deduplication key is the line with ASCII whitespace trimmed and ASCII letters lowercased. Lines whose key is
    shorter than ``min_length`` characters are always kept. Keys are compared by a 128-bit hash. ``batches`` only
    affects performance.

    Returns one row per document: ``doc_id``, the remaining lines as ``text``, the input line count ``n_lines`` and
    ``n_dropped``. A null text counts as one empty line, texts are never truncated, and empty input returns no rows.
    A line repeated within a document counts once, and its occurrences are all kept or all dropped. Null and duplicate
    ids are handled by ``Corpus.of``. Other columns are ignored.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    texts = Corpus.of(docs).texts
    with ScratchTables() as scratch:
        line_hashes = scratch.table(_hash_lines(texts, min_length))
        n_buckets = group_count(docs, line_hashes.count(), _LINES_PER_BUCKET)
        index = scratch.enter_context(SortedRuns(docs.sparkSession, n_buckets))
        for batch in _descending_batches(line_hashes, batches):
            doc_lines = batch.select("line_hash", "doc_id").distinct()
            index.add(
                doc_lines.groupBy("line_hash").agg(
                    F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
                )
            )
        common_lines = index.entries().filter(F.col("n_docs") >= min_docs)
        duplicates = skew_safe_lookup(
            line_hashes, common_lines, "line_hash", "doc_id", "inner"
        ).filter("doc_id != keeper")
        lines_to_drop = checkpoint_table(
            duplicates.groupBy("doc_id").agg(F.collect_list("line").alias("dropped"))
        )
    # Force a sort-merge join: the lists grow with the corpus, and their compressed size understates the broadcast cost.
    return _remove_lines(texts.join(lines_to_drop.hint("merge"), "doc_id", "left"))


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines_df = texts.select(
        "doc_id", F.posexplode(split_lines(F.col("text"))).alias("line", "text")
    )
    trimmed = F.btrim(F.col("text"), F.lit(WHITE_SPACE))
    digest = F.unhex(F.substring(F.sha2(ascii_lower(trimmed), 256), 1, 2 * _HASH_BYTES))
    return lines_df.filter(F.length(trimmed) >= min_length).select(
        "doc_id", "line", digest.alias("line_hash")
    )


def _descending_batches(line_hashes: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield batches with roughly equal line counts, split by ``doc_id`` range in descending order."""
    quantiles = [i / batches for i in range(batches)]
    bounds = line_hashes.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    for bound in sorted(set(bounds[1:]), reverse=True):
        yield line_hashes.filter(F.col("doc_id") > bound)
        line_hashes = line_hashes.filter(F.col("doc_id") <= bound)
    yield line_hashes


def _remove_lines(texts: DataFrame) -> DataFrame:
    dropped_indices = F.coalesce("dropped", F.array().cast("array<int>"))
    split_df = texts.select(
        "doc_id",
        split_lines(F.col("text")).alias("lines"),
        dropped_indices.alias("dropped"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    retained_lines = bind(
        F.col("lines"),
        lambda all_lines: F.transform(retained_indices, lambda i: all_lines[i]),
    )
    return split_df.select(
        "doc_id",
        F.array_join(retained_lines, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )
