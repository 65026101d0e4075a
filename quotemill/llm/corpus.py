"""Input to the corpus operators: documents deduplicated by id, with their total size for execution planning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Corpus:
    """``docs`` has the input schema and one row per ``doc_id``. ``n_bytes`` is the total text size in bytes."""

    docs: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        """Build a corpus from a DataFrame with ``doc_id`` and ``text`` columns, and compute its size.

        Rows with a null id are dropped. Rows with the same id are deduplicated, keeping the one with the
        maximum ``text`` value. The text column is shuffled only if duplicate ids exist.
        """
        docs = docs.filter(F.col("doc_id").isNotNull())
        id_stats = docs.groupBy("doc_id").agg(
            F.count("*").alias("rows"), F.max(F.octet_length("text")).alias("bytes")
        )
        n_duplicate_ids, n_bytes = id_stats.agg(
            F.count_if(F.col("rows") > 1), F.sum("bytes")
        ).first()
        if n_duplicate_ids:
            row = F.struct("*")
            docs = docs.groupBy("doc_id").agg(
                F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
            )
            docs = docs.select("row.*")
        return cls(docs, n_bytes or 0)

    @property
    def texts(self) -> DataFrame:
        """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null texts become empty strings."""
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))
        return self.docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
        )
