"""An incremental, LSM-style index of line hashes, stored as sorted runs with tiered compaction."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.plumbing import frugal_settings
from quotemill.sources.files import ManagedDirectory
from quotemill.sources.scratch import new_scratch_dir


@dataclass(frozen=True)
class Run:
    """A table of index entries. Compacting several level ``n`` runs produces one level ``n + 1`` run."""

    level: int
    folder: ManagedDirectory

    @property
    def table(self) -> str:
        """The run's table name in the session catalog."""
        return posixpath.basename(self.folder.path).replace("-", "_")


class SortedRuns:
    """An index from ``line_hash`` to its document count (``n_docs``) and the ``keeper`` from the first batch with it.

    Each run is a Spark table in the shared checkpoint directory, bucketed and sorted by hash, so a sort-merge join
    shuffles only the new batch and never the index. Every ``fan_in`` runs at one level are compacted into one run at
    the next, which keeps the number of runs logarithmic. All runs are deleted when the ``with`` block exits.
    """

    def __init__(self, spark: SparkSession, buckets: int, fan_in: int = 3) -> None:
        if fan_in < 2:
            raise ValueError("a compaction needs at least two runs")
        self._spark = spark
        self._buckets = buckets
        self._fan_in = fan_in
        self.runs: list[Run] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._discard(list(self.runs))

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows whose ``line_hash`` is not yet in the index."""
        for run in self.runs:
            batch_df = batch_df.join(
                self._spark.table(run.table).hint("merge"), "line_hash", "left_anti"
            )
        return batch_df

    def add(self, batch_df: DataFrame) -> None:
        """Add a batch as a new run, storing ``n_docs`` for every hash but ``keeper`` only for new hashes."""
        new_hashes_df = self.unseen(batch_df.select("line_hash", "keeper"))
        self._write(
            batch_df.select("line_hash", "n_docs").join(
                new_hashes_df.hint("merge"), "line_hash", "left"
            ),
            level=0,
        )
        while (
            len(
                level_runs := [
                    run for run in self.runs if run.level == self.runs[-1].level
                ]
            )
            == self._fan_in
        ):
            self._write(self._read(level_runs), level_runs[0].level + 1)
            self._discard(level_runs)

    def entries(self) -> DataFrame:
        """Return one merged entry per hash. At least one batch must have been added."""
        return self._read(self.runs)

    def _read(self, runs: list[Run]) -> DataFrame:
        return reduce(_merge, [self._spark.table(run.table) for run in runs])

    def _write(self, entries_df: DataFrame, level: int) -> None:
        run = Run(level, new_scratch_dir(self._spark, "run"))
        self.runs.append(run)
        writer = entries_df.repartition(self._buckets, "line_hash").write.bucketBy(
            self._buckets, "line_hash"
        )
        with frugal_settings(self._spark):
            writer.sortBy("line_hash").saveAsTable(
                run.table, "parquet", path=run.folder.absolute(run.folder.path)
            )

    def _discard(self, runs: list[Run]) -> None:
        for run in runs:
            self._spark.sql(f"DROP TABLE IF EXISTS {run.table}")
            run.folder.remove()
            self.runs.remove(run)


def _merge(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two runs into one entry per hash.

    Uses a full outer join because, in Spark 4.1, grouping a union of bucketed scans can split a key across groups.
    """
    joined_df = older.alias("older").join(
        newer.alias("newer").hint("merge"), "line_hash", "full"
    )
    n_docs = F.zeroifnull("older.n_docs") + F.zeroifnull("newer.n_docs")
    return joined_df.select(
        "line_hash",
        n_docs.alias("n_docs"),
        F.coalesce("older.keeper", "newer.keeper").alias("keeper"),
    )
