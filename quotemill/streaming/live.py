"""Merge a stream of quotes into a table and maintain its materialized views.

Corrections can arrive months late, so there is no watermark and state can never be evicted. State is therefore
stored in a table rather than in executor memory. Each micro-batch is reduced to one row per key and then applied
with a commutative, idempotent merge, so the result does not depend on arrival order, batch boundaries, replays
or restarts.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.operators.bar_sets import BarSet
from quotemill.operators.skew import fits_broadcast, estimate_num_partitions
from quotemill.schemas import BAR_KEY, QUOTE_FEED
from quotemill.sources.files import FileSystem
from quotemill.sources.inputs import FORMATS
from quotemill.sources.sinks import (
    range_partition_for_write,
    cluster_by_partition,
    merge_into,
    merge_staged,
    stage_batch,
)
from quotemill.sources.tables import Table
from quotemill.streaming.views import Transform, MaterializedView

# A live table's views, or a factory called for each batch because the views' settings can change between batches.
Views = Sequence[MaterializedView] | Callable[[], Sequence[MaterializedView]]


def read_feed_stream(
    spark: SparkSession,
    landing_path: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream quotes from a landing path. Without ``files_per_batch``, each batch reads all available files."""
    parent_dir, name = posixpath.split(landing_path)
    # The file source accepts only directories and globs, so a single file is expressed as a glob.
    pattern = (
        landing_path
        if FileSystem(spark, landing_path).file_size(landing_path) is None
        else posixpath.join(parent_dir, f"{{{name}}}")
    )
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # By default Spark ignores files more than a week older than the newest file it has seen.
    options = {**FORMATS[file_format], **rate_limit, "maxFileAge": "36500d"}
    return spark.readStream.load(pattern, schema=QUOTE_FEED, **options)


@dataclass(frozen=True)
class LiveTable:
    """A table updated incrementally from the quote stream.

    ``parse`` is a row-level transform applied in the streaming query, ``reduce`` reduces a micro-batch to one row
    per key, and ``settle`` resolves conflicts between existing and new rows. A new row affects only rows with the
    same values in the ``scope`` columns, such as the symbol. Each batch rewrites only the affected partitions.
    """

    table: Table
    scope: Sequence[str]
    parse: Transform
    reduce: Transform
    settle: Transform
    views: Views = ()

    def start(
        self, quotes: DataFrame, every: str | None = None, reader: str = ""
    ) -> StreamingQuery:
        """Start the streaming query with the trigger interval ``every``, such as ``1 minute``.

        Without an interval, the query processes the available data and stops. Each ``reader`` tracks the files
        it has processed in its own checkpoint.
        """
        writer = self.parse(quotes).writeStream.foreachBatch(
            lambda batch, _: self.absorb(batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self._checkpoint(reader)).start()

    def has_started(self, reader: str = "") -> bool:
        """Return whether the table has a checkpoint for ``reader``."""
        return FileSystem(self.table.spark, self.table.path).exists(
            self._checkpoint(reader)
        )

    def catch_up(self, quotes: DataFrame, reader: str = "") -> None:
        """Process all data that arrived since the last run, then stop. Views are refreshed even without new data."""
        self.start(quotes, reader=reader).awaitTermination()
        self.refresh_views()

    def absorb(self, parsed: DataFrame) -> None:
        """Merge one micro-batch. This is idempotent, so Spark can safely replay an interrupted batch."""
        if not self.table.is_split():
            self._merge_first(self.reduce(parsed))
            self.refresh_views()
            return
        # Refresh stale views first, because the incremental refresh below propagates only this batch's changes.
        self.refresh_views()
        with stage_batch(self.reduce(parsed), self.table) as batch:
            self._merge(batch)
            self.refresh_views(batch)

    def refresh_views(self, batch: DataFrame | None = None) -> None:
        """Refresh every view to the table's current version."""
        for view in self.views() if callable(self.views) else self.views:
            view.refresh(self.table, batch)

    def _checkpoint(self, reader: str) -> str:
        return f"{self.table.path}/_checkpoint{reader}"

    def _merge_first(self, batch: DataFrame) -> None:
        merge_into(self.table, batch, partial(self._combine, touched=None))

    def _merge(self, batch: DataFrame) -> None:
        scope_keys = batch.select(*self.scope).distinct()
        touched = F.broadcast(scope_keys) if fits_broadcast(scope_keys) else None
        merge_staged(self.table, batch, partial(self._combine, touched=touched))

    def _combine(
        self, existing: DataFrame, batch: DataFrame, touched: DataFrame | None
    ) -> DataFrame:
        """Resolve conflicts for the ``touched`` scope keys, or for all rows if there are too many keys to broadcast."""
        if touched is None:
            return self.settle(existing.unionByName(batch))
        merged = self.settle(
            existing.join(touched, touched.columns, "left_semi").unionByName(batch)
        )
        return existing.join(touched, touched.columns, "left_anti").unionByName(merged)


class LiveBars(LiveTable):
    """A live table with one row per bar, whose ``settle`` ranks duplicates by ``delivery_id`` and ``seq`` only.

    Deduplication therefore needs only the key and those columns, and retained bars are rewritten without a shuffle.
    ``settle`` must also accept ``within``, as :func:`~quotemill.operators.cleaning.dedupe_bars` does.
    """

    def _merge_first(self, batch: DataFrame) -> None:
        if not self.table.version().folders:
            super()._merge_first(batch)
            return
        with stage_batch(batch, self.table) as staged:
            merge_staged(self.table, staged, self._settle_all, gather=False)

    def _merge(self, batch: DataFrame) -> None:
        merge_staged(self.table, batch, self._replace_beaten, gather=False)

    def _settle_all(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        return self.settle(
            range_partition_for_write(self.table, existing.unionByName(batch)),
            within=["_partition"],
        )

    def _replace_beaten(self, existing: DataFrame, batch: DataFrame) -> DataFrame:
        combined = existing.withColumn("is_new", F.lit(False)).unionByName(
            batch.withColumn("is_new", F.lit(True))
        )
        provenance = combined.select(*BAR_KEY, "delivery_id", "seq", "is_new")
        deduped = self.settle(
            provenance.repartition(
                estimate_num_partitions(self.table.spark, combined.count()), *self.scope
            )
        )
        upsert_keys = BarSet.of(deduped.filter("is_new"))
        return upsert_keys.outside(existing).unionByName(
            cluster_by_partition(self.table, upsert_keys.inside(batch))
        )
