"""Materialized views over live tables. Each type refreshes incrementally to minimize the data read and rewritten."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import date_literal
from quotemill.operators.indicators import MAX_WINDOW_BARS, closes, closes_since
from quotemill.operators.scoring import forecast_errors
from quotemill.operators.skew import fits_broadcast
from quotemill.sources.sinks import merge_into
from quotemill.sources.tables import CommitMetadata, Table

Transform = Callable[[DataFrame], DataFrame]

# Long enough to fill a rolling window for a symbol that trades on most days.
_DEFAULT_WARM_UP = timedelta(days=45)


@dataclass(frozen=True)
class TableChange:
    """A change to a live table: the rewritten ``partitions`` and the ``batch`` that caused it, if any."""

    source: Table
    partitions: Collection[int]
    batch: DataFrame | None

    def rows(self) -> DataFrame:
        """Return the bars that may have changed."""
        return closes(
            self.source.read(self.partitions) if self.batch is None else self.batch
        )

    def dates(self) -> tuple[date, date]:
        """Return the earliest and latest affected trade dates."""
        min_date, max_date = (
            self.rows().agg(F.min("trade_date"), F.max("trade_date")).first()
        )
        return min_date or date.max, max_date or date.max

    def symbols(self) -> DataFrame:
        """Return the affected symbols, with a broadcast hint if the result is small enough."""
        symbols = self.rows().select("symbol").distinct()
        return F.broadcast(symbols) if fits_broadcast(symbols) else symbols


@dataclass(frozen=True)
class MaterializedView:
    """A derived table partitioned like its source, where each partition depends only on the matching source partition.

    ``settings`` is a fingerprint of any other inputs the rows depend on. Changing it triggers a full rebuild.
    """

    table: Table
    derive: Transform
    settings: str = ""

    def refresh(self, source: Table, batch: DataFrame | None = None) -> None:
        """Apply the changes since the source version recorded in the view's commit metadata.

        If given, ``batch`` must contain all of those changes.
        """
        last_metadata = self.table.version().label
        metadata = {"source": str(source.version().number), "settings": self.settings}
        if last_metadata == metadata:
            return
        partitions = (
            source.changed_since(int(last_metadata["source"]))
            if last_metadata.get("settings") == self.settings
            else None
        )
        if partitions is None:
            self._rebuild(source, metadata)
        else:
            self._update(TableChange(source, partitions, batch), metadata)

    def _rebuild(self, source: Table, metadata: CommitMetadata) -> None:
        self.table.draft(self.derive(source.read()), source.layout()).publish(metadata)

    def _update(self, change: TableChange, metadata: CommitMetadata) -> None:
        self.table.patch(
            self.derive(change.source.read(change.partitions)), change.partitions
        ).publish(metadata)

    def _upsert(self, updates: DataFrame, metadata: CommitMetadata) -> None:
        if not merge_into(self.table, updates, label=metadata).rows:
            self.table.relabel(metadata)


@dataclass(frozen=True, kw_only=True)
class ForecastErrorView(MaterializedView):
    """Errors of the predictions that ``forecasts`` returns for a date range. Only the changed range is rescored."""

    forecasts: Callable[[date | None, date | None], DataFrame]

    def _rebuild(self, source: Table, metadata: CommitMetadata) -> None:
        self.table.draft(
            forecast_errors(self.forecasts(None, None), self.derive(source.read()))
        ).publish(metadata)

    def _update(self, change: TableChange, metadata: CommitMetadata) -> None:
        min_date, max_date = change.dates()
        bars = self.derive(change.source.read(change.partitions, min_date, max_date))
        self._upsert(
            forecast_errors(self.forecasts(min_date, max_date), bars), metadata
        )


class RollingWindowView(MaterializedView):
    """A view with one row per bar, computed over a trailing window. Only months with changed rows are rewritten."""

    def _update(self, change: TableChange, metadata: CommitMetadata) -> None:
        since, _ = change.dates()
        derived = self.derive(
            _read_bars_with_warm_up(change.source, change.symbols(), since)
        ).filter(~_is_before(since))
        recomputed = self.table.conform(derived).alias("fresh")
        existing = self.table.read(start=since).alias("stored")
        join_conditions = [
            F.col(f"fresh.{name}").eqNullSafe(F.col(f"stored.{name}"))
            for name in existing.columns
        ]
        self._upsert(recomputed.join(existing, join_conditions, "left_anti"), metadata)


@dataclass(frozen=True)
class SymbolView(MaterializedView):
    """A view with a few rows per symbol, bucketed by symbol.

    Rows are derived from the symbol's bars on or after ``since``, or from its latest window if ``since`` is not set.
    """

    since: date | None = None

    def _rebuild(self, source: Table, metadata: CommitMetadata) -> None:
        self.table.draft(self.derive(source.read(start=self.since))).publish(metadata)

    def _update(self, change: TableChange, metadata: CommitMetadata) -> None:
        symbols = change.symbols()
        if self.since:
            bars = change.source.read(start=self.since).join(
                symbols, "symbol", "left_semi"
            )
        else:
            bars = _read_bars_with_warm_up(change.source, symbols, change.dates()[0])
        buckets = set(
            change.rows().agg(F.collect_set(self.table.partition())).first()[0]
        )
        unchanged = self.table.read(buckets).join(symbols, "symbol", "left_anti")
        self.table.patch(
            unchanged.unionByName(self.table.conform(self.derive(bars))), buckets
        ).publish(metadata)


def _read_bars_with_warm_up(
    source: Table, symbols: DataFrame, since: date
) -> DataFrame:
    """Read the bars of ``symbols`` from ``since`` onward, plus enough earlier bars to fill a rolling window.

    Older partitions are read only for sparse symbols, which have too few bars in the default warm-up period.
    """
    warm_up_start = max(since, date.min + _DEFAULT_WARM_UP) - _DEFAULT_WARM_UP
    bars = closes(source.read(start=warm_up_start)).join(symbols, "symbol", "left_semi")
    sparse_symbols = (
        bars.groupBy("symbol")
        .agg(F.count_if(_is_before(since)).alias("bars"))
        .filter(f"bars < {MAX_WINDOW_BARS}")
    )
    if not sparse_symbols.isEmpty():
        older_bars = closes(source.read(end=warm_up_start)).filter(
            _is_before(warm_up_start)
        )
        bars = bars.unionByName(older_bars.join(sparse_symbols, "symbol", "left_semi"))
    return closes_since(bars, since)


def _is_before(cutoff: date) -> Column:
    return F.col("trade_date") < date_literal(cutoff)
