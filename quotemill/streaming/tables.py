"""Definitions of the live tables and the materialized views that can be attached to them.

Bar tables are partitioned by month, so a batch rewrites only the affected months. Views with only a few rows per
symbol are bucketed by symbol instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quotemill import schemas
from quotemill.functions.dates import truncate_to_hour
from quotemill.operators import cleaning, feed_health, forecasting
from quotemill.operators.indicators import closes, indicator_rows, latest_indicator_rows
from quotemill.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    BIGINT,
    DATE,
    DOUBLE,
    TEXT,
    TIME,
    PartitionSpec,
)
from quotemill.settings import RunSettings
from quotemill.sources.inputs import Inputs
from quotemill.sources.tables import Table, Warehouse
from quotemill.streaming.live import LiveBars, LiveTable, Views
from quotemill.streaming.views import (
    RollingWindowView,
    ForecastErrorView,
    SymbolView,
    MaterializedView,
)

# Each stored bar records its source row, so that a late-arriving older delivery cannot overwrite it.
_PROVENANCE_COLUMNS = {"delivery_id": BIGINT, "seq": BIGINT}
_CLOSE_COLUMNS = {"trade_date": DATE, "symbol": TEXT, "close": DOUBLE}
_BY_MONTH = schemas.partition_by_month("trade_date")
_BY_FETCH_DAY = schemas.partition_by_day("hour_start")


@dataclass(frozen=True)
class LiveTableFactory:
    """Builds live tables and views under ``live/`` in a warehouse. ``buckets`` defaults to one per core."""

    warehouse: Warehouse
    buckets: int | None = None

    def prices(self, views: Views = (), start_from: Sequence[str] = ()) -> LiveTable:
        """Build the table of bars deduplicated by symbol and day. Each delivery must arrive whole, e.g. in one file."""
        table = self._table(
            "prices", BAR_COLUMNS | _PROVENANCE_COLUMNS, BAR_KEY
        ).ensure(start_from)
        # Cleaning scans each batch twice. Deferring parsing to foreachBatch lets each scan parse only what it needs.
        return LiveBars(
            table,
            ["symbol"],
            lambda quotes: quotes,
            cleaning.clean_quotes,
            cleaning.dedupe_bars,
            views,
        )

    def stored_prices(self, views: Views = ()) -> LiveTable:
        """Like :meth:`prices`, but write directly to the price table that the snapshot and the forecasts read.

        A streamed bar's ``load_ts`` is its fetch time. The stream must be the table's only writer.
        Quotes already processed by another reader can be flagged as ``absorbed`` to avoid cleaning them again.
        """

        def clean_batch(quotes: DataFrame) -> DataFrame:
            if "absorbed" in quotes.columns:
                quotes = cleaning.pending_deliveries(quotes)
            return cleaning.clean_quotes(quotes, keep=["fetched_at"]).withColumnRenamed(
                "fetched_at", "load_ts"
            )

        spec = replace(
            schemas.PRICES,
            schema=schemas.columns(**BAR_COLUMNS, load_ts=TIME, **_PROVENANCE_COLUMNS),
        )
        table = self.warehouse.table(spec).ensure()
        return LiveBars(
            table,
            ["symbol"],
            lambda quotes: quotes,
            clean_batch,
            cleaning.dedupe_bars,
            views,
        )

    def closes(
        self, views: Views, name: str = "closes", start_from: Sequence[str] = ()
    ) -> LiveTable:
        """Like :meth:`prices`, but store only the close price, which is all that the views need."""
        table = self._table(name, _CLOSE_COLUMNS | _PROVENANCE_COLUMNS, BAR_KEY).ensure(
            start_from
        )
        return LiveBars(
            table,
            ["symbol"],
            cleaning.valid_quotes,
            cleaning.dedupe_bars,
            cleaning.dedupe_bars,
            views,
        )

    def indicators(self) -> MaterializedView:
        """Build a view of each bar's technical indicators. Correcting a bar also recomputes the rows after it."""
        column_types = _CLOSE_COLUMNS | dict.fromkeys(
            ("ma_20", "price_momentum", "rsi_14"), DOUBLE
        )
        return RollingWindowView(
            self._table("indicators", column_types, BAR_KEY), indicator_rows
        )

    def alerts(self) -> MaterializedView:
        """Build a view of the symbols whose latest bar is overbought or oversold."""
        column_types = {
            "symbol": TEXT,
            "trade_date": DATE,
            "close": DOUBLE,
            "rsi_14": DOUBLE,
            "zone": TEXT,
        }
        table = self._table("rsi_alerts", column_types, ["symbol"], self._by_symbol())
        return SymbolView(
            table,
            lambda bars: latest_indicator_rows(bars).filter(F.col("zone") != "neutral"),
        )

    def trend_forecasts(self, settings: RunSettings) -> MaterializedView:
        """Build a view of each symbol's current trend forecast, fitted to its bars."""

        def predict(bars: DataFrame) -> DataFrame:
            recent_bars = forecasting.filter_lookback(bars, settings.start_date)
            models = forecasting.fit_forecaster(
                recent_bars, forecasting.LINEAR_TREND, settings.as_of
            )
            return forecasting.forecast(models, settings.horizon_days)

        column_types = {"symbol": TEXT, "ts": DATE, "predicted_close": DOUBLE}
        table = self._table(
            "trend_forecasts", column_types, ["symbol", "ts"], self._by_symbol()
        )
        return SymbolView(
            table,
            predict,
            f"{settings.start_date} {settings.horizon_days}",
            since=settings.start_date,
        )

    def scores(self, inputs: Inputs) -> MaterializedView:
        """Build a view of the error of each stored forecast that has an actual close. There may be no forecasts yet."""

        def read_forecasts(start: date | None, end: date | None) -> DataFrame:
            if inputs.stored_paths(schemas.FORECASTS):
                return inputs.forecasts(start, end)
            return inputs.spark.createDataFrame([], schemas.FORECASTS.schema)

        key_types = {"symbol": TEXT, "ts": DATE, "model_name": TEXT}
        column_types = key_types | dict.fromkeys(
            ("predicted_close", "actual_close", "error"), DOUBLE
        )
        table = self._table(
            "forecast_errors",
            column_types,
            list(key_types),
            schemas.partition_by_month("ts"),
        )
        return ForecastErrorView(
            table, closes, inputs.state(schemas.FORECASTS), forecasts=read_forecasts
        )

    def reports(self, views: Views) -> LiveTable:
        """Build the table of close prices that each delivery reported for each bar."""
        dedupe_per_delivery = partial(cleaning.dedupe_bars, per_delivery=True)
        table = self._table(
            "reports", _CLOSE_COLUMNS | _PROVENANCE_COLUMNS, [*BAR_KEY, "delivery_id"]
        )
        return LiveTable(
            table,
            BAR_KEY,
            cleaning.valid_quotes,
            dedupe_per_delivery,
            dedupe_per_delivery,
            views,
        )

    def corrections(self) -> MaterializedView:
        """Build a view over :meth:`reports` of the bars with conflicting close prices."""
        column_types = {
            "symbol": TEXT,
            "trade_date": DATE,
            "deliveries": BIGINT,
            "distinct_closes": BIGINT,
        }
        column_types |= {"first_close": DOUBLE, "latest_close": DOUBLE}
        return MaterializedView(
            self._table("corrections", column_types, BAR_KEY),
            feed_health.disputed_closes,
        )

    def sightings(self, views: Views) -> LiveTable:
        """Build the table that tracks which rows each input file contained, partitioned by fetch day.

        The file is part of the key, so a replayed file is counted only once.
        """

        def parse(quotes: DataFrame) -> DataFrame:
            provenance_columns = {
                "hour_start": truncate_to_hour(F.col("fetched_at")),
                "file": F.xxhash64("_metadata.file_path"),
            }
            return cleaning.parse_quotes(
                quotes.withColumns(provenance_columns),
                ["close"],
                keep=list(provenance_columns),
            )

        key_types = {
            "hour_start": TIME,
            "file": BIGINT,
            "delivery_id": BIGINT,
            "symbol": TEXT,
            "seq_word": BIGINT,
        }
        table = self._table(
            "sightings",
            key_types | {"seq_bits": BIGINT, "received": BIGINT},
            list(key_types),
            _BY_FETCH_DAY,
        )
        aggregate_batch = partial(feed_health.row_sightings, by=["hour_start", "file"])
        return LiveTable(
            table,
            ["hour_start"],
            parse,
            aggregate_batch,
            lambda df: df.distinct(),
            views,
        )

    def hours(self) -> MaterializedView:
        """Build a view over :meth:`sightings` of hourly feed health metrics."""
        count_types = dict.fromkeys(
            ("rows_received", "distinct_rows", "invalid_rows", "deliveries", "symbols"),
            BIGINT,
        )
        table = self._table(
            "feed_hours",
            {"hour_start": TIME} | count_types,
            ["hour_start"],
            _BY_FETCH_DAY,
        )
        return MaterializedView(table, feed_health.hourly_counts)

    def _by_symbol(self) -> PartitionSpec:
        return schemas.bucket_by_symbol(
            self.buckets or self.warehouse.spark.sparkContext.defaultParallelism
        )

    def _table(
        self,
        name: str,
        column_types: Mapping[str, DataType],
        key_columns: Sequence[str],
        partition_spec: PartitionSpec = _BY_MONTH,
    ) -> Table:
        return self.warehouse.table(
            schemas.TableSpec(
                f"live/{name}",
                schemas.columns(**column_types),
                tuple(key_columns),
                (),
                partition_spec,
            )
        )
