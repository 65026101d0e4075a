"""Streaming jobs. Each processes all available input, stops, and returns its output table.

When rerun with the same ``out_dir``, a job resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.dates import timestamp_ntz_literal
from quotemill.plans.daily import DailyRun, bootstrap_warehouse
from quotemill.schemas import BAR_COLUMNS, FORECASTS, PRICES
from quotemill.settings import PINNED_RUN, RunSettings
from quotemill.sources.inputs import Inputs
from quotemill.sources.tables import Warehouse
from quotemill.streaming.live import read_feed_stream
from quotemill.streaming.tables import LiveTableFactory


def stream_ingest_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean incoming deliveries and upsert them into the stored bars, accepting arbitrarily late corrections."""
    prices = LiveTableFactory(Warehouse(spark, out_dir)).prices(
        start_from=Inputs(spark, data_dir).stored_paths(PRICES)
    )
    prices.catch_up(_read_input_stream(spark, data_dir, files_per_batch))
    return prices.table.read().select(*BAR_COLUMNS)


def stream_to_forecasts(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    missed_nights: int = 2,
) -> DataFrame:
    """Stream quotes into the price table, then snapshot, validate, forecast and publish. Returns the forecasts.

    Nightly runs missed before ``run`` are backfilled first, each from the quotes fetched as of its timestamp. A run
    is skipped once a later one has started, because the price table has advanced past it. Deliveries ingested by the
    previous run are not cleaned again. A file that arrives between runs counts as new, however old its quotes are.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = bootstrap_warehouse(inputs, out_dir)
    prices = LiveTableFactory(warehouse).stored_prices()
    feed_df = _read_input_stream(spark, data_dir, files_per_batch)
    pending_runs = [(run, "", feed_df)]
    while len(pending_runs) <= missed_nights and not prices.has_started(
        pending_runs[0][1]
    ):
        backfill_ts = run.run_ts - timedelta(days=len(pending_runs))
        backfill_df = feed_df.filter(
            F.col("fetched_at") <= timestamp_ntz_literal(backfill_ts)
        )
        pending_runs.insert(
            0,
            (
                replace(run, run_ts=backfill_ts),
                f"-{backfill_ts:%Y%m%d%H%M%S}",
                backfill_df,
            ),
        )
    in_initial_files = _is_from_files(inputs.quote_feed().inputFiles())
    is_ingested = None
    for run_settings, reader_suffix, quotes_df in pending_runs:
        prices.catch_up(
            (
                quotes_df
                if is_ingested is None
                else quotes_df.withColumn("absorbed", is_ingested)
            ),
            reader_suffix,
        )
        DailyRun(inputs.watchlist(), warehouse, run_settings).finish()
        is_ingested = (
            in_initial_files
            & (F.col("fetched_at") <= timestamp_ntz_literal(run_settings.run_ts))
        ).eqNullSafe(True)
    return warehouse.table(FORECASTS).read().drop("load_ts")


def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the indicators of the landed quotes current, restating later rows when an old bar is corrected."""
    factory = LiveTableFactory(Warehouse(spark, out_dir))
    view = factory.indicators()
    factory.closes([view]).catch_up(
        _read_input_stream(spark, data_dir, files_per_batch)
    )
    return view.table.read()


def stream_rsi_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain alerts for currently overbought or oversold symbols, clearing each once its condition ends."""
    factory = LiveTableFactory(Warehouse(spark, out_dir))
    view = factory.alerts()
    closes = factory.closes(
        [view], "all_closes", start_from=Inputs(spark, data_dir).stored_paths(PRICES)
    )
    closes.catch_up(_read_input_stream(spark, data_dir, files_per_batch))
    return view.table.read()


def stream_trend_forecasts(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Refit a symbol's trend forecast whenever its quotes arrive. Superseded closes do not affect the fit."""
    factory = LiveTableFactory(Warehouse(spark, out_dir))
    view = factory.trend_forecasts(run)
    factory.closes([view]).catch_up(
        _read_input_stream(spark, data_dir, files_per_batch)
    )
    return view.table.read()


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each stored forecast when the actual close arrives, and rescore it if that close is corrected."""
    factory = LiveTableFactory(Warehouse(spark, out_dir))
    view = factory.scores(Inputs(spark, data_dir))
    factory.closes([view]).catch_up(
        _read_input_stream(spark, data_dir, files_per_batch)
    )
    return view.table.read()


def stream_quote_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track bars whose close differs between deliveries, with the first and latest values."""
    factory = LiveTableFactory(Warehouse(spark, out_dir))
    view = factory.corrections()
    factory.reports([view]).catch_up(
        _read_input_stream(spark, data_dir, files_per_batch)
    )
    return view.table.read()


def stream_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of feed rows, duplicates, invalid rows and symbols. Late rows count by event time."""
    factory = LiveTableFactory(Warehouse(spark, out_dir))
    view = factory.hours()
    factory.sightings([view]).catch_up(
        _read_input_stream(spark, data_dir, files_per_batch)
    )
    return view.table.read()


def _read_input_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return read_feed_stream(
        spark, Inputs(spark, data_dir).path("quote_feed"), files_per_batch
    )


def _is_from_files(files: Sequence[str]) -> Column:
    """Return a predicate for rows read from any of ``files``.

    File listings format URIs without a host as ``scheme:///``, while ``_metadata.file_path`` uses ``scheme:/``.
    """
    normalized_paths = [file.replace(":///", ":/", 1) for file in files]
    return F.col("_metadata.file_path").isin(normalized_paths)
