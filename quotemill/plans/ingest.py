"""Loading: from landed quotes in any of their shapes to clean bars in a table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.numbers import total_volume
from quotemill.operators import cleaning, reshaping
from quotemill.operators.merging import stamp_load_ts
from quotemill.operators.quality import preview_merge
from quotemill.operators.skew import fits_broadcast
from quotemill.operators.watchlists import (
    filter_quotes_by_watchlist,
    filter_by_watchlist,
)
from quotemill.settings import DEFAULT_BASKET, PINNED_RUN, RunSettings
from quotemill.sources.inputs import Inputs
from quotemill.sources.sinks import materialize_table, merge_into
from quotemill.sources.tables import CommitMetadata, Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for the loaded batch and for the price table after the load."""

    rows_loaded: int
    total_rows: int


def load_prices(
    quotes: DataFrame,
    watchlist: DataFrame,
    prices: Table,
    run: RunSettings,
    replace: bool = False,
    label: CommitMetadata | None = None,
) -> LoadReport:
    """Clean the watchlist's quotes within the lookback window and upsert them into the price table.

    An empty batch leaves the table unchanged. With ``replace``, the batch overwrites the table instead.
    """
    bars = cleaning.clean_quotes(quotes, wanted=_build_quote_prefilter(watchlist, run))
    batch = stamp_load_ts(filter_by_watchlist(bars, watchlist), run.run_ts)
    prices.ensure()
    if replace:
        row_count = materialize_table(batch, prices, unique=True, label=label).count()
        report = LoadReport(row_count, row_count)
    else:
        report = LoadReport(
            merge_into(prices, batch, label=label).rows, prices.read().count()
        )
    log.info(
        "%s: loaded %d rows, %d in total",
        prices.spec.name,
        report.rows_loaded,
        report.total_rows,
    )
    return report


def file_bars(files: DataFrame) -> DataFrame:
    """Parse CSV downloads into cleaned bars, deduplicated per file."""
    return cleaning.clean_quotes(reshaping.files_to_long(files), per_delivery=True)


def clean_wide_quotes(wide: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Unpivot and clean wide quotes (one column per symbol and measure), deduplicating per delivery."""
    return cleaning.clean_quotes(
        reshaping.wide_to_long(wide, symbols), per_delivery=True
    )


def clean_nested_quotes(nested: DataFrame) -> DataFrame:
    """Flatten and clean nested quotes (one struct per symbol), keeping the latest delivery of each bar."""
    return cleaning.clean_quotes(reshaping.nested_to_long(nested))


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily load: upsert the watchlist's cleaned quotes into the price table and return the table.

    The full lookback window is reloaded every day to pick up late-arriving corrections to older bars.
    """
    inputs = Inputs(spark, data_dir)
    prices = inputs.continued(schemas.PRICES, Warehouse(spark, out_dir))
    load_prices(inputs.quote_feed(), inputs.watchlist(), prices, run)
    return prices.read()


def ingest_prices_replace(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily load as a full refresh, so the price table retains only the rolling lookback window."""
    inputs = Inputs(spark, data_dir)
    prices = inputs.continued(schemas.PRICES, Warehouse(spark, out_dir))
    load_prices(inputs.quote_feed(), inputs.watchlist(), prices, run, replace=True)
    return prices.read()


def ingest_quote_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage bars from raw CSV downloads, resolving columns from each file's header.

    Empty files, truncated files and error pages contribute any parsable rows and never fail the batch.
    """
    bars = file_bars(Inputs(spark, data_dir).quote_files()).withColumnRenamed(
        "delivery_id", "file_id"
    )
    return materialize_table(bars, Warehouse(spark, out_dir).table(schemas.FILE_BARS))


def ingest_wide_quotes(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] = DEFAULT_BASKET
) -> DataFrame:
    """Unpivot wide quotes (one column per symbol and measure) into cleaned bars for each delivery."""
    bars = clean_wide_quotes(Inputs(spark, data_dir).wide_quotes(), symbols)
    return bars.select(F.col("delivery_id").alias("frame_id"), *schemas.BAR_COLUMNS)


def ingest_nested_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load nested quotes into a new price table, recording each bar's source delivery as ``frame_id``."""
    bars = clean_nested_quotes(
        Inputs(spark, data_dir).nested_quotes()
    ).withColumnRenamed("delivery_id", "frame_id")
    return materialize_table(
        bars, Warehouse(spark, out_dir).table(schemas.BASKET_PRICES)
    )


def read_quotes(
    spark: SparkSession, data_dir: str, run: RunSettings = PINNED_RUN
) -> DataFrame:
    """Return the watchlist's parsed quotes within the lookback window, including duplicate and incomplete rows."""
    inputs = Inputs(spark, data_dir)
    recent_quotes = cleaning.filter_date_range(
        cleaning.parse_quotes(inputs.quote_feed()), run.start_date, run.as_of
    )
    return filter_quotes_by_watchlist(recent_quotes, inputs.watchlist()).select(
        "delivery_id", "seq", *schemas.BAR_COLUMNS
    )


def quarantine_quotes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected feed row with its rejection reason, for reporting to the data provider."""
    rejected = cleaning.discarded_quotes(Inputs(spark, data_dir).quote_feed())
    return materialize_table(
        rejected, Warehouse(spark, out_dir).table(schemas.QUARANTINE)
    )


def load_summary(
    spark: SparkSession, data_dir: str, run: RunSettings = PINNED_RUN
) -> DataFrame:
    """Dry-run the daily load and return the loaded, inserted, corrected and resulting total row counts."""
    inputs = Inputs(spark, data_dir)
    watchlist = inputs.watchlist()
    parsed = cleaning.parse_quotes(inputs.quote_feed(), schemas.CHECKED_MEASURES)
    bars = cleaning.dedupe_bars(
        cleaning.drop_invalid_quotes(
            parsed.transform(_build_quote_prefilter(watchlist, run))
        )
    )
    return preview_merge(filter_by_watchlist(bars, watchlist), inputs.prices())


def rewrite_prices_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the price table into sorted monthly partitions and return per-month statistics of the written data.

    Outlier dates also get their own partitions. Later merges rewrite only the partitions their batch touches.
    """
    table = Warehouse(spark, out_dir).table(schemas.PRICES)
    table.draft(
        Inputs(spark, data_dir).prices(),
        schemas.partition_by_month("trade_date", bounded=False),
    ).publish()
    written = table.read()
    return written.groupBy(F.trunc("trade_date", "month").alias("month_start")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("symbol").alias("symbols"),
        F.count_if(F.col("close").isNull()).alias("null_closes"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        total_volume(F.col("volume")).alias("total_volume"),
    )


def _build_quote_prefilter(
    watchlist: DataFrame, run: RunSettings
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter of parsed quotes by date range and, if it can be broadcast, by watchlist.

    A shuffle join of the raw feed on symbol would send a hot key, such as an index fund, to a single task. A
    watchlist too large to broadcast is therefore applied after cleaning, once there is one row per bar.
    """
    can_broadcast = fits_broadcast(watchlist)

    def prefilter(quotes: DataFrame) -> DataFrame:
        recent_quotes = cleaning.filter_date_range(quotes, run.start_date, run.as_of)
        return (
            filter_by_watchlist(recent_quotes, F.broadcast(watchlist))
            if can_broadcast
            else recent_quotes
        )

    return prefilter
