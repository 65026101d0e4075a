"""Point-in-time queries, audits and backfills for the SCD Type 2 price history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.operators import hindsight, history
from quotemill.settings import PINNED_RUN, RunSettings
from quotemill.sources.inputs import Inputs
from quotemill.sources.sinks import materialize_table
from quotemill.sources.tables import Warehouse

MONTH_STARTS = (datetime(2025, 7, 1), datetime(2025, 8, 1), datetime(2025, 9, 1))


def prices_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return the bars as of each timestamp, so research avoids look-ahead bias from later revisions."""
    return hindsight.known_at(Inputs(spark, data_dir).history(), moments)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every recorded revision with its old and new values and its delay from the trade date."""
    return history.find_revisions(Inputs(spark, data_dir).history())


def check_snapshot_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the versions that overlap the next, leave a gap, were never closed, or were closed with no successor."""
    return history.find_discontinuous_versions(Inputs(spark, data_dir).history())


def reconcile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatches between the history and price tables, including drift in columns not tracked for changes."""
    inputs = Inputs(spark, data_dir)
    return history.reconcile(inputs.prices(), inputs.history())


def backfill_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild a change history from the archived deliveries, for days on which no snapshot was taken."""
    versions = history.history_from_deliveries(Inputs(spark, data_dir).quote_feed())
    return materialize_table(
        versions, Warehouse(spark, out_dir).table(schemas.REBUILT_HISTORY)
    )


def indicator_restatements(
    spark: SparkSession, data_dir: str, published_at: datetime = MONTH_STARTS[-1]
) -> DataFrame:
    """Return the moving average and RSI values that have been restated since ``published_at``."""
    inputs = Inputs(spark, data_dir)
    return hindsight.restated_indicators(
        inputs.history(), inputs.prices(), published_at
    )


def point_in_time_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's indicators as of its first arrival, so backtests avoid look-ahead bias from later revisions."""
    return hindsight.first_known_indicators(Inputs(spark, data_dir).history())


def forecasts_on_revised_data(
    spark: SparkSession, data_dir: str, run: RunSettings = PINNED_RUN
) -> DataFrame:
    """Count the closes in each stored training run that have since been revised, to identify models to retrain."""
    inputs = Inputs(spark, data_dir)
    return hindsight.trainings_on_revised_data(
        inputs.forecasts(), inputs.history(), inputs.prices(), run.lookback_days
    )
