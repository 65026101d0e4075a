"""Transform jobs: snapshot the price bars and build the analytics table and its variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.operators import indicators, smoothing
from quotemill.operators.bar_sets import BarSet
from quotemill.operators.cleaning import dedupe_bars, valid_quotes
from quotemill.operators.history import (
    apply_changes,
    snapshot_changes,
    find_changed_keys,
    find_changed_prices,
)
from quotemill.operators.merging import stamp_load_ts, upsert
from quotemill.operators.skew import SkewSafeWindow, estimate_num_partitions
from quotemill.schemas import BAR_KEY
from quotemill.settings import PINNED_RUN, RunSettings
from quotemill.sources.inputs import Inputs
from quotemill.sources.scratch import truncate_lineage, staged
from quotemill.sources.sinks import (
    range_partition_for_write,
    cluster_by_partition,
    materialize_table,
    merge_staged,
)
from quotemill.sources.tables import CommitMetadata, Table, Warehouse

SWEEP_LENGTHS = (5, 10, 14, 20, 50, 200)

_FEWEST_ROWS_PER_FILE = 5000


def take_snapshot(
    prices: DataFrame,
    history: Table,
    run: RunSettings,
    label: CommitMetadata | None = None,
) -> DataFrame:
    """Update the SCD Type 2 history table and return the versions that were closed or opened.

    Changes are committed atomically. The full history is scanned twice: to find the changed keys, and to fetch
    their open versions. After that only the affected months are read, and their unchanged bars are not shuffled.
    """
    versions = history.ensure().read()
    changed_keys = BarSet.of(find_changed_keys(versions, prices))
    with (
        staged(
            changed_keys.inside(versions.filter(F.col("valid_to").isNull()))
        ) as open_versions,
        staged(
            find_changed_prices(open_versions, changed_keys.inside(prices))
        ) as changed_prices,
    ):
        changes = truncate_lineage(
            history.conform(snapshot_changes(open_versions, changed_prices, run.run_ts))
        )

    def merge_changes(existing: DataFrame, batch: DataFrame) -> DataFrame:
        # Only an externally created history table can contain duplicates. They are removed on its first write.
        unchanged = (
            changed_keys.outside(existing)
            if history.is_split()
            else _deduplicate_versions(changed_keys.outside(existing), history)
        )
        return unchanged.unionByName(
            cluster_by_partition(
                history, apply_changes(changed_keys.inside(existing), batch)
            )
        )

    merge_staged(
        history, changes, merge_changes, label, unique=history.is_split(), gather=False
    )
    if not history.is_split():
        materialize_table(
            _deduplicate_versions(versions, history), history, label=label, gather=False
        )
    return changes


def rebuild_indicators(
    prices: DataFrame,
    table: Table,
    run: RunSettings,
    test_keys: bool = True,
    label: CommitMetadata | None = None,
) -> DataFrame:
    """Rebuild the analytics table. Raises without publishing on a null in a required column or a duplicate key."""
    num_bars, num_months = prices.agg(
        F.count("*"), F.size(F.collect_set(F.trunc("trade_date", "month")))
    ).first()
    num_partitions = estimate_num_partitions(table.spark, num_bars)
    indicator_df = stamp_load_ts(
        indicators.indicator_rows(prices.repartition(num_partitions, "symbol")),
        run.run_ts,
    )
    # Each task writes one file per month. A second shuffle is only worthwhile to avoid small files.
    should_repartition = num_bars < num_partitions * num_months * _FEWEST_ROWS_PER_FILE
    return materialize_table(
        indicator_df, table, unique=test_keys, label=label, gather=should_repartition
    )


def ensure_analytics(inputs: Inputs, warehouse: Warehouse, run: RunSettings) -> Table:
    """Return an up-to-date analytics table from the input directory or else the warehouse, rebuilding if needed."""
    table = inputs.current_analytics() or inputs.current_analytics(warehouse)
    if table is None:
        table = warehouse.table(schemas.INDICATORS)
        rebuild_indicators(
            inputs.prices(), table, run, test_keys=False, label=inputs.price_label()
        )
    return table


def snapshot_prices(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Record new and corrected bars in the history table, preserving earlier versions, and return the table."""
    inputs = Inputs(spark, data_dir)
    history = inputs.continued(schemas.HISTORY, Warehouse(spark, out_dir))
    take_snapshot(inputs.prices(), history, run)
    return history.read()


def daily_indicators(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the analytics table with each bar's 20-bar moving average, 10-bar momentum and 14-bar RSI."""
    inputs = Inputs(spark, data_dir)
    table = Warehouse(spark, out_dir).table(schemas.INDICATORS)
    return rebuild_indicators(
        inputs.prices(), table, run, test_keys=False, label=inputs.price_label()
    )


def transform_run(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the transform stage (snapshot, rebuild, validate) and return a per-symbol summary of the writes.

    A failed data quality check raises, so downstream jobs do not run on bad data.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    prices = inputs.prices()
    history = inputs.continued(schemas.HISTORY, warehouse)
    changes = take_snapshot(prices, history, run)
    analytics = rebuild_indicators(
        prices, warehouse.table(schemas.INDICATORS), run, label=inputs.price_label()
    )

    version_counts = changes.groupBy("symbol").agg(
        F.count("valid_to").alias("versions_closed"),
        F.count_if(F.col("valid_to").isNull()).alias("versions_opened"),
    )
    latest_exprs = [
        F.max_by(name, "trade_date").alias(name)
        for name in ("ma_20", "price_momentum", "rsi_14")
    ]
    indicator_stats = analytics.groupBy("symbol").agg(
        F.count("*").alias("indicator_rows"), *latest_exprs
    )
    report = (
        prices.select("symbol")
        .distinct()
        .join(version_counts, "symbol", "left")
        .join(indicator_stats, "symbol", "left")
    )
    return report.fillna(0, ["versions_closed", "versions_opened", "indicator_rows"])


def refresh_indicators(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally recompute, merge and return the indicator rows affected by new and corrected bars.

    The stored bars, upserted with the feed's, are compared with the closes the analytics table was built from, so
    this can run before or after a load. The table is built first if it is missing, and fully rebuilt if bars have
    been deleted. The resulting table matches a full rebuild.
    """
    inputs = Inputs(spark, data_dir)
    prices = inputs.prices()
    table = Warehouse(spark, out_dir).table(schemas.INDICATORS)
    if not table.is_split():
        rebuild_indicators(prices, table, run, test_keys=False)
    with staged(
        indicators.find_changed_closes(
            prices, dedupe_bars(valid_quotes(inputs.quote_feed()))
        )
    ) as pending:
        bars = upsert(indicators.closes(prices), pending, BAR_KEY)
        existing_indicators = table.read()
        with staged(
            indicators.find_mismatched_closes(existing_indicators, bars)
        ) as mismatches:
            affected_rows = truncate_lineage(
                indicators.affected_indicator_rows(bars, indicators.closes(mismatches))
            )
            if mismatches.filter(F.col("close").isNull()).isEmpty():
                merge_staged(table, stamp_load_ts(affected_rows, run.run_ts))
            else:
                rebuild_indicators(bars, table, run, test_keys=False)
        if pending.isEmpty():
            table.relabel(inputs.price_label())
    return affected_rows


def gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediate RSI values: each bar's price change, gain, loss, and 14-bar average gain and loss."""
    bars = indicators.avg_gain_loss(indicators.closes(Inputs(spark, data_dir).prices()))
    return bars.select(*BAR_KEY, "price_change", "gain", "loss", "avg_gain", "avg_loss")


def indicator_length_sweep(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = SWEEP_LENGTHS
) -> DataFrame:
    """Compute the moving average, momentum and RSI at several window lengths, for comparison with the defaults."""
    return indicators.sweep_window_lengths(Inputs(spark, data_dir).prices(), lengths)


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Wilder's smoothed RSI alongside the analytics table's RSI, to explain differences from charting tools."""
    return smoothing.smoothed_rsi(Inputs(spark, data_dir).prices())


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's 12- and 26-bar EMAs, their difference (MACD) and its 9-bar signal line."""
    return smoothing.macd(Inputs(spark, data_dir).prices())


def _deduplicate_versions(versions: DataFrame, history: Table) -> DataFrame:
    """Deduplicate and range-partition versions for writing. Takes one shuffle, or two if there is a hot key."""
    if SkewSafeWindow.of(history.read(), BAR_KEY, "valid_from").cuts is not None:
        return range_partition_for_write(history, versions.distinct()).drop(
            "_partition"
        )
    return range_partition_for_write(history, versions).distinct().drop("_partition")
