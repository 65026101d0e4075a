"""Restartable daily pipeline that runs the load, snapshot, indicator, forecast and publish steps in order."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.numbers import finite_or_null
from quotemill.operators.forecasting import LINEAR_TREND, select_training_data
from quotemill.operators.merging import union_tagged
from quotemill.operators.watchlists import get_watchlist_symbols, create_watchlist
from quotemill.plans.forecast import publish_final, train_and_store_forecasts
from quotemill.plans.ingest import load_prices
from quotemill.plans.transform import rebuild_indicators, take_snapshot
from quotemill.settings import PINNED_RUN, RunSettings
from quotemill.sources.inputs import Inputs
from quotemill.sources.sinks import DataQualityError
from quotemill.sources.tables import CommitMetadata, Table, Warehouse

log = logging.getLogger(__name__)

# Pipeline steps in execution order, mapped to their target tables.
STEPS = {
    "prices": schemas.PRICES,
    "history": schemas.HISTORY,
    "indicators": schemas.INDICATORS,
    "forecasts": schemas.FORECASTS,
    "final": schemas.FINAL,
}
# These steps write incrementally, so a previous attempt must be rolled back before they are rerun.
_INCREMENTAL_STEPS = ("history", "forecasts")

Symbols = DataFrame | Sequence[str] | str


@dataclass(frozen=True)
class RunReport:
    """Result of a run: the steps executed and whether the final table reflects this run."""

    ran: list[str]
    published: bool


class DailyRun:
    """A single run of the daily pipeline against a warehouse.

    Each write atomically records the run settings and its input state as commit metadata. A step is skipped only if
    both match its table's current commit. A restart therefore skips completed steps, while newly landed data or a
    changed setting reruns every dependent step.
    """

    def __init__(
        self,
        symbols: Symbols,
        warehouse: Warehouse,
        run: RunSettings,
        method: str = LINEAR_TREND,
    ) -> None:
        self._watchlist = (
            symbols
            if isinstance(symbols, DataFrame)
            else create_watchlist(warehouse.spark, symbols)
        )
        self._tables = {
            step: warehouse.table(spec).ensure() for step, spec in STEPS.items()
        }
        self._models = warehouse.table(schemas.MODELS)
        self._run = run
        self._method = method
        watchlist_digest = _content_digest(get_watchlist_symbols(self._watchlist))
        self._settings = f"{run.run_ts.isoformat()} {run.lookback_days} {run.horizon_days} {method} {watchlist_digest}"
        self._ran: list[str] = []

    def load(self, quotes: DataFrame, replace: bool = False) -> None:
        """Load quotes for watchlist symbols into the price table."""

        def write_prices(prices_table: Table, metadata: CommitMetadata) -> None:
            load_prices(
                quotes, self._watchlist, prices_table, self._run, replace, metadata
            )

        self._step(
            "prices",
            write_prices,
            feed=_content_digest(quotes.select("delivery_id", "seq")),
            replace=str(replace),
        )

    def finish(self, stop_after: str = "final") -> RunReport:
        """Run the steps downstream of the price table through ``stop_after``, regardless of how it was loaded.

        A failed data quality test raises before forecasting. Publishing is skipped if there are no predictions.
        """
        prices_table = self._tables["prices"]
        forecasts_table = self._tables["forecasts"]
        run = self._run
        bars = prices_table.read()
        prices_state = prices_table.state()
        training_df = select_training_data(
            prices_table.read(start=run.start_date), self._watchlist, run.start_date
        )
        writers = {
            "history": lambda table, metadata: take_snapshot(
                bars, table, run, metadata
            ),
            "indicators": lambda table, metadata: rebuild_indicators(
                bars, table, run, label=metadata
            ),
            "forecasts": lambda table, metadata: train_and_store_forecasts(
                training_df, self._models, table, run, self._method, metadata
            ),
            "final": lambda table, metadata: publish_final(
                bars, forecasts_table.read(), self._watchlist, table, run, metadata
            ),
        }
        for step in list(writers)[: _step_index(stop_after)]:
            extra_input_states = (
                {"forecasts": forecasts_table.state()} if step == "final" else {}
            )
            if (
                not self._step(
                    step, writers[step], prices=prices_state, **extra_input_states
                )
                and step == "forecasts"
            ):
                log.warning("publishing skipped: there are no new predictions")
                return RunReport(self._ran, published=False)
        return RunReport(self._ran, published=stop_after == "final")

    def _step(
        self,
        step: str,
        writer: Callable[[Table, CommitMetadata], object],
        **input_states: str,
    ) -> bool:
        """Run a step unless it is up to date, and return whether its table's current commit matches these inputs."""
        table = self._tables[step]
        expected_metadata = {"run": self._settings, **input_states}
        current_version = table.version()
        if expected_metadata.items() <= current_version.label.items():
            log.info("%s: already written by this run", step)
            return True
        if (
            step in _INCREMENTAL_STEPS
            and current_version.label.get("run") == self._settings
        ):
            table.restore(int(current_version.label["after"]))
        writer(table, expected_metadata | {"after": str(table.version().number)})
        self._ran.append(step)
        return expected_metadata.items() <= table.version().label.items()


def run_daily_pipeline(
    quotes: DataFrame | Callable[[], DataFrame],
    symbols: Symbols,
    warehouse: Warehouse,
    run: RunSettings,
    method: str = LINEAR_TREND,
    replace: bool = False,
    stop_after: str = "final",
) -> RunReport:
    """Take landed quotes through to the published table. Called again, it does only what is left or has changed.

    A failed load is tried once more. If ``quotes`` is a function that reads them, the retry lists the files afresh.
    """
    _step_index(stop_after)
    pipeline = DailyRun(symbols, warehouse, run, method)
    _retry_once(
        lambda: pipeline.load(quotes() if callable(quotes) else quotes, replace)
    )
    return pipeline.finish(stop_after)


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each pipeline step's target table."""
    counts = {
        step: warehouse.table(spec).read().agg(F.count("*").alias("row_count"))
        for step, spec in STEPS.items()
    }
    return union_tagged(counts, "table_name")


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline on the existing tables with linear trend forecasts, and return the published table.

    If no series can be trained, nothing is published and the result is empty.
    """
    return _run_and_read_published(Inputs(spark, data_dir), run, out_dir, replace=False)


def daily_run_replace(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily pipeline, overwriting the price table with the lookback window, and return the published table.

    Older bars are retained only in the history table, which keeps the other tables at a stable size.
    """
    return _run_and_read_published(Inputs(spark, data_dir), run, out_dir, replace=True)


def daily_run_resume(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: fail the load once, stop after the history step, restart, and return row counts."""
    inputs = Inputs(spark, data_dir)
    attempts = itertools.count()

    def read_flaky_feed() -> DataFrame:
        if next(attempts) == 0:
            raise OSError("drill: the feed is out of reach")
        return inputs.quote_feed()

    initial_warehouse = bootstrap_warehouse(inputs, out_dir)
    run_daily_pipeline(
        read_flaky_feed,
        inputs.watchlist(),
        initial_warehouse,
        run,
        stop_after="history",
    )
    resumed_warehouse = Warehouse(spark, initial_warehouse.root)
    run_daily_pipeline(inputs.quote_feed, inputs.watchlist(), resumed_warehouse, run)
    return count_table_rows(resumed_warehouse)


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Register the tables in the catalog for SQL and dashboard clients, and summarize them before and after a load.

    Catalog names such as ``raw.stock_prices`` are registered once and reflect all subsequent writes.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = bootstrap_warehouse(inputs, out_dir)
    watchlist = inputs.watchlist()
    tables = [
        warehouse.table(spec).ensure()
        for spec in STEPS.values()
        if spec is not schemas.HISTORY
    ]
    prices_table, analytics_table, forecasts_table, final_table = tables

    def rebuild_and_summarize() -> DataFrame:
        rebuild_indicators(
            prices_table.read(),
            analytics_table,
            run,
            label={"prices": prices_table.state()},
        )
        publish_final(
            prices_table.read(), forecasts_table.read(), watchlist, final_table, run
        )
        return union_tagged(
            {table.name: _summarize_catalog_table(table) for table in tables},
            "table_name",
        )

    for table in tables:
        table.register()
    summary_before = rebuild_and_summarize()
    load_prices(inputs.quote_feed(), watchlist, prices_table, run)
    return union_tagged(
        {"before": summary_before, "after": rebuild_and_summarize()}, "phase"
    )


def bootstrap_warehouse(inputs: Inputs, out_dir: str | None) -> Warehouse:
    """Return a warehouse, seeding its price, history and forecast tables from the inputs if they are new."""
    warehouse = Warehouse(inputs.spark, out_dir)
    for spec in (schemas.PRICES, schemas.HISTORY, schemas.FORECASTS):
        inputs.continued(spec, warehouse)
    return warehouse


def _run_and_read_published(
    inputs: Inputs, run: RunSettings, out_dir: str | None, replace: bool
) -> DataFrame:
    warehouse = bootstrap_warehouse(inputs, out_dir)
    report = run_daily_pipeline(
        inputs.quote_feed, inputs.watchlist(), warehouse, run, replace=replace
    )
    return warehouse.table(schemas.FINAL).read().filter(F.lit(report.published))


def _summarize_catalog_table(table: Table) -> DataFrame:
    """Read a table's current rows through the catalog and summarize them by symbol."""
    df = table.spark.table(table.name)
    close_col = F.col("close" if "close" in df.columns else "predicted_close")
    return df.groupBy("symbol").agg(
        F.count("*").alias("row_count"),
        F.max(table.spec.dated_by).alias("last_date"),
        F.avg(finite_or_null(close_col)).alias("mean_close"),
    )


def _step_index(step: str) -> int:
    if step not in STEPS:
        raise ValueError(f"unknown step {step!r}; choose from {', '.join(STEPS)}")
    return list(STEPS).index(step)


def _content_digest(rows: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    row_count, hash_sum = rows.agg(
        F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def _retry_once(action: Callable[[], object]) -> None:
    """Run ``action``, retrying once on failure because landed files may be temporarily unavailable.

    Data quality errors are not retried, since the same data would fail again.
    """
    try:
        action()
    except DataQualityError:
        raise
    except Exception as error:
        log.warning("the load failed, trying once more: %s", error)
        action()
