"""Forecasting jobs that train models, store their predictions and publish them with the actual closes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.operators import forecasting
from quotemill.operators.hindsight import trainings_on_revised_data
from quotemill.operators.merging import stamp_load_ts
from quotemill.settings import PINNED_RUN, RunSettings
from quotemill.sources.inputs import Inputs
from quotemill.sources.scratch import staged
from quotemill.sources.sinks import materialize_table, merge_into, merge_staged
from quotemill.sources.tables import CommitMetadata, Table, Warehouse

log = logging.getLogger(__name__)


def train_and_store_forecasts(
    bars: DataFrame,
    models: Table,
    forecasts: Table,
    run: RunSettings,
    method: str,
    label: CommitMetadata | None = None,
) -> int:
    """Train on the bars, overwrite the saved models, and upsert their predictions with ``method`` as the model name.

    Returns the number of predictions. If there are none, the step is skipped and neither table changes.
    """
    model_draft = models.draft(forecasting.fit_forecaster(bars, method, run.as_of))
    predictions = forecasting.forecast(model_draft.rows, run.horizon_days)
    if predictions.isEmpty():
        reason = (
            "no training rows"
            if model_draft.rows.isEmpty()
            else "no series could be trained"
        )
        log.warning("forecast skipped: %s", reason)
        return 0
    model_draft.publish(label)
    forecasts_df = forecasting.label_forecasts(
        predictions, method, run.horizon_days, run.run_ts
    )
    return merge_staged(
        forecasts, stamp_load_ts(forecasts_df, run.run_ts), label=label
    ).rows


def publish_final(
    prices: DataFrame,
    forecasts: DataFrame,
    watchlist: DataFrame,
    final: Table,
    run: RunSettings,
    label: CommitMetadata | None = None,
) -> DataFrame:
    """Overwrite the dashboard table with actual closes and forecasts for watchlist symbols."""
    final_df = stamp_load_ts(
        forecasting.union_actuals_and_forecasts(prices, forecasts, watchlist),
        run.run_ts,
    )
    return materialize_table(final_df, final.ensure(), label=label)


def forecast_prices(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
    method: str = forecasting.AUTOMATIC,
) -> DataFrame:
    """Select and train a model for each watchlist symbol, then store and publish its predictions.

    Returns the forecast table, which is never pruned, so that old predictions can be scored later.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    watchlist = inputs.watchlist()
    forecasts_table = inputs.continued(schemas.FORECASTS, warehouse)
    final_table = warehouse.table(schemas.FINAL).ensure()
    training_df = forecasting.select_training_data(
        inputs.prices(run.start_date), watchlist, run.start_date
    )
    if train_and_store_forecasts(
        training_df, warehouse.table(schemas.MODELS), forecasts_table, run, method
    ):
        publish_final(
            inputs.prices(), forecasts_table.read(), watchlist, final_table, run
        )
    return forecasts_table.read()


def retrain_on_revised_data(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Retrain only the stale models, upsert their new predictions, and return the forecast table.

    A symbol's model is stale if any of its stored training runs used a close that has since been revised.
    """
    inputs = Inputs(spark, data_dir)
    forecasts_table = inputs.continued(schemas.FORECASTS, Warehouse(spark, out_dir))
    training_runs = trainings_on_revised_data(
        forecasts_table.read(), inputs.history(), inputs.prices(), run.lookback_days
    )
    with staged(
        training_runs.filter(F.col("revised_bars") > 0)
        .select("symbol", "model_name")
        .distinct()
    ) as stale_models:
        training_df = forecasting.filter_lookback(
            inputs.prices(run.start_date), run.start_date
        )
        if not merge_into(
            forecasts_table,
            stamp_load_ts(
                forecasting.retrain_forecasts(stale_models, training_df, run),
                run.run_ts,
            ),
        ).rows:
            log.warning(
                "retraining skipped: nothing is stale, or no stale series could be trained"
            )
    return forecasts_table.read()


def publish_prices_forecast(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the dashboard table with closes and stored forecasts for watchlist symbols, without training."""
    inputs = Inputs(spark, data_dir)
    final_table = Warehouse(spark, out_dir).table(schemas.FINAL)
    return publish_final(
        inputs.prices(), inputs.forecasts(), inputs.watchlist(), final_table, run
    )


def forecast_training_data(
    spark: SparkSession, data_dir: str, run: RunSettings = PINNED_RUN
) -> DataFrame:
    """Return watchlist closes within the lookback window, in the schema an external forecaster expects."""
    inputs = Inputs(spark, data_dir)
    training_df = forecasting.select_training_data(
        inputs.prices(run.start_date), inputs.watchlist(), run.start_date
    )
    if training_df.isEmpty():
        log.warning(
            "training skipped: no watched symbol has a close since %s", run.start_date
        )
    return forecasting.cast_series_keys(training_df)


def upsert_model_output(
    spark: SparkSession,
    data_dir: str,
    run: RunSettings = PINNED_RUN,
    out_dir: str | None = None,
    model_name: str = forecasting.AUTOMATIC,
) -> DataFrame:
    """Upsert an external forecaster's complete runs into the forecast table, and return the table."""
    inputs = Inputs(spark, data_dir)
    forecasts_table = inputs.continued(schemas.FORECASTS, Warehouse(spark, out_dir))
    merge_into(
        forecasts_table,
        stamp_load_ts(
            forecasting.label_model_output(inputs.model_output(), model_name),
            run.run_ts,
        ),
    )
    return forecasts_table.read()


def enforce_required_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage only external forecast runs with no nulls in required columns, and return a per-run validation report."""
    model_output = Inputs(spark, data_dir).model_output()
    required_columns = schemas.ACCEPTED_OUTPUT.required
    staging_table = Warehouse(spark, out_dir).table(schemas.ACCEPTED_OUTPUT)
    staged_df = materialize_table(
        forecasting.drop_incomplete_runs(model_output), staging_table
    )
    run_stats = model_output.groupBy("run_id").agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(F.col(name).isNull()).alias(f"null_{name}")
            for name in required_columns
        ],
    )
    return (
        run_stats.withColumn(
            "accepted", sum(F.col(f"null_{name}") for name in required_columns) == 0
        )
        .join(
            staged_df.groupBy("run_id").agg(F.count("*").alias("rows_written")),
            "run_id",
            "left",
        )
        .fillna(0, ["rows_written"])
    )
