"""Compare each SQL-expressible job with its reference query on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quotemill.plans import (
    checks,
    checks_sql,
    daily,
    daily_sql,
    dashboard,
    dashboard_sql,
    forecast,
    forecast_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    scoring,
    scoring_sql,
    transform,
    transform_sql,
    users,
    users_sql,
)
from quotemill.streaming import jobs as streams
from quotemill.streaming import jobs_sql as streams_sql
from tests.support import assert_matches_sql, assert_same_rows

JOBS = [
    (ingest.ingest_prices, ingest_sql.MERGED_PRICES),
    (ingest.ingest_prices_replace, ingest_sql.REPLACED_PRICES),
    (ingest.ingest_quote_files, ingest_sql.FILE_BARS),
    (ingest.ingest_wide_quotes, ingest_sql.WIDE_BARS),
    (ingest.ingest_nested_quotes, ingest_sql.NESTED_BARS),
    (ingest.read_quotes, ingest_sql.TYPED_QUOTES),
    (ingest.quarantine_quotes, ingest_sql.REJECTED_QUOTES),
    (ingest.load_summary, ingest_sql.LOAD_METRICS),
    (ingest.rewrite_prices_by_month, ingest_sql.MONTHLY_SUMMARY),
    (transform.snapshot_prices, transform_sql.UPDATED_HISTORY),
    (transform.daily_indicators, transform_sql.INDICATOR_ROWS),
    (transform.transform_run, transform_sql.STAGE_REPORT),
    (transform.refresh_indicators, transform_sql.AFFECTED_INDICATOR_ROWS),
    (transform.gains_and_losses, transform_sql.GAINS_AND_LOSSES),
    (transform.indicator_length_sweep, transform_sql.INDICATORS_BY_LENGTH),
    (transform.wilder_rsi, transform_sql.SMOOTHED_RSI),
    (transform.exponential_averages, transform_sql.EXPONENTIAL_AVERAGES),
    (forecast.publish_prices_forecast, forecast_sql.ACTUALS_AND_FORECASTS),
    (forecast.forecast_training_data, forecast_sql.TRAINING_SET),
    (forecast.upsert_model_output, forecast_sql.MERGED_MODEL_OUTPUT),
    (forecast.enforce_required_columns, forecast_sql.RUN_ACCEPTANCE),
    (daily.daily_run, daily_sql.PUBLISHED_TABLE),
    (daily.daily_run_replace, daily_sql.PUBLISHED_LOOKBACK),
    (daily.daily_run_resume, daily_sql.TABLE_ROW_COUNTS),
    (daily.publish_named_tables, daily_sql.CATALOG_TABLE_SUMMARY),
    (checks.check_not_null, checks_sql.NULL_COUNTS),
    (checks.check_stored_analytics, checks_sql.ANALYTICS_TESTS),
    (checks.check_unique_keys, checks_sql.DUPLICATE_KEYS),
    (checks.check_bar_sanity, checks_sql.INVALID_BARS),
    (checks.price_spikes, checks_sql.PRICE_SPIKES),
    (checks.frozen_prices, checks_sql.STALE_PRICE_RUNS),
    (checks.compare_quote_sources, checks_sql.SOURCE_CONFLICTS),
    (checks.missing_sessions, checks_sql.SESSION_GAPS),
    (checks.watchlist_freshness, checks_sql.FRESHNESS),
    (checks.delivery_report, checks_sql.DELIVERY_COUNTS),
    (checks.approx_hot_symbols, checks_sql.MOST_FETCHED_SYMBOLS),
    (dashboard.price_trend, dashboard_sql.CLOSES_WITH_AVERAGE),
    (dashboard.rsi_zones, dashboard_sql.RSI_ZONES),
    (dashboard.dashboard_filter, dashboard_sql.FILTERED_INDICATORS),
    (dashboard.latest_indicators, dashboard_sql.LATEST_INDICATORS),
    (dashboard.ma_crossovers, dashboard_sql.CROSSOVERS),
    (dashboard.rsi_episodes, dashboard_sql.ZONE_EPISODES),
    (dashboard.market_breadth, dashboard_sql.MARKET_BREADTH),
    (dashboard.momentum_leaders, dashboard_sql.TOP_MOMENTUM_SYMBOLS),
    (dashboard.resample_bars, dashboard_sql.RESAMPLED_BARS),
    (dashboard.lookback_performance, dashboard_sql.RETURN_AND_RISK),
    (dashboard.adjustment_events, dashboard_sql.ADJUSTMENT_FACTOR_CHANGES),
    (dashboard.rsi_zone_returns, dashboard_sql.FORWARD_RETURNS_BY_ZONE),
    (dashboard.rsi_trade_backtest, dashboard_sql.RSI_TRADES),
    (history.prices_as_of, history_sql.POINT_IN_TIME_BARS),
    (history.price_revisions, history_sql.REVISIONS),
    (history.check_snapshot_integrity, history_sql.INVALID_VERSIONS),
    (history.reconcile_snapshot, history_sql.HISTORY_DRIFT),
    (history.backfill_price_history, history_sql.HISTORY_FROM_DELIVERIES),
    (history.indicator_restatements, history_sql.RESTATED_INDICATORS),
    (history.point_in_time_indicators, history_sql.FIRST_KNOWN_INDICATORS),
    (history.forecasts_on_revised_data, history_sql.TRAININGS_ON_REVISED_DATA),
    (users.parse_watchlists, users_sql.LISTED_SYMBOLS),
    (users.resolve_run_settings, users_sql.RESOLVED_SETTINGS),
    (users.check_watchlist_settings, users_sql.SYMBOL_LIST_AUDIT),
    (users.watchlist_daily_returns, users_sql.LIST_RETURNS),
    (users.serve_dashboards, users_sql.CHART_SUMMARIES),
    (users.forecasts_per_setting, users_sql.FORECASTS_PER_SETTING),
    (users.forecast_run_status, users_sql.FORECAST_READINESS),
    (scoring.forecast_accuracy, scoring_sql.ACCURACY_BY_LEAD_TIME),
    (scoring.forecast_backtest, scoring_sql.BACKTEST),
    (scoring.best_model_per_symbol, scoring_sql.BEST_MODELS),
    (scoring.forecast_outlook, scoring_sql.FORECAST_OUTLOOK),
    (scoring.continuous_price_series, scoring_sql.PRICES_EXTENDED_WITH_FORECASTS),
    (models.fit_trend_models, models_sql.TREND_LINES),
    (models.linear_trend_forecast, models_sql.TREND_FORECAST),
    (models.damped_holt_forecast, models_sql.DAMPED_FORECAST),
    (models.tune_damped_holt, models_sql.TUNED_SMOOTHING),
    (streams.stream_ingest_prices, streams_sql.LIVE_PRICES),
    (streams.stream_to_forecasts, streams_sql.NIGHTLY_FORECASTS),
    (streams.stream_indicators, streams_sql.LIVE_INDICATORS),
    (streams.stream_rsi_alerts, streams_sql.RSI_ALERTS),
    (streams.stream_trend_forecasts, streams_sql.LIVE_TREND_FORECASTS),
    (streams.stream_forecast_errors, streams_sql.FORECAST_ERRORS),
    (streams.stream_quote_corrections, streams_sql.CONFLICTING_CLOSES),
    (streams.stream_feed_monitor, streams_sql.HOURLY_COUNTS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since jobs on inputs this small spend most of their time waiting."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(job, statement, input_dir):
        return assert_matches_sql(job(spark, input_dir), statement, input_dir)

    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["job"], case["inputs"]): pool.submit(
                compare,
                case["job"],
                case["statement"],
                request.getfixturevalue(case["inputs"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("job", "statement"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)
@pytest.mark.parametrize("inputs", ["awkward_dir", "sample_dir", "empty_dir"])
def test_job_matches_sql(comparisons, inputs, job, statement):
    row_count = comparisons[job, inputs].result()
    assert row_count > 0 or inputs == "empty_dir"


def test_assert_same_rows_detects_small_differences():
    for actual in (
        [("a", 1.0)],
        [("a", None), ("b", 2.0)],
        [("a", 1.000001), ("b", 2.0)],
        [("a", 1.0), ("c", 2.0)],
    ):
        with pytest.raises(AssertionError):
            assert_same_rows(actual, [("a", 1.0), ("b", 2.0)])
