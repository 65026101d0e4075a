"""Test jobs whose values SQL cannot reproduce, using brute force, known answers or holdout data."""

import itertools
import math
import random
import statistics
from datetime import date, datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill import RunSettings, schemas
from quotemill.operators import feed_health, forecasting, holt, learning, trend
from quotemill.operators.indicators import closes
from quotemill.plans import (
    checks,
    checks_sql,
    dashboard,
    dashboard_sql,
    forecast,
    models,
    models_sql,
    scoring,
)
from quotemill.settings import PINNED_RUN
from quotemill.sources.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    create_input_df,
    run_sql,
    make_price_rows,
    values,
    write_inputs,
)

POOLED_MODELS = [
    (models.pooled_forecast_model, models_sql.NEXT_CLOSE_HOLDOUT, ["predicted_close"]),
    (models.indicator_direction_model, models_sql.DIRECTION_HOLDOUT, ["prob_up"]),
    (
        models.forecast_intervals,
        models_sql.INTERVAL_HOLDOUT,
        ["lower_bound", "upper_bound"],
    ),
]


def fit_and_predict(spark, rows, method):
    fitted_df = forecasting.fit_forecaster(
        closes(create_input_df(spark, "stock_prices", rows)), method, day(100)
    )
    predictions_pdf = forecasting.forecast(fitted_df, 14).toPandas().sort_values("step")
    return (
        dict(values(fitted_df, "symbol", "status")),
        predictions_pdf.groupby("symbol").predicted_close.agg(list).to_dict(),
    )


@pytest.mark.parametrize("method", forecasting.METHODS)
def test_fit_failures_are_isolated_per_series(spark, method):
    rows = (
        make_price_rows("FLAT", [7.0] * 40)
        + make_price_rows("ONE", [1.0])
        + make_price_rows("HUGE", [1.7e308, -1.7e308])
    )
    status, predicted = fit_and_predict(spark, rows, method)
    assert status == {"FLAT": "trained", "ONE": "too_short", "HUGE": "failed"}
    assert predicted == {"FLAT": pytest.approx([7.0] * 14)}


def test_auto_model_extrapolates_linear_trends_and_ignores_outliers(spark):
    weekdays = [n for n in range(1, 45) if day(n).weekday() < 5]
    rising_series = {
        "DAILY": [(n, 10 + 0.5 * n) for n in range(1, 31)],
        "THIN": [(n, 10 + 0.01 * n) for n in (*range(1, 30), 300)],
        "BY_BAR": [(n, 10.0 + i) for i, n in enumerate(weekdays)],
        "BY_BAR_WITH_GAP": [
            (n + 200 * (i > 15), 10.0 + i) for i, n in enumerate(weekdays)
        ],
    }
    rows = [
        row
        for symbol, points in rising_series.items()
        for n, close in points
        for row in make_price_rows(symbol, [close], n)
    ]
    _, predicted = fit_and_predict(
        spark,
        rows + make_price_rows("TICK", [5.0] * 30 + [50.0, 5.0]),
        forecasting.AUTOMATIC,
    )
    assert all(
        min(predicted[symbol]) > points[-1][1]
        for symbol, points in rising_series.items()
    )
    assert predicted["DAILY"] == pytest.approx(
        [25 + 0.5 * step for step in range(1, 15)]
    )
    assert predicted["TICK"] == pytest.approx([5.0] * 14)


def fit_reference_auto_model(points):
    """Fit the automatic model to one series in plain Python and return its level, trend and damping factor."""
    x = [(trade_date - points[-1][0]).days for trade_date, _ in points]
    raw_closes = [close for _, close in points]
    y = list(raw_closes)
    for i in range(1, len(y) - 1):
        window = raw_closes[max(i - 2, 0) : i + 3]
        median = sorted(
            [
                statistics.median_low(window),
                raw_closes[i],
                statistics.median_high(window),
            ]
        )[1]
        y[i] = (
            median if abs(raw_closes[i] - median) > 0.5 * abs(median) else raw_closes[i]
        )
    candidates = []
    for alpha, beta, phi in holt.SMOOTHING_GRID:
        level, slope, sse = y[0], 0.0, 0.0
        for close in y[1:]:
            error = close - level - phi * slope
            level, slope = (
                level + phi * slope + alpha * error,
                phi * slope + alpha * beta * error,
            )
            sse += error**2
        candidates.append((math.sqrt(sse / (len(y) - 1)), level, slope, phi))
    best_holt = next(
        fit for fit in candidates if fit[0] <= min(candidates)[0] * (1 + 1e-9)
    )
    linear_fits = [(0.0, y[0])] + [
        statistics.linear_regression(x[:n_obs], y[:n_obs])
        for n_obs in range(2, len(y) + 1)
    ]
    sse = sum(
        (close - level - slope * days) ** 2
        for (slope, level), days, close in zip(linear_fits, x[1:], y[1:])
    )
    slope, level = linear_fits[-1]
    return (
        (level, slope, 1.0)
        if math.sqrt(sse / (len(y) - 1)) < best_holt[0] * (1 - 1e-9)
        else best_holt[1:]
    )


def test_uptrend_forecast_exceeds_last_close_at_any_price_scale(spark, tmp_path):
    closes_by_symbol = {
        f"E{power}": [10.0**power * (1 + step / 100) for step in range(40)]
        for power in range(-8, 9, 2)
    }
    rows = [
        row
        for symbol, series in closes_by_symbol.items()
        for row in make_price_rows(symbol, series, first_day=500)
    ]
    input_dir = write_inputs(
        tmp_path,
        stock_prices=rows,
        watchlist=[{"symbol": symbol} for symbol in closes_by_symbol],
    )
    min_forecasts = dict(
        values(
            forecast.forecast_prices(spark, input_dir)
            .groupBy("symbol")
            .min("predicted_close")
        )
    )
    assert min_forecasts.keys() == closes_by_symbol.keys() and all(
        min_forecasts[symbol] > series[-1]
        for symbol, series in closes_by_symbol.items()
    )


def test_retrains_only_models_whose_training_data_was_revised(spark, tmp_path):
    valid_from = datetime(2025, 6, 1)
    trained_at = datetime(2025, 6, 2)
    prices = make_price_rows("FIXED", [4.0, 4.0], 500) + make_price_rows(
        "SAME", [1.0, 2.0], 500
    )
    versions = [
        row | {"valid_from": valid_from}
        for row in make_price_rows("FIXED", [4.0, 40.0], 500) + prices[2:]
    ]
    base_forecast = {
        "ts": day(502),
        "predicted_close": 99.0,
        "trained_at": trained_at,
        "horizon_d": 1,
    }
    model_keys = [
        ("SAME", "linear_trend"),
        *[("FIXED", name) for name in (*forecasting.METHODS, "bought_in")],
    ]
    rows = [
        base_forecast | {"symbol": symbol, "model_name": name}
        for symbol, name in model_keys
    ]
    rows.append(
        base_forecast
        | {
            "symbol": "FIXED",
            "model_name": "earlier",
            "trained_at": datetime(2025, 5, 1),
        }
    )
    input_dir = write_inputs(
        tmp_path / "inputs",
        stock_prices=prices,
        stock_snapshot=versions,
        forecasts=rows,
    )
    expected = [
        (*key, day(n), 4.0, 14) for key in model_keys[1:] for n in range(502, 516)
    ]
    expected += [
        ("SAME", "linear_trend", day(502), 99.0, 1),
        ("FIXED", "earlier", day(502), 99.0, 1),
    ]
    for _ in range(2):
        forecasts_df = forecast.retrain_on_revised_data(
            spark, input_dir, out_dir=str(tmp_path / "tables")
        )
        assert_same_rows(
            values(
                forecasts_df,
                "symbol",
                "model_name",
                "ts",
                "predicted_close",
                "horizon_d",
            ),
            expected,
        )


def test_auto_model_matches_reference_implementation(spark, awkward_dir):
    noisy_trend_df = create_input_df(
        spark,
        "stock_prices",
        make_price_rows("RAMP", [50.0 + n + n % 3 for n in range(60)]),
    )
    bars_df = closes(Inputs(spark, awkward_dir).prices().unionByName(noisy_trend_df))
    grouped = itertools.groupby(sorted(bars_df.collect()), key=lambda row: row.symbol)
    histories = {symbol: [row[1:] for row in rows] for symbol, rows in grouped}
    expected = [
        (symbol, *fit_reference_auto_model(points))
        for symbol, points in histories.items()
        if len(points) > 1
    ]
    fitted_df = forecasting.skip_failed_series(
        forecasting.fit_forecaster(bars_df, forecasting.AUTOMATIC, day(1))
    )
    assert_same_rows(values(fitted_df, "symbol", "level", "trend", "phi"), expected)
    assert len(set(values(fitted_df, "method"))) == 2


def test_auto_model_holdout_accuracy(spark, large_dir):
    bars_df = closes(Inputs(spark, large_dir).prices())
    origin = date(2025, 9, 1)
    train_df = bars_df.where(F.col("trade_date") < origin)
    last_close_df = train_df.groupBy("symbol").agg(
        F.max_by("close", "trade_date").alias("last_close")
    )
    actuals_df = (
        bars_df.withColumnRenamed("trade_date", "ts")
        .join(last_close_df, "symbol")
        .where("close > 0")
    )

    def compute_median_ape(method, column="predicted_close"):
        predictions_df = forecasting.forecast(
            forecasting.fit_forecaster(train_df, method, origin), 14
        )
        return (
            predictions_df.join(actuals_df, ["symbol", "ts"])
            .agg(F.expr(f"median(abs({column} / close - 1))"))
            .first()[0]
        )

    auto_error = compute_median_ape(forecasting.AUTOMATIC)
    assert auto_error < compute_median_ape(forecasting.LINEAR_TREND)
    assert auto_error < 1.1 * compute_median_ape(forecasting.AUTOMATIC, "last_close")


def test_forecast_stage_writes_models_forecasts_and_the_final_table(
    spark, sample_dir, warehouse
):
    forecasts_df = forecast.forecast_prices(spark, sample_dir, out_dir=warehouse.root)
    new_forecasts_df = forecasts_df.where(
        F.col("trained_at").cast("string") == str(PINNED_RUN.run_ts)
    )
    expected_sql = f"SELECT symbol, ts, 'auto_ml' AS model_name, 14 AS horizon_d FROM ({models_sql.TREND_FORECAST})"
    assert_matches_sql(
        new_forecasts_df.select("symbol", "ts", "model_name", "horizon_d"),
        expected_sql,
        sample_dir,
    )
    unchanged_dfs = [
        df.join(new_forecasts_df, list(schemas.FORECASTS.key), "left_anti")
        for df in (forecasts_df, Inputs(spark, sample_dir).forecasts())
    ]
    assert_same_rows(*map(values, unchanged_dfs))
    stored_rows = values(new_forecasts_df, "symbol", "ts", "predicted_close")
    recomputed_df = forecasting.forecast(warehouse.table(schemas.MODELS).read(), 14)
    assert values(recomputed_df.drop("step")) == stored_rows
    assert set(stored_rows) < set(
        values(warehouse.table(schemas.FINAL).read(), "symbol", "ts", "close")
    )


@pytest.mark.parametrize(
    ("symbol", "reason"),
    [("ONE", "no series could be trained"), ("NONE", "no training rows")],
)
def test_skipped_forecast_stage_leaves_tables_unchanged(
    spark, tmp_path, warehouse, caplog, symbol, reason
):
    prices = make_price_rows("LIN", [1.0, 2.0]) + make_price_rows("ONE", [1.0])
    versions = []
    for watchlist_symbol in ("LIN", symbol):
        input_dir = write_inputs(
            tmp_path / watchlist_symbol,
            stock_prices=prices,
            watchlist=[{"symbol": watchlist_symbol}],
        )
        forecast.forecast_prices(
            spark, input_dir, RunSettings(datetime(2024, 2, 1)), warehouse.root
        )
        versions.append(
            [
                warehouse.table(spec).version()
                for spec in (schemas.MODELS, schemas.FORECASTS, schemas.FINAL)
            ]
        )
    assert versions[0] == versions[1] and reason in caplog.text


def test_migration_gap_against_external_forecaster(spark, tmp_path):
    def make_output_row(run_id, series, day_of_month, value):
        run_metadata = {
            "run_id": run_id,
            "trained_at": datetime(2024, 1, 3),
            "horizon_d": 14,
        }
        return {
            **run_metadata,
            "series": series,
            "ts": datetime(2024, 1, day_of_month),
            "forecast": value,
        }

    output = [
        make_output_row(1, '"LIN"', 3, 99.0),
        make_output_row(2, '"LIN"', 3, 2.0),
        make_output_row(2, '"LIN"', 4, 8.0),
    ]
    output += [
        make_output_row(2, '"LIN"', 5, math.nan),
        make_output_row(2, '"FLAT"', 3, 0.0),
        make_output_row(2, '"OFF"', 3, 1.0),
    ]
    prices = (
        make_price_rows("LIN", [1.0, 2.0])
        + make_price_rows("FLAT", [5.0, 5.0])
        + make_price_rows("OFF", [1.0, 1.0])
    )
    watchlist = [{"symbol": "lin"}, {"symbol": "FLAT"}, {"symbol": None}]
    input_dir = write_inputs(
        tmp_path, stock_prices=prices, model_output=output, watchlist=watchlist
    )
    gaps = values(
        scoring.forecast_migration_gap(
            spark, input_dir, RunSettings(datetime(2024, 1, 3))
        )
    )
    assert len(gaps) == 6
    assert_same_rows(
        gaps[:3], [("FLAT", method, 1, 5.0, None) for method in forecasting.METHODS]
    )
    assert_same_rows(gaps[-1:], [("LIN", "linear_trend", 2, -1.5, 0.5)])


def test_rejects_unknown_method_and_zero_horizon(spark):
    with pytest.raises(ValueError, match="unknown forecast method"):
        forecasting.fit_forecaster(
            create_input_df(spark, "stock_prices", []), "tea_leaves", day(1)
        )
    with pytest.raises(ValueError, match="at least 1 day"):
        forecasting.forecast(spark.range(0), 0)


def test_robust_trend_mae_matches_brute_force_optimum(spark):
    rng, points = random.Random(0), {}
    for series_id in range(300):
        days = sorted(rng.sample(range(-365, 0), rng.choice((1, 2, 3, 4, 9, 30))))
        outliers = (0.0, -5.0, 100.0, 1e12) if series_id % 3 else (10.0,)
        slope = rng.choice((0, 0.01, 1))
        prices = [
            rng.choice((10.0, 10 + slope * x, rng.uniform(9, 11), rng.choice(outliers)))
            for x in days
        ]
        points[str(series_id)] = list(zip(days, prices))
    rows = [
        row
        for symbol, pairs in points.items()
        for x, y in pairs
        for row in make_price_rows(symbol, [float(y)], x)
    ]
    fits = trend.fit_robust_trends(
        closes(create_input_df(spark, "stock_prices", rows)), day(0)
    ).collect()
    assert {fit.symbol: fit.bars for fit in fits} == {
        s: len(pairs) for s, pairs in points.items() if len(pairs) > 1
    }
    for fit in fits:
        x, y = np.array(points[fit.symbol]).T
        candidate_lines = (
            y[i] + (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])
            for i, j in itertools.combinations(range(len(x)), 2)
        )
        assert (
            fit.mae
            <= min(np.abs(y - line).mean() for line in candidate_lines) * (1 + 1e-6)
            + 1e-8
            + 1e-13 * y.max()
        )
        assert fit.mae == pytest.approx(
            np.abs(y - fit.intercept - fit.slope * x).mean(), abs=1e-8 + 1e-13 * y.max()
        )


def test_saved_robust_models_have_mae_no_worse_than_ols(spark, awkward_dir, warehouse):
    models.robust_trend_models(spark, awkward_dir, out_dir=warehouse.root)
    robust_mae = dict(
        values(warehouse.table(schemas.ROBUST_MODELS).read(), "symbol", "mae")
    )
    bars_df = forecasting.filter_lookback(
        Inputs(spark, awkward_dir).prices(), PINNED_RUN.start_date
    )
    mae_expr = F.avg(
        F.abs(trend.predict_trend(F.col("trade_date"), day(0)) - F.col("close"))
    )
    ols_mae = dict(
        values(
            bars_df.join(trend.fit_linear_trends(bars_df, day(0)).dropna(), "symbol")
            .groupBy("symbol")
            .agg(mae_expr)
        )
    )
    assert robust_mae.keys() == ols_mae.keys() and all(
        robust_mae[symbol] <= ols_mae[symbol] + 1e-8 for symbol in robust_mae
    )


@pytest.mark.parametrize(
    ("job", "cases", "outputs"),
    POOLED_MODELS,
    ids=[job.__name__ for job, *_ in POOLED_MODELS],
)
def test_pooled_models_predict_finite_values_for_all_holdout_rows(
    spark, awkward_dir, tmp_path, job, cases, outputs
):
    holdout_only_dir = write_inputs(
        tmp_path / "untrained",
        stock_prices=make_price_rows("LATE", [1.0, 2.0] * 20, first_day=600),
    )
    constant_price_dir = write_inputs(
        tmp_path / "constant", stock_prices=make_price_rows("FLAT", [3.0] * 700)
    )
    for input_dir in (awkward_dir, holdout_only_dir, constant_price_dir):
        result_df = job(spark, input_dir)
        assert assert_matches_sql(result_df.drop(*outputs), cases, input_dir) > 0
        assert all(
            math.isfinite(value) for row in values(result_df, *outputs) for value in row
        )


@pytest.mark.parametrize(
    "job",
    [
        *(job for job, *_ in POOLED_MODELS),
        models.robust_trend_models,
        forecast.forecast_prices,
        scoring.forecast_migration_gap,
        dashboard.approx_rsi_quantiles,
        checks.approx_feed_coverage,
    ],
)
def test_empty_inputs_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_pooled_predictions_have_no_lookahead_bias(spark, awkward_dir):
    prices_df = Inputs(spark, awkward_dir).prices()
    cutoff = models.HOLDOUT_START
    change_date = date(2025, 8, 1)
    close = F.col("close")
    trade_date = F.col("trade_date")
    perturbed_df = prices_df.withColumn(
        "close", F.when(trade_date >= change_date, close * 3).otherwise(close)
    ).repartition(3)

    def collect_predictions(df):
        next_close_df = learning.predict_next_close(
            df, learning.train_next_close(df, cutoff), cutoff
        )
        direction_df = learning.predict_direction(
            df, learning.train_direction(df, cutoff), cutoff
        )
        intervals_df = learning.predict_intervals(
            df, learning.calibrate_intervals(df, cutoff, 10, 0.9), cutoff, 10
        )
        return [
            values(
                next_close_df.where(trade_date <= change_date),
                "symbol",
                "trade_date",
                "predicted_close",
            ),
            values(
                direction_df.where(trade_date < change_date),
                "symbol",
                "trade_date",
                "prob_up",
            ),
            values(
                intervals_df.where(trade_date < change_date),
                "symbol",
                "trade_date",
                "lower_bound",
                "upper_bound",
            ),
        ]

    baseline = collect_predictions(prices_df)
    assert all(baseline) and baseline == collect_predictions(perturbed_df)


def test_later_start_date_does_not_change_pooled_predictions(spark, awkward_dir):
    prices_df = Inputs(spark, awkward_dir).prices()
    start = models.HOLDOUT_START
    terms = [
        "intercept",
        "lower",
        "upper",
        *learning.NEXT_CLOSE_FEATURES,
        *learning.DIRECTION_FEATURES,
    ]
    weights = dict.fromkeys(terms, 0.5)
    predict_intervals = partial(learning.predict_intervals, bars_ahead=10)
    for predict in (
        learning.predict_next_close,
        learning.predict_direction,
        predict_intervals,
    ):
        expected_df = predict(prices_df, weights, day(1)).where(
            F.col("trade_date") >= start
        )
        assert values(predict(prices_df, weights, start)) == values(expected_df)


def test_next_close_model_recovers_known_coefficients_despite_bad_ticks(spark):
    rng, rows = random.Random(0), []
    for series_id in range(20):
        price = 10.0 ** (series_id % 4)
        log_return = 0.0
        prices = []
        for _ in range(300):
            log_return = 0.5 * log_return + rng.gauss(0, 0.02)
            price *= math.exp(log_return)
            prices.append(price)
        prices[100], prices[200] = None, rng.choice(
            (0.0, -1.0, math.nan, prices[200] * 10)
        )
        rows += make_price_rows(str(series_id), prices)
    weights = learning.train_next_close(
        create_input_df(spark, "stock_prices", rows), day(400)
    )
    assert weights == pytest.approx(
        {"intercept": 0, "last_move": 0.5, "week_move": 0, "month_move": 0}, abs=0.08
    )


def test_next_close_model_holdout_accuracy(spark, large_dir):
    pdf = (
        models.pooled_forecast_model(spark, large_dir)
        .toPandas()
        .query("close > 0 and previous_close > 0")
    )
    median_ape = {
        name: (pdf[name] / pdf.close - 1).abs().median()
        for name in ("predicted_close", "previous_close")
    }
    changed_pdf = pdf.query("close != previous_close")
    direction_correct = (changed_pdf.predicted_close - changed_pdf.previous_close) * (
        changed_pdf.close - changed_pdf.previous_close
    ) > 0
    assert (
        len(pdf) > 10_000
        and median_ape["predicted_close"] <= 1.05 * median_ape["previous_close"]
        and direction_correct.mean() >= 0.52
    )


def test_direction_model_holdout_auc_and_brier_score(spark, large_dir):
    pdf = models.indicator_direction_model(spark, large_dir).toPandas()
    n_positive = pdf.went_up.sum()
    n_negative = (~pdf.went_up).sum()
    auc = (
        pdf.prob_up.rank()[pdf.went_up].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert (
        len(pdf) > 10_000
        and auc >= 0.54
        and ((pdf.prob_up - pdf.went_up) ** 2).mean() < 0.25
    )


def test_prediction_interval_holdout_coverage_and_width(spark, large_dir):
    pdf = models.forecast_intervals(spark, large_dir).toPandas()
    width = (pdf.upper_bound - pdf.lower_bound) / pdf.close
    abs_return = (pdf.future_close / pdf.close - 1).abs()
    assert (
        0.87
        <= pdf.future_close.between(pdf.lower_bound, pdf.upper_bound).mean()
        <= 0.93
    )
    assert width.min() > 0 and width.median() <= 8 * abs_return.median()


@pytest.mark.parametrize("inputs", ["awkward_dir", "large_dir"])
def test_approx_quantiles_are_within_rank_tolerance(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    months = run_sql(dashboard_sql.MONTHLY_RSI_VALUES, input_dir).to_pylist()
    estimates = {
        row.month_start: row
        for row in dashboard.approx_rsi_quantiles(spark, input_dir).collect()
    }
    assert len(estimates) == len(months) > 0
    for month in months:
        row, rsi = estimates[month["month_start"]], np.array(month["rsi"])
        assert row.bars == len(rsi)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (rsi < estimate - 1e-6).sum() <= (quantile + 0.005) * len(rsi) + 1
            assert (rsi > estimate + 1e-6).sum() <= (1.005 - quantile) * len(rsi) + 1


@pytest.mark.parametrize("inputs", ["awkward_dir", "large_dir"])
def test_approx_coverage_is_close_to_exact_counts(spark, request, inputs):
    input_dir = request.getfixturevalue(inputs)
    tables = checks.approx_feed_coverage(spark, input_dir).toArrow(), run_sql(
        checks_sql.EXACT_FEED_COVERAGE, input_dir
    )
    approx_pdf, exact_pdf = (
        table.to_pandas().set_index("fetch_date").sort_index().astype(float)
        for table in tables
    )
    pd.testing.assert_frame_equal(approx_pdf, exact_pdf, rtol=0.03)
    assert approx_pdf.valid_rows.equals(exact_pdf.valid_rows)


def test_approx_coverage_ignores_symbol_formatting_row_order_and_duplicates(
    spark, large_dir
):
    feed_df = Inputs(spark, large_dir).quote_feed()
    duplicated_df = feed_df.union(
        feed_df.withColumn("symbol", F.concat(F.lower("symbol"), F.lit(" ")))
    ).repartition(3)
    expected, actual = (
        values(feed_health.daily_coverage(df).drop("valid_rows"))
        for df in (feed_df, duplicated_df)
    )
    assert expected == actual
