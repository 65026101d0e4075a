"""Tests that compare job output with hand-calculated results, independently of the reference SQL."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill import RunSettings
from quotemill.plans import checks, dashboard, forecast, history, scoring, transform
from tests.support import (
    assert_same_rows,
    day,
    make_quote,
    make_price_rows,
    values,
    write_inputs,
)


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a helper that runs a job on the given price rows and collects the selected columns."""

    def run_job(job, rows, *columns, **options):
        return values(
            job(spark, write_inputs(tmp_path, stock_prices=rows), **options), *columns
        )

    return run_job


def test_valid_close_between_two_bad_ticks_is_not_a_spike(run_on):
    rows = make_price_rows(
        "TICKS", [10.0, 10.0, 0.0, 10.0, 0.0, 10.0, 10.0]
    ) + make_price_rows("EDGE", [0.0, 10.0, 0.0, 10.0, 10.0])
    rows += make_price_rows("SPLIT", [90.0, 90.0, 90.0, 30.0, 30.0, 30.0])
    actual = run_on(checks.price_spikes, rows, "symbol", "trade_date", "likely_close")
    assert actual == [
        ("EDGE", day(3), 10.0),
        ("TICKS", day(3), 10.0),
        ("TICKS", day(5), 10.0),
    ]


def test_frozen_prices_require_five_bars_and_skip_null_closes(run_on):
    closes = [1.0] * 4 + [2.0, 2.0, None, 2.0, 2.0, 2.0] + [1.0] * 6
    actual = run_on(
        checks.frozen_prices,
        make_price_rows("AAA", closes),
        "start_date",
        "end_date",
        "bars",
        "close",
        "ongoing",
    )
    assert_same_rows(
        actual, [(day(5), day(10), 5, 2.0, False), (day(11), day(16), 6, 1.0, True)]
    )


def test_adjustment_events_detect_stock_split_and_ignore_one_day_spike(run_on):
    split_rows = [
        row | {"adj_close": 50.0}
        for row in make_price_rows("SPLIT", [100.0] * 5 + [50.0] * 5)
    ]
    spike_rows = [
        row | {"adj_close": 10.0}
        for row in make_price_rows("SLIP", [10.0] * 5 + [100.0] + [10.0] * 5)
    ]
    assert run_on(
        dashboard.adjustment_events, split_rows + spike_rows, "symbol", "trade_date"
    ) == [("SPLIT", day(6))]


def test_source_comparison_covers_every_symbol_in_wide_table(spark, tmp_path):
    feed = [
        make_quote(1, seq, symbol, day(1), "10")
        for seq, symbol in enumerate(("ACME", "AGREED"))
    ]
    input_dir = write_inputs(tmp_path, quote_feed=feed)
    wide_columns = {
        "ts": [str(day(1))],
        "acme_close": ["11"],
        "acme_adj_close": ["9"],
        "AGREED_Close": ["10"],
    }
    pq.write_table(
        pa.table({"frame_id": [1], "seq": [1], **wide_columns}),
        f"{input_dir}/quotes_wide.parquet",
    )
    assert values(checks.compare_quote_sources(spark, input_dir)) == [
        ("ACME", day(1), 2, 10.0, "feed", 11.0, "wide")
    ]


def test_wilder_rsi_smooths_after_fourteen_changes(run_on):
    # Fourteen gains of 1 give an average gain of 1. After a loss of 13, the average gain and loss are both 13/14.
    rows = make_price_rows("AAA", [float(close) for close in (*range(20, 35), 21, 34)])
    rsi_by_date = dict(run_on(transform.wilder_rsi, rows, "trade_date", "wilder_rsi"))
    assert [rsi_by_date[day(n)] for n in (15, 16, 17)] == pytest.approx(
        [100, 50, 100 * 27 / 40]
    )


def test_exponential_averages_are_seeded_with_first_close(run_on):
    # A gain of 351 = 13 * 27 moves the fast EMA by 2/13 of the gain and the slow EMA by 2/27.
    actual = run_on(
        transform.exponential_averages, make_price_rows("AAA", [100.0, 451.0])
    )
    assert_same_rows(
        [row[-4:] for row in actual],
        [(100.0, 100.0, 0.0, 0.0), (154.0, 126.0, 28.0, 5.6)],
    )


def test_close_equal_to_moving_average_is_not_a_crossover(run_on):
    # The moving averages are 10, 11, 11, 10, 10 and 11.
    rows = make_price_rows("AAA", [10.0, 12.0, 11.0, 7.0, 10.0, 16.0])
    actual = run_on(dashboard.ma_crossovers, rows, "trade_date", "direction", "ma_20")
    assert actual == [(day(4), "down", 10.0), (day(6), "up", 11.0)]


def test_rsi_episodes(run_on):
    # The RSI values are 100, 100, 50, 25, 20 and 80.
    actual = run_on(
        dashboard.rsi_episodes,
        make_price_rows("AAA", [10.0, 11.0, 10.0, 8.0, 7.0, 22.0]),
    )
    expected = [
        ("AAA", day(1), day(2), "overbought", 2, 100.0, False),
        ("AAA", day(4), day(5), "oversold", 2, 20.0, False),
        ("AAA", day(6), day(6), "overbought", 1, 80.0, True),
    ]
    assert_same_rows(actual, expected)


def test_trade_executes_at_next_close_after_signal(run_on):
    # The RSI values are 100, 0, 0, 80, 85, 48, 41 and 36.
    rows = make_price_rows(
        "AAA", [10.0, 9.0, 8.0, 16.0, 20.0, 9.0, 5.0, 1.0]
    ) + make_price_rows("OPEN", [10.0, 9.0, 0.0, 2.0])
    expected = [
        ("AAA", day(3), 8.0, day(5), 20.0, 2, 1.5),
        ("OPEN", day(4), 2.0, None, None, None, None),
    ]
    assert run_on(dashboard.rsi_trade_backtest, rows) == expected


def test_missing_sessions_include_only_days_when_another_symbol_traded(run_on):
    days_by_symbol = {"FULL": (1, 2, 3, 6, 7, 8), "GAPS": (2, 7)}
    rows = [
        make_price_rows(symbol, [1.0], n)[0]
        for symbol, days in days_by_symbol.items()
        for n in days
    ]
    assert run_on(checks.missing_sessions, rows) == [("GAPS", day(3), day(6), 2)]


def test_backtest_fits_before_origin_and_scores_from_origin_onward(run_on):
    # The trend fitted to 2, 4 and 6 predicts 8 and 10; the actual closes are 9 and 13.
    rows = make_price_rows("AAA", [50.0, 2.0, 4.0, 6.0, 9.0, 13.0, 50.0])
    settings = RunSettings(datetime(2024, 2, 1), 3, 2)
    actual = run_on(scoring.forecast_backtest, rows, run=settings, origins=[day(5)])
    assert_same_rows(actual, [("AAA", day(5), 3, 2, 2.0, 5.0)])


def test_models_are_compared_on_common_dates(spark, tmp_path):
    predictions_by_model = {
        "steady": {1: 11.0, 2: 12.0, 3: 90.0},
        "lucky": {1: 12.0, 2: 8.0, 4: 10.0, 5: 10.0},
    }
    rows = [
        {"symbol": "AAA", "ts": day(n), "model_name": name, "predicted_close": close}
        for name, closes in predictions_by_model.items()
        for n, close in closes.items()
    ]
    input_dir = write_inputs(
        tmp_path, stock_prices=make_price_rows("AAA", [10.0] * 5), forecasts=rows
    )
    assert values(scoring.best_model_per_symbol(spark, input_dir)) == [
        ("AAA", "steady", 1.5, 2, 2)
    ]


def test_model_output_upsert_rejects_entire_run_with_null_and_is_idempotent(
    spark, tmp_path
):
    def make_model_output(run_id, forecast_day, predicted_close):
        timestamps = {
            "trained_at": datetime(2024, 1, run_id),
            "ts": datetime(2024, 1, forecast_day),
        }
        return {
            "run_id": run_id,
            "horizon_d": 2,
            "series": '"AAA"',
            "forecast": predicted_close,
            **timestamps,
        }

    rows = [
        make_model_output(1, 8, 1.0),
        make_model_output(1, 9, 1.0),
        make_model_output(2, 9, 2.0),
        make_model_output(3, 9, 3.0),
        make_model_output(3, 10, None),
    ]
    input_dir = write_inputs(tmp_path / "inputs", model_output=rows)
    for _ in range(2):
        result_df = forecast.upsert_model_output(
            spark, input_dir, out_dir=str(tmp_path / "tables")
        )
        assert values(result_df, "symbol", "ts", "predicted_close") == [
            ("AAA", day(8), 1.0),
            ("AAA", day(9), 2.0),
        ]


def test_point_in_time_indicators_ignore_later_corrections(spark, tmp_path):
    def make_version(trade_day, close, from_day, to_day=None):
        validity = {
            "valid_from": datetime(2024, 6, from_day),
            "valid_to": to_day and datetime(2024, 6, to_day),
        }
        return make_price_rows("AAA", [close], trade_day)[0] | validity

    backfilled_rows = [make_version(trade_day, 1.0, 9) for trade_day in range(3, 80)]
    rows = [
        make_version(1, 10.0, 1, 3),
        make_version(1, 40.0, 3),
        make_version(2, 20.0, 2),
        make_version(80, 30.0, 4),
        *backfilled_rows,
    ]
    result_df = history.point_in_time_indicators(
        spark, write_inputs(tmp_path, stock_snapshot=rows)
    ).filter("close > 1")
    expected = [(day(1), 10.0, 100.0), (day(2), 15.0, 100.0), (day(80), 30.0, 100 / 3)]
    assert_same_rows(values(result_df, "trade_date", "ma_20", "rsi_14"), expected)
