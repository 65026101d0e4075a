import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill import schemas
from quotemill.operators import indicators
from quotemill.operators.cleaning import dedupe_bars, valid_quotes
from quotemill.operators.merging import upsert
from quotemill.operators.series import map_bars, reduce_series
from quotemill.plans import transform
from quotemill.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    day,
    create_input_df,
    make_price_rows,
    values,
)

# Close, moving average, momentum and RSI, computed with exact fractions.
WORKED_EXAMPLE = [
    (100, 100, None, 100),
    (102, 101, None, 100),
    (101, 101, None, 66.666667),
    (101, 101, None, 66.666667),
    (105, 101.8, None, 85.714286),
    (103, 102, None, 66.666667),
    (104, 102.285714, None, 70),
    (108, 103, None, 78.571429),
    (107, 103.444444, None, 73.333333),
    (110, 104.1, None, 77.777778),
    (109, 104.545455, 9, 73.684211),
    (111, 105.083333, 9, 76.190476),
    (115, 105.846154, 14, 80),
    (112, 106.285714, 11, 71.428571),
    (113, 106.733333, 8, 72.413793),
    (110, 106.9375, 7, 63.333333),
    (108, 107, 4, 61.290323),
    (109, 107.111111, 1, 62.5),
    (114, 107.473684, 7, 63.636364),
    (116, 107.9, 6, 69.69697),
    (115, 108.65, 6, 66.666667),
    (118, 109.45, 7, 65.625),
]


def test_indicators_match_worked_example_with_multiple_symbols(spark):
    rows = [
        {"symbol": "AAA", "trade_date": day(3 * n), "close": float(row[0])}
        for n, row in enumerate(WORKED_EXAMPLE)
    ]
    rows += (
        make_price_rows("FLAT", [5.0, 5.0])
        + make_price_rows("DOWN", [9.0, 8.0])
        + make_price_rows("HOLE", [10.0, None, math.nan, 8.0])
    )
    expected = [(day(3 * n), "AAA", *row) for n, row in enumerate(WORKED_EXAMPLE)] + [
        (day(1), "FLAT", 5, 5, None, 100),
        (day(2), "FLAT", 5, 5, None, 100),
        (day(1), "DOWN", 9, 9, None, 100),
        (day(2), "DOWN", 8, 8.5, None, 0),
        (day(1), "HOLE", 10, 10, None, 100),
        (day(4), "HOLE", 8, 9, None, 0),
    ]
    assert_same_rows(
        values(indicators.indicator_rows(create_input_df(spark, "stock_prices", rows))),
        expected,
        tolerance=1e-6,
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e6, 1e6), min_size=25, max_size=60), st.randoms())
def test_bounds_hold_in_any_row_order(spark, closes, rng):
    rows = make_price_rows("AAA", closes)
    rng.shuffle(rows)
    actual = (
        indicators.indicator_rows(create_input_df(spark, "stock_prices", rows))
        .orderBy("trade_date")
        .collect()
    )
    for n, row in enumerate(actual):
        window_closes = closes[max(0, n - 19) : n + 1]
        assert 0 <= row.rsi_14 <= 100
        assert min(window_closes) - 1e-6 <= row.ma_20 <= max(window_closes) + 1e-6


def test_outlier_outside_window_does_not_affect_moving_average(spark):
    sweep_df = indicators.sweep_window_lengths(
        create_input_df(
            spark, "stock_prices", make_price_rows("AAA", [1e30] + [0.25] * 200)
        ),
        [10, 50, 200],
    )
    assert (
        values(sweep_df.filter(sweep_df.trade_date == day(201)), "ma") == [(0.25,)] * 3
    )


def test_correction_affects_corrected_bar_and_next_nineteen(spark):
    rng = random.Random(0)
    stored_closes = [float(rng.randint(1, 99)) for _ in range(120)]
    prices_df = create_input_df(
        spark,
        "stock_prices",
        make_price_rows("AAA", stored_closes) + make_price_rows("BBB", stored_closes),
    )
    updates_df = create_input_df(
        spark,
        "stock_prices",
        make_price_rows("AAA", [0.5], first_day=60)
        + make_price_rows("BBB", stored_closes[:5]),
    )
    changed_df = indicators.find_changed_closes(prices_df, updates_df)
    rebuilt_rows = values(
        indicators.indicator_rows(upsert(prices_df, updates_df, schemas.BAR_KEY))
    )
    expected = [
        row for row in rebuilt_rows if row[1] == "AAA" and day(60) <= row[0] < day(80)
    ]
    assert_same_rows(
        values(indicators.affected_indicator_rows(prices_df, changed_df)), expected
    )


def test_incremental_refresh_matches_full_rebuild(spark, awkward_dir, warehouse):
    transform.refresh_indicators(spark, awkward_dir, out_dir=warehouse.root)
    inputs = Inputs(spark, awkward_dir)
    updates_df = indicators.closes(dedupe_bars(valid_quotes(inputs.quote_feed())))
    rebuilt_df = indicators.indicator_rows(
        upsert(indicators.closes(inputs.prices()), updates_df, schemas.BAR_KEY)
    )
    assert_same_rows(
        values(warehouse.table(schemas.INDICATORS).read().drop("load_ts")),
        values(rebuilt_df),
    )


@pytest.mark.parametrize(("batch_rows", "block_rows"), [(1, 1), (4, 6), (7, 1000)])
def test_series_are_not_split_across_blocks(spark, batch_rows, block_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    lengths = dict(zip("ABCDEFG", (1, 4, 4, 23, 1, 2, 9)))
    rows = [
        row
        for symbol, length in lengths.items()
        for row in make_price_rows(symbol, [1.0] * length)
    ]
    bars_df = indicators.closes(create_input_df(session, "stock_prices", rows[::-1]))

    def compute_running_total(block):
        totals = block.values("close").copy()
        for _, _, indices in block.steps():
            totals[indices] += totals[indices - 1]
        return [totals]

    totals_df = map_bars(bars_df, compute_running_total, ["total"], block_rows)
    assert_same_rows(
        values(totals_df),
        [
            (row["symbol"], row["trade_date"], float(row["trade_date"].day))
            for row in rows
        ],
    )
    lengths_df = reduce_series(bars_df, lambda block: [], [], block_rows)
    assert values(lengths_df) == [
        (symbol, day(length), length) for symbol, length in lengths.items()
    ]
