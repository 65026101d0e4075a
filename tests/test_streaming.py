"""Live tables must not depend on arrival order, batching, replays or restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill import RunSettings, cli
from quotemill.operators.cleaning import clean_quotes
from quotemill.operators.indicators import indicator_rows
from quotemill.plans import daily
from quotemill.schemas import FINAL, FORECASTS, HISTORY, QUOTE_FEED, bucket_by_symbol
from quotemill.sources.inputs import Inputs
from quotemill.sources.sinks import merge_into
from quotemill.streaming import jobs, jobs_sql
from quotemill.streaming.live import read_feed_stream
from quotemill.streaming.tables import LiveTableFactory
from tests.awkward import generate_edge_case_tables
from tests.support import (
    INPUT_SCHEMAS,
    build_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    day,
    create_input_df,
    make_quote,
    make_price_rows,
    values,
    write_inputs,
)

STREAMING_JOBS = {
    jobs.stream_ingest_prices: jobs_sql.LIVE_PRICES,
    jobs.stream_indicators: jobs_sql.LIVE_INDICATORS,
    jobs.stream_rsi_alerts: jobs_sql.RSI_ALERTS,
    jobs.stream_trend_forecasts: jobs_sql.LIVE_TREND_FORECASTS,
    jobs.stream_forecast_errors: jobs_sql.FORECAST_ERRORS,
    jobs.stream_quote_corrections: jobs_sql.CONFLICTING_CLOSES,
    jobs.stream_feed_monitor: jobs_sql.HOURLY_COUNTS,
}


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "quote_feed.parquet"
    folder.mkdir()
    return folder


def write_landing_file(landing, rows):
    path = landing / f"{len(os.listdir(landing))}.parquet"
    pq.write_table(build_arrow_table(QUOTE_FEED, rows), path)
    return path


@pytest.mark.parametrize("largest_broadcast", [0, 2**20])
def test_streams_stay_current_with_late_and_resent_deliveries(
    spark, tmp_path, landing, monkeypatch, largest_broadcast
):
    monkeypatch.setattr(
        "quotemill.operators.skew.LARGEST_BROADCAST_BYTES", largest_broadcast
    )
    tables = generate_edge_case_tables(seed=1)
    feed = tables.pop("quote_feed")
    for name, rows in tables.items():
        pq.write_table(
            build_arrow_table(INPUT_SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
        )
    ids = sorted({row["delivery_id"] for row in feed})

    def resume(job):
        result = job(
            spark,
            str(tmp_path),
            out_dir=str(tmp_path / job.__name__),
            files_per_batch=1,
        )
        return assert_matches_sql(result, STREAMING_JOBS[job], tmp_path)

    for files in ([ids[3:7]], [ids[6:], ids[:4]]):
        for deliveries in files:
            write_landing_file(
                landing, [row for row in feed if row["delivery_id"] in deliveries]
            )
        with ThreadPoolExecutor() as pool:
            assert all(pool.map(resume, STREAMING_JOBS))


def test_batch_cut_short_between_table_and_view_counts_once(spark, warehouse, landing):
    def crash(_):
        raise OSError("stopped midway")

    live = LiveTableFactory(warehouse)
    write_landing_file(
        landing,
        [make_quote(1, 1, "AAA", day(1), "1")] * 2
        + [make_quote(1, 2, "AAA", day(2), None)],
    )
    with pytest.raises(StreamingQueryException, match="stopped midway"):
        live.sightings([replace(live.hours(), derive=crash)]).catch_up(
            read_feed_stream(spark, str(landing))
        )
    live.sightings([live.hours()]).catch_up(read_feed_stream(spark, str(landing)))
    assert values(live.hours().table.read()) == [(datetime(2024, 3, 1), 3, 2, 1, 1, 1)]


def test_correction_withdraws_an_alert_and_touches_only_its_bucket(
    spark, warehouse, landing
):
    live = LiveTableFactory(warehouse)
    alerts = live.alerts()
    symbols = [f"S{n}" for n in range(8)]
    closes = live.closes([alerts])
    write_landing_file(
        landing,
        [
            make_quote(1, 2 * i + n, s, day(n), str(n))
            for i, s in enumerate(symbols)
            for n in (1, 2)
        ],
    )
    closes.catch_up(read_feed_stream(spark, str(landing)))
    before = alerts.table.version().number

    # A file keeps its age when it is moved in from an archive.
    os.utime(
        write_landing_file(landing, [make_quote(2, 1, "S0", day(3), "1")]),
        (86_400, 86_400),
    )
    closes.catch_up(read_feed_stream(spark, str(landing)))
    assert values(alerts.table.read(), "symbol", "zone") == [
        (symbol, "overbought") for symbol in symbols[1:]
    ]
    assert len(alerts.table.changed_since(before)) == 1


def test_a_batch_rewrites_only_the_months_that_it_reaches(spark, warehouse, landing):
    def deliver(delivery_id, bars):
        write_landing_file(
            landing,
            [
                make_quote(delivery_id, i, s, day(n), str(i % 7 + delivery_id))
                for i, (s, n) in enumerate(bars)
            ],
        )
        before = [table.version().number for table in tables]
        prices.catch_up(read_feed_stream(spark, str(landing)))
        assert_same_rows(
            values(view.table.read()), values(indicator_rows(prices.table.read()))
        )
        return [table.changed_since(number) for table, number in zip(tables, before)]

    live = LiveTableFactory(warehouse)
    symbols = [f"S{n}" for n in range(20)]
    view = live.indicators()
    prices = live.prices([view])
    tables = (prices.table, view.table)
    deliver(
        1,
        [(s, n) for s in symbols for n in range(-1000, 70)]
        + [("THIN", n) for n in range(-1000, 0, 90)],
    )
    assert deliver(20, [(symbol, 70) for symbol in (*symbols, "THIN", "NEW")]) == [
        {202403},
        {202403},
    ]
    assert deliver(30, [("S1", -340)]) == [{202301}, {202301, 202302}]


def test_a_running_stream_scores_a_forecast_stored_after_it_started(
    spark, warehouse, landing
):
    live = LiveTableFactory(warehouse)
    stored = Inputs(spark, warehouse.root)
    query = live.closes(lambda: [live.scores(stored)]).start(
        read_feed_stream(spark, str(landing)), "100 milliseconds"
    )
    forecast = {
        "symbol": "AAA",
        "ts": day(2),
        "predicted_close": 12.5,
        "model_name": "linear_trend",
        "horizon_d": 1,
    }
    try:
        for number in (1, 2):
            rows = create_input_df(
                spark, "quote_feed", [make_quote(number, 1, "AAA", day(number), "10")]
            )
            rows.coalesce(1).write.parquet(str(landing), mode="append")
            query.processAllAvailable()
            if number == 1:
                stamped = create_input_df(
                    spark,
                    "forecasts",
                    [forecast | {"trained_at": datetime(2024, 1, 1)}],
                )
                merge_into(warehouse.table(FORECASTS), stamped)
    finally:
        query.stop()
    assert values(live.scores(stored).table.read(), "ts", "error") == [(day(2), 2.5)]


def test_nightly_runs_resume_after_a_stop_without_seeing_later_quotes(
    spark, tmp_path, monkeypatch
):
    def fetch(number, close):
        return make_quote(
            number,
            1,
            "AAA",
            f"2025-09-{number}",
            close,
            fetched_at=datetime(2025, 9, number, 22),
        )

    def fails_on_the_second_night(*arguments):
        if arguments[-2].run_ts.day == 30:
            raise OSError("stopped midway")

    late = make_quote(40, 1, "AAA", "2025-09-28", "5", fetched_at=datetime(2025, 10, 5))
    feed = [fetch(28, "1"), fetch(29, "2"), fetch(30, "9"), late]
    folder = write_inputs(
        tmp_path / "inputs", quote_feed=feed, watchlist=[{"symbol": "AAA"}]
    )
    monkeypatch.setattr(daily, "publish_final", fails_on_the_second_night)
    with pytest.raises(OSError, match="stopped midway"):
        jobs.stream_to_forecasts(spark, folder, out_dir=str(tmp_path / "tables"))
    monkeypatch.undo()
    resumed = jobs.stream_to_forecasts(spark, folder, out_dir=str(tmp_path / "tables"))
    assert assert_matches_sql(resumed, jobs_sql.NIGHTLY_FORECASTS, folder) == 15


def test_a_night_cleans_only_deliveries_with_new_quotes_and_takes_them_whole(
    spark, tmp_path, monkeypatch
):
    def fetch(delivery, seq, number):
        return make_quote(
            delivery,
            seq,
            "AAA",
            day(seq),
            "1",
            fetched_at=datetime(2025, 9, number, 22),
        )

    def recording(quotes, **options):
        cleaned.append(values(quotes, "delivery_id", "seq"))
        return clean_quotes(quotes, **options)

    def an_old_fetch_lands_during_the_first_night(_):
        if len(cleaned) == 1:
            write_landing_file(feed, [fetch(4, 5, 27)])

    cleaned = []
    feed = tmp_path / "landed quotes" / "quote_feed.parquet"
    feed.mkdir(parents=True)
    pq.write_table(
        build_arrow_table(INPUT_SCHEMAS["watchlist"], []),
        feed.parent / "watchlist.parquet",
    )
    write_landing_file(
        feed, [fetch(1, 1, 28), fetch(2, 2, 29), fetch(2, 3, 30), fetch(3, 4, 30)]
    )
    monkeypatch.setattr("quotemill.operators.cleaning.clean_quotes", recording)
    monkeypatch.setattr(
        daily.DailyRun, "finish", an_old_fetch_lands_during_the_first_night
    )
    jobs.stream_to_forecasts(
        spark, str(feed.parent), RunSettings(datetime(2025, 9, 30, 23)), missed_nights=1
    )
    assert cleaned == [[(1, 1), (2, 2)], [(2, 2), (2, 3), (3, 4), (4, 5)]]


def test_command_line_runs_the_day_from_the_stream(warehouse, landing):
    write_landing_file(
        landing, [make_quote(1, n, "AAA", day(n), str(n)) for n in (1, 2)]
    )
    places = ["--feed", str(landing), "--warehouse", warehouse.root]
    cli.main(
        ["daily", "--stream", *places, "--symbols", "AAA", "--run-ts", "2024-02-01"]
    )
    assert [warehouse.table(spec).read().count() for spec in (HISTORY, FINAL)] == [
        2,
        16,
    ]


def test_only_the_symbols_of_a_batch_are_derived_again(spark, warehouse, landing):
    live = LiveTableFactory(warehouse, buckets=1)
    for run_number, symbols in enumerate((["AAA", "BBB"], ["BBB"])):
        view = replace(
            live.indicators(),
            derive=lambda bars, n=run_number: indicator_rows(bars).fillna(float(n)),
        )
        write_landing_file(
            landing,
            [
                make_quote(run_number, seq, symbol, day(1), "1")
                for seq, symbol in enumerate(symbols)
            ],
        )
        live.closes([view]).catch_up(read_feed_stream(spark, str(landing)))
    assert values(view.table.read(), "symbol", "price_momentum") == [
        ("AAA", 0),
        ("BBB", 1),
    ]


def test_views_catch_up_after_absence_new_settings_and_new_buckets(
    spark, warehouse, landing
):
    def run_with(tables, horizon_days):
        view = tables.trend_forecasts(
            RunSettings(datetime(2024, 2, 1), horizon_days=horizon_days)
        )
        tables.closes([view]).catch_up(read_feed_stream(spark, str(landing)))
        return dict(values(view.table.read().groupBy("symbol").count()))

    live = LiveTableFactory(warehouse)
    write_landing_file(
        landing, [make_quote(1, n, "AAA", day(n), str(n)) for n in (1, 2)]
    )
    assert run_with(live, 2) == {"AAA": 2}
    write_landing_file(
        landing, [make_quote(2, n, "BBB", day(n), str(n)) for n in (1, 2)]
    )
    live.closes([]).catch_up(read_feed_stream(spark, str(landing)))
    write_landing_file(landing, [make_quote(4, 1, "AAA", day(3), "3")])
    assert run_with(live, 2) == {"AAA": 2, "BBB": 2}
    assert run_with(live, 3) == {"AAA": 3, "BBB": 3}
    write_landing_file(
        landing, [make_quote(3, n, "CCC", day(n), str(n)) for n in (1, 2)]
    )
    bars = live.closes([]).table
    bars.draft(bars.read(), bucket_by_symbol(3)).publish()
    assert run_with(live, 3) == {"AAA": 3, "BBB": 3, "CCC": 3}


def test_a_running_stream_picks_up_text_files_as_they_land(spark, warehouse, landing):
    prices = LiveTableFactory(warehouse, buckets=20).prices()
    query = prices.start(
        read_feed_stream(spark, str(landing), file_format="csv"),
        every="100 milliseconds",
    )
    try:
        for delivery_id, close, winner in (
            (2, "10", 10.0),
            (1, "9", 10.0),
            (3, "11", 11.0),
        ):
            rows = create_input_df(
                spark, "quote_feed", [make_quote(delivery_id, 1, "aaa", day(1), close)]
            )
            rows.coalesce(1).write.csv(str(landing), mode="append", header=True)
            query.processAllAvailable()
            assert values(prices.table.read(), "symbol", "close", "adj_close") == [
                ("AAA", winner, winner)
            ]
    finally:
        query.stop()


def test_stored_bars_raise_alerts_before_anything_lands(spark, tmp_path):
    folder = write_inputs(tmp_path, stock_prices=make_price_rows("DOWN", [3.0, 2.0]))
    assert values(jobs.stream_rsi_alerts(spark, folder), "symbol", "zone") == [
        ("DOWN", "oversold")
    ]


def test_command_line_fills_the_live_tables(warehouse, landing):
    write_landing_file(
        landing,
        [
            make_quote(1, 1, "AAA", day(1), "1"),
            make_quote(2, 1, "AAA", day(1), "2"),
            make_quote(2, 2, "AAA", day(2), "3"),
        ],
    )
    cli.main(
        [
            "live",
            "--feed",
            str(landing),
            "--warehouse",
            warehouse.root,
            "--run-ts",
            "2024-02-01",
        ]
    )
    live = LiveTableFactory(warehouse)
    views = (live.indicators(), live.alerts(), live.corrections(), live.hours())
    assert [view.table.read().count() for view in views] == [2, 1, 1, 1]
