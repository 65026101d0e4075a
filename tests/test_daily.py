"""End-to-end tests for the daily pipeline: restarts, retries, data quality failures and the CLI."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from quotemill import RunSettings, cli, schemas
from quotemill.operators import indicators
from quotemill.plans import daily
from quotemill.sources.sinks import DataQualityError, merge_into
from quotemill.sources.tables import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    create_input_df,
    make_quote,
    make_price_rows,
    values,
)

RISING_QUOTES = [
    make_quote(1, n, "LIN", day(n), str(8 + 2 * n)) for n in range(1, 7)
] + [make_quote(1, 9, "ONE", day(1), "5")]
SIXTH, SEVENTH = (
    RunSettings(datetime(2024, 1, day_of_month, 23), horizon_days=3)
    for day_of_month in (6, 7)
)


def test_next_day_updates_forecasts_and_keeps_old_ones(spark, warehouse):
    for run in (SIXTH, SEVENTH):
        report = daily.run_daily_pipeline(
            create_input_df(spark, "quote_feed", RISING_QUOTES),
            ["lin", "one"],
            warehouse,
            run,
        )
        assert report == daily.RunReport(list(daily.STEPS), published=True)
    forecasts = values(
        warehouse.table(schemas.FORECASTS).read(),
        "symbol",
        "ts",
        "predicted_close",
        "trained_at",
    )
    expected = [
        ("LIN", day(n), 8.0 + 2 * n, (SIXTH if n == 6 else SEVENTH).run_ts)
        for n in (6, 7, 8, 9)
    ]
    assert_same_rows(forecasts, expected)
    final_df = warehouse.table(schemas.FINAL).read()
    assert values(final_df.filter(F.col("ts") == day(6)), "source") == [
        ("ACTUAL",),
        ("FORECAST",),
    ]
    expected_counts = {
        "prices": 7,
        "history": 7,
        "indicators": 7,
        "forecasts": 4,
        "final": 11,
    }
    assert dict(values(daily.count_table_rows(warehouse))) == expected_counts


def test_restart_after_failed_load_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, caplog
):
    baseline, resumed = (
        Warehouse(spark, str(tmp_path / name)) for name in ("unbroken", "broken")
    )
    daily.daily_run(spark, awkward_dir, out_dir=baseline.root)
    daily.daily_run_resume(spark, awkward_dir, out_dir=resumed.root)
    daily.daily_run(spark, awkward_dir, out_dir=resumed.root)
    assert caplog.text.count("trying once more") == 1
    for spec in daily.STEPS.values():
        assert (
            resumed.table(spec).version().number
            == baseline.table(spec).version().number
        )
        assert_same_rows(
            values(resumed.table(spec).read()), values(baseline.table(spec).read())
        )


def test_late_arriving_feed_after_any_step_matches_uninterrupted_run(
    spark, warehouse, tmp_path
):
    daily.run_daily_pipeline(
        create_input_df(spark, "quote_feed", RISING_QUOTES[:3]), "LIN", warehouse, SIXTH
    )
    # Upsert a bad correction, which the late feed reverts, and a new bar that changes the first attempt's forecasts.
    merge_into(
        warehouse.table(schemas.PRICES),
        create_input_df(spark, "stock_prices", make_price_rows("LIN", [99.0, 16.0], 3)),
    )
    empty_feed_df = create_input_df(spark, "quote_feed", [])
    late_feed_df = create_input_df(spark, "quote_feed", RISING_QUOTES)

    def run_with_restart_after(step):
        warehouse_copy = Warehouse(
            spark, shutil.copytree(warehouse.root, str(tmp_path / str(step)))
        )
        if step:
            daily.run_daily_pipeline(
                empty_feed_df, "LIN", warehouse_copy, SEVENTH, stop_after=step
            )
        assert daily.run_daily_pipeline(
            late_feed_df, "LIN", warehouse_copy, SEVENTH
        ).ran == list(daily.STEPS)
        assert daily.run_daily_pipeline(
            late_feed_df, "LIN", warehouse_copy, SEVENTH
        ) == daily.RunReport([], published=True)
        return [
            values(warehouse_copy.table(spec).read()) for spec in daily.STEPS.values()
        ]

    with ThreadPoolExecutor() as pool:
        baseline, *restarted = pool.map(run_with_restart_after, [None, *daily.STEPS])
    for tables in restarted:
        for actual, expected in zip(tables, baseline, strict=True):
            assert_same_rows(actual, expected)


def test_changed_settings_rerun_all_steps(spark, warehouse):
    quotes_df = create_input_df(
        spark,
        "quote_feed",
        RISING_QUOTES + [make_quote(1, 10 + n, "NEW", day(n), "7") for n in (1, 2)],
    )
    daily.run_daily_pipeline(quotes_df, "LIN", warehouse, SIXTH)
    report = daily.run_daily_pipeline(
        quotes_df,
        "NEW",
        warehouse,
        replace(SIXTH, horizon_days=1),
        "damped_holt",
        replace=True,
    )
    assert report.ran == list(daily.STEPS)
    assert values(
        warehouse.table(schemas.FINAL).read(), "symbol", "ts", "model_name"
    ) == [
        ("NEW", day(1), None),
        ("NEW", day(2), None),
        ("NEW", day(3), "damped_holt"),
    ]


def test_skips_publish_without_predictions(spark, warehouse):
    assert not daily.run_daily_pipeline(
        create_input_df(spark, "quote_feed", RISING_QUOTES), "ONE", warehouse, SIXTH
    ).published
    expected_counts = {
        "prices": 1,
        "history": 1,
        "indicators": 1,
        "forecasts": 0,
        "final": 0,
    }
    assert dict(values(daily.count_table_rows(warehouse))) == expected_counts


@pytest.mark.parametrize(("error", "tries"), [(OSError, 2), (DataQualityError, 1)])
def test_load_retries_once_except_on_data_quality_errors(
    spark, warehouse, monkeypatch, error, tries
):
    attempts = []

    def fail_load(*args):
        attempts.append(args)
        raise error("no luck")

    monkeypatch.setattr(daily, "load_prices", fail_load)
    with pytest.raises(error):
        daily.run_daily_pipeline(
            create_input_df(spark, "quote_feed", RISING_QUOTES), "LIN", warehouse, SIXTH
        )
    assert len(attempts) == tries


def test_data_quality_failure_blocks_forecast_step(spark, warehouse, monkeypatch):
    original_fn = indicators.indicator_rows
    quotes_df = create_input_df(spark, "quote_feed", RISING_QUOTES)
    for corrupt in (
        lambda df: df.union(df),
        lambda df: df.withColumn("ma_20", F.col("price_momentum")),
    ):
        monkeypatch.setattr(
            indicators,
            "indicator_rows",
            lambda df, corrupt=corrupt: corrupt(original_fn(df)),
        )
        with pytest.raises(DataQualityError):
            daily.run_daily_pipeline(quotes_df, "LIN", warehouse, SIXTH)
    expected_counts = {
        "prices": 5,
        "history": 5,
        "indicators": 0,
        "forecasts": 0,
        "final": 0,
    }
    assert dict(values(daily.count_table_rows(warehouse))) == expected_counts
    monkeypatch.undo()
    assert daily.run_daily_pipeline(quotes_df, "LIN", warehouse, SIXTH).ran == [
        "indicators",
        "forecasts",
        "final",
    ]


@pytest.mark.parametrize(
    "wrong", [{"horizon_days": 0}, {"lookback_days": -1}, {"run_ts": datetime.now(UTC)}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        RunSettings(**{"run_ts": datetime(2024, 1, 1), **wrong})


def test_cli_runs_daily_pipeline_and_report_job(spark, tmp_path, capsys):
    feed_dir, root, final_dir, report_dir = (
        str(tmp_path / name) for name in ("feed", "warehouse", "moved", "saved")
    )
    create_input_df(spark, "quote_feed", RISING_QUOTES).write.csv(feed_dir, header=True)
    base_args = [
        "--feed",
        feed_dir,
        "--format",
        "csv",
        "--warehouse",
        root,
        "--run-ts",
        "2024-01-07T23:00",
    ]
    cli.main(
        [
            "daily",
            *base_args,
            "--symbols",
            "lin",
            "--method",
            "damped_holt",
            "--table",
            f"final={final_dir}",
        ]
    )
    final_df = (
        Warehouse(spark, root, {schemas.FINAL.name: final_dir})
        .table(schemas.FINAL)
        .read()
    )
    assert dict(values(final_df.groupBy("model_name").count())) == {
        None: 6,
        "damped_holt": 14,
    }

    cli.main(
        [
            "job",
            "resample_bars",
            "--data",
            root,
            "--set",
            "grains=month,year",
            "--save",
            report_dir,
        ]
    )
    assert values(spark.read.parquet(report_dir), "grain", "close", "bars") == [
        ("month", 20.0, 6),
        ("year", 20.0, 6),
    ]

    cli.main(["jobs"])
    assert "daily_indicators" in capsys.readouterr().out
