"""Tests for reading, validating and refreshing the materialized analytics table."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quotemill import RunSettings
from quotemill.operators.indicators import indicator_rows
from quotemill.plans import checks, dashboard, ingest, transform, users
from quotemill.schemas import INDICATORS, PRICES
from quotemill.sources.inputs import Inputs
from quotemill.sources.sinks import DataQualityError, DataQualityWarning, merge_into
from quotemill.sources.tables import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    create_input_df,
    make_quote,
    make_price_rows,
    values,
    write_inputs,
)

FIRST_DAY = 560
STORED_TABLES = {
    "stock_prices": make_price_rows(
        "AAA", [float(10 + n % 7) for n in range(45)], FIRST_DAY
    )
    + make_price_rows("BBB", [5.0, 4.0], 1),
    "watchlist": [{"symbol": "aaa"}],
    "run_settings": [{"setting_id": 1, "stock_symbols": "aaa"}],
}


@pytest.fixture
def folder(spark, tmp_path):
    """Return an input directory that also serves as a warehouse with an up-to-date analytics table."""
    path = write_inputs(tmp_path, **STORED_TABLES)
    transform.daily_indicators(spark, path, out_dir=path)
    return path


def has_window(df):
    return "Window" in df._jdf.queryExecution().executedPlan().toString()


def test_charts_read_fresh_table_and_match_recomputed_results(spark, folder, tmp_path):
    inputs_only_dir = write_inputs(tmp_path / "plain", **STORED_TABLES)
    for chart in (
        dashboard.price_trend,
        dashboard.rsi_zones,
        dashboard.dashboard_filter,
        dashboard.latest_indicators,
    ):
        stored_df = chart(spark, folder)
        computed_df = chart(spark, inputs_only_dir)
        assert (
            not has_window(stored_df)
            and stored_df.dtypes == computed_df.dtypes
            and not stored_df.isEmpty()
        )
        assert_same_rows(values(stored_df), values(computed_df))


def test_charts_bypass_stale_analytics_table(spark, folder):
    prices_table = Inputs(spark, folder).continued(PRICES, Warehouse(spark, folder))
    assert not has_window(dashboard.price_trend(spark, folder))
    merge_into(
        prices_table,
        create_input_df(
            spark, "stock_prices", make_price_rows("AAA", [1.0], FIRST_DAY + 45)
        ),
    )
    assert dashboard.price_trend(spark, folder).count() == 46
    assert values(users.serve_dashboards(spark, folder, out_dir=folder), "points") == [
        (46,)
    ]
    assert not has_window(dashboard.price_trend(spark, folder))


def test_quality_checks_detect_errors_injected_into_stored_table(spark, folder):
    table = Warehouse(spark, folder).table(INDICATORS)
    valid_df = table.read().filter(F.col("trade_date") != day(2))
    corrupted_df = valid_df.filter(F.col("trade_date") == day(1)).withColumns(
        {"ma_20": F.lit(None), "close": F.lit(6.0)}
    )
    table.draft(valid_df.unionByName(corrupted_df)).publish()
    version_before = table.version()
    with pytest.raises(DataQualityError, match="indicators.ma_20"):
        checks.check_not_null(spark, folder)
    with pytest.warns(DataQualityWarning, match="unique_key"):
        report_df = checks.check_stored_analytics(spark, folder)
    failed_checks = ("complete", "current_close", "not_null_ma_20", "unique_key")
    assert values(
        report_df.filter("not passed"), "test_name", "failures", "symbols"
    ) == [(name, 1, 1) for name in failed_checks]
    assert table.version() == version_before


def test_incremental_refresh_after_each_load_matches_full_rebuild(spark, folder):
    warehouse, feed = Warehouse(spark, folder), []
    for run_number, ingest_job in enumerate(
        (ingest.ingest_prices, ingest.ingest_prices, ingest.ingest_prices_replace)
    ):
        feed += [
            make_quote(run_number, n, "AAA", day(FIRST_DAY + n + run_number), "50")
            for n in (5, 45)
        ]
        write_inputs(folder, quote_feed=feed, **STORED_TABLES)
        settings = RunSettings(datetime(2025, 10, 1 + run_number))
        ingest_job(spark, folder, settings, out_dir=folder)
        refreshed_df = transform.refresh_indicators(
            spark, folder, settings, out_dir=folder
        )
        assert refreshed_df.count() == (21, 21, 4)[run_number]
        rebuilt_df = indicator_rows(warehouse.table(PRICES).read())
        assert_same_rows(
            values(Inputs(spark, folder).current_analytics().read().drop("load_ts")),
            values(rebuilt_df),
        )
