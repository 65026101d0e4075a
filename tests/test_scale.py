"""Tests that skew handling preserves results and that the main query plans do not regress."""

import random
import re
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quotemill import RunSettings
from quotemill.operators import (
    cleaning,
    hindsight,
    history,
    indicators,
    signals,
    smoothing,
)
from quotemill.operators.bar_sets import BarSet
from quotemill.operators.skew import (
    SkewSafeWindow,
    exact_median,
    point_in_time_join,
    skew_safe_lookup,
    salted_join,
)
from quotemill.plans import (
    forecast,
    forecast_sql,
    history_sql,
    ingest,
    ingest_sql,
    scoring,
    transform,
    users,
    users_sql,
)
from quotemill.schemas import BAR_KEY, HISTORY, INDICATORS, MEASURES
from quotemill.sources.inputs import Inputs
from quotemill.sources.scratch import truncate_lineage
from quotemill.streaming.tables import LiveTableFactory
from tests.support import assert_matches_sql, day, create_input_df, make_quote, values

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def inputs(spark, sample_dir):
    return Inputs(spark, sample_dir)


@pytest.fixture
def plan(capsys):
    def get_plan_text(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def fixed_partitions(spark):
    original_aqe_setting = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", original_aqe_setting)


def test_skewed_group_is_split_and_matches_plain_window(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key")
    df = spark.range(3000).select(
        key, (F.col("id") ** 3).alias("at"), F.expr("nullif(id % 7, 0) AS value"), "id"
    )
    window = SkewSafeWindow.of(df, ["key"], "at", small_group_rows=150)
    assert values(window.cuts, "key") == [(-1,)] and window.most_cuts >= 4
    scan_args = {"previous": ["value"], "following": ["value", "at"], "totals": ["id"]}
    assert values(window.scan(df, **scan_args)) == values(
        SkewSafeWindow(("key",), "at").scan(df, **scan_args)
    )


def test_balanced_groups_are_not_split(spark):
    df = spark.range(3000).withColumn("key", F.col("id") % 500)
    assert SkewSafeWindow.of(df, ["key"], "id", small_group_rows=150).cuts is None


def test_history_results_match_sql_when_groups_are_split(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("quotemill.operators.skew.shuffle_partitions", lambda _: 10_000)
    inputs = Inputs(spark, awkward_dir)
    trainings_df = hindsight.trainings_on_revised_data(
        inputs.forecasts(), inputs.history(), inputs.prices(), 365, 2
    )
    for result_df, statement in (
        (history.find_revisions(inputs.history(), 2), history_sql.REVISIONS),
        (
            history.find_discontinuous_versions(inputs.history(), 2),
            history_sql.INVALID_VERSIONS,
        ),
        (
            history.history_from_deliveries(inputs.quote_feed(), 2),
            history_sql.HISTORY_FROM_DELIVERIES,
        ),
        (trainings_df, history_sql.TRAININGS_ON_REVISED_DATA),
    ):
        assert_matches_sql(result_df, statement, awkward_dir)


def create_open_versions(spark, num_versions, symbol_expr):
    """Create open-ended versions for one trade date, one second apart, with each measure set to the row index."""
    versions_df = spark.range(num_versions).selectExpr(
        f"cast({symbol_expr} as string) AS symbol",
        "date '2024-01-02' AS trade_date",
        *[f"id AS {name}" for name in MEASURES],
        "timestamp_ntz '2024-01-03' + make_dt_interval(0, 0, 0, id) AS valid_from",
        "cast(null as timestamp_ntz) AS valid_to",
    )
    # Read from files like a real history table; otherwise Spark optimizes the constant date out of the grouping key.
    return truncate_lineage(versions_df)


@pytest.mark.parametrize("bars", [4000, 12_000])
def test_known_at_partition_size_stays_bounded_as_history_grows(
    spark, monkeypatch, bars
):
    monkeypatch.setattr("quotemill.operators.skew.ROWS_PER_TASK", 1000, raising=False)
    as_of_df = hindsight.known_at(
        create_open_versions(spark, bars, "id"),
        [datetime(2024, month, 1) for month in (2, 3, 4)],
    )
    partition_sizes = Counter(values(as_of_df.select(F.spark_partition_id())))
    assert partition_sizes.total() == 3 * bars and max(partition_sizes.values()) < 1300


def test_known_at_is_correct_with_skewed_bar_key(spark):
    versions_df = create_open_versions(spark, 410_000, "least(id, 2)")
    assert values(
        SkewSafeWindow.of(versions_df, BAR_KEY, "valid_from").cuts, "symbol"
    ) == [("2",)]
    early_ts = datetime(2024, 1, 3, 0, 1)
    late_ts = datetime(2024, 2, 1)
    expected = [(ts, str(n), n) for ts in (early_ts, late_ts) for n in (0, 1)]
    expected += [(early_ts, "2", 60), (late_ts, "2", 409_999)]
    actual = values(
        hindsight.known_at(versions_df, [early_ts, late_ts]),
        "known_at",
        "symbol",
        "close",
    )
    assert sorted(actual) == sorted(expected)


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark):
    skewed_df = spark.range(900).withColumn(
        "key", F.when(F.col("id") < 800, 0).otherwise(F.col("id") - 799)
    )
    details_df = spark.range(250).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("detail")
    )
    joined_df = salted_join(skewed_df, details_df, "key", spread_by="id", per_salt=10)
    assert values(joined_df, "id", "key", "detail") == values(
        skewed_df.join(details_df, "key"), "id", "key", "detail"
    )
    partition_sizes = [
        count for _, count in values(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize(
    ("hot_key", "how"),
    [(0, "inner"), (0, "left_semi"), (None, "left"), (-1, "left_anti")],
)
def test_lookup_distributes_hot_or_null_key_and_matches_plain_join(spark, hot_key, how):
    skewed_df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") < 3600, hot_key).otherwise(F.col("id") - 3599)
    )
    lookup_df = spark.range(200).select(
        F.col("id").alias("key"), (-F.col("id")).alias("detail")
    )
    actual = values(
        skew_safe_lookup(
            skewed_df, lookup_df.hint("merge"), "key", "id", how
        ).withColumn("task", F.spark_partition_id())
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        values(skewed_df.join(lookup_df, "key", how))
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 2


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (ingest.read_quotes, ingest_sql.TYPED_QUOTES),
        (ingest.quarantine_quotes, ingest_sql.REJECTED_QUOTES),
        (users.check_watchlist_settings, users_sql.SYMBOL_LIST_AUDIT),
        (users.forecasts_per_setting, users_sql.FORECASTS_PER_SETTING),
        (forecast.upsert_model_output, forecast_sql.MERGED_MODEL_OUTPUT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_when_table_is_too_large_to_broadcast(
    spark, awkward_dir, monkeypatch, job, statement
):
    monkeypatch.setattr("quotemill.operators.skew.LARGEST_BROADCAST_BYTES", -1)
    monkeypatch.setattr("quotemill.operators.skew._FEWEST_ROWS_PER_SALT", 1)
    assert_matches_sql(job(spark, awkward_dir), statement, awkward_dir)


@pytest.mark.parametrize("small_group_rows", [2, 10_000])
def test_median_is_exact(spark, small_group_rows):
    rng = random.Random(0)
    groups = {
        "single": [3.0],
        "far apart": [-1e300, 5e-324],
        "mostly zero": [0.0] * 500 + [-0.0, 1.0, -1.0],
        "spread": [rng.gauss(0, 1) for _ in range(1000)],
        "crowded": [1 + rng.random() * 1e-9 for _ in range(1000)] + [1.001, -7.0],
        "negative": [-rng.expovariate(1) for _ in range(999)],
    }
    df = spark.createDataFrame(
        [(name, v) for name, group in groups.items() for v in group],
        "key string, v double",
    )
    expected = {name: statistics.median(group) for name, group in groups.items()}
    assert dict(values(exact_median(df, ["key"], "v", small_group_rows))) == expected


def test_point_in_time_join_matches_brute_force_search(spark):
    rng = random.Random(0)
    timestamps = [
        datetime(1970, 1, 1) + timedelta(microseconds=n) for n in range(-12, 12)
    ]
    timestamps += [
        datetime(1, 1, 2),
        datetime(2025, 3, 9, 2, 30),
        datetime(9999, 12, 31),
    ]
    intervals = [
        (key, start, rng.choice(timestamps))
        for key in range(30)
        for start in rng.sample(timestamps, 4)
    ]
    points = [(key, ts) for key in range(31) for ts in timestamps]
    joined_df = point_in_time_join(
        spark.createDataFrame(points, "key int, moment timestamp_ntz"),
        spark.createDataFrame(
            intervals, "key int, since timestamp_ntz, until timestamp_ntz"
        ),
        ["key"],
    )
    matching_starts = {
        p: [
            start
            for key, start, end in intervals
            if key == p[0] and start <= p[1] < end
        ]
        for p in points
    }
    expected = {
        (*point, max(starts)) for point, starts in matching_starts.items() if starts
    }
    assert set(values(joined_df, "key", "moment", "span.since")) == expected


@pytest.mark.parametrize(
    "operator",
    [
        indicators.indicator_rows,
        signals.zone_episodes,
        signals.crossovers,
        smoothing.smoothed_rsi,
    ],
)
def test_time_series_operators_shuffle_and_sort_once_and_read_three_columns(
    inputs, plan, operator
):
    plan_text = plan(operator(inputs.prices()))
    assert (
        plan_text.count("Exchange "),
        plan_text.count("Sort "),
        plan_text.count("Join"),
    ) == (1, 1, 0)
    assert "ReadSchema: struct<trade_date:date,symbol:string,close:double>" in plan_text


def test_first_known_indicators_match_sql_when_bars_exceed_version_limit(
    spark, awkward_dir
):
    result_df = hindsight.first_known_indicators(
        Inputs(spark, awkward_dir).history(), most_versions=2
    )
    assert_matches_sql(result_df, history_sql.FIRST_KNOWN_INDICATORS, awkward_dir)


def test_best_model_per_symbol_uses_one_scan_per_table_and_one_join(
    spark, sample_dir, plan
):
    plan_text = plan(scoring.best_model_per_symbol(spark, sample_dir))
    assert (plan_text.count("FileScan"), plan_text.count("Join")) == (2, 1)


def test_transform_report_does_not_scan_history(spark, sample_dir, plan):
    report_df = transform.transform_run(spark, sample_dir)
    assert plan(report_df).count("FileScan") == 3
    assert not any("stock_snapshot" in file for file in report_df.inputFiles())


def find_unshuffled_scans(plan_text):
    """Return the FileScan lines in a query plan that have no Exchange ancestor."""
    ancestors, scans = {}, []
    for line in plan_text.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {
            level: node for level, node in ancestors.items() if level < depth
        } | {depth: line}
        if "FileScan" in line and not any(
            "Exchange " in node for node in ancestors.values()
        ):
            scans.append(line)
    return scans


def test_nightly_run_rewrites_unchanged_bars_and_versions_without_shuffle(
    spark, warehouse, plan, monkeypatch
):
    def run_nightly(run_number, days):
        settings = RunSettings(datetime(2024, 2, run_number))
        prices.absorb(
            create_input_df(
                spark,
                "quote_feed",
                [
                    make_quote(run_number, n, "AAA", day(n), str(run_number))
                    for n in days
                ],
            )
        )
        transform.take_snapshot(
            prices.table.read().drop("delivery_id", "seq"), history_table, settings
        )
        transform.rebuild_indicators(prices.table.read(), analytics_table, settings)

    def capture_plan_and_write(writer, path, **options):
        plans[path.partition("/write=")[0]] = plan(writer._df)
        original_write(writer, path, **options)

    prices = LiveTableFactory(warehouse).stored_prices()
    plans = {}
    original_write = DataFrameWriter.parquet
    history_table = warehouse.table(HISTORY)
    analytics_table = warehouse.table(INDICATORS)
    run_nightly(1, days=(1, 2, 3))
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(transform, "_FEWEST_ROWS_PER_FILE", 1, raising=False)
    run_nightly(2, days=(3, 4))
    for table in (prices.table, history_table):
        assert any(
            "month#" in scan for scan in find_unshuffled_scans(plans[table.path])
        )
    assert plans[analytics_table.path].count("Exchange ") == 1
    assert values(analytics_table.read(), "trade_date", "close") == [
        (day(1), 1),
        (day(2), 1),
        (day(3), 2),
        (day(4), 2),
    ]
    assert values(
        history_table.read().filter("valid_to IS NOT NULL"), "trade_date", "close"
    ) == [(day(3), 1)]
    assert history_table.read().count() == 5


@pytest.mark.parametrize("largest_broadcast", [-1, 2**20])
def test_bar_set_membership_is_exact(spark, monkeypatch, largest_broadcast):
    monkeypatch.setattr(
        "quotemill.operators.skew.LARGEST_BROADCAST_BYTES", largest_broadcast
    )
    dates = [None, *[date(1970, 1, 1) + timedelta(days=n) for n in range(-70, 69)]]
    bars = [
        {"symbol": symbol, "trade_date": trade_date}
        for symbol in ("AAA", "BBB", None)
        for trade_date in dates
    ]
    all_df, subset_df = (
        create_input_df(spark, "stock_prices", rows).select(*BAR_KEY)
        for rows in (bars, bars[::3])
    )
    bar_set = BarSet.of(subset_df.union(subset_df))
    assert values(bar_set.inside(all_df)) == values(subset_df)
    assert values(bar_set.outside(all_df)) == values(all_df.exceptAll(subset_df))


def test_backtest_date_filters_are_pushed_down(spark, sample_dir, plan):
    plan_text = plan(scoring.forecast_backtest(spark, sample_dir), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(trade_date,2025-01-01\)", plan_text
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(trade_date,2025-08-31\)", plan_text
    )


def test_dashboard_filter_is_pushed_down(inputs, plan):
    filtered_df = signals.filter_symbol_dates(
        inputs.prices(), inputs.watchlist(), date(2025, 1, 1), date(2025, 2, 1)
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(trade_date,2025-02-01\)",
        plan(filtered_df, "formatted"),
    )


@pytest.mark.parametrize(
    "operator",
    [
        indicators.latest_indicator_rows,
        lambda df: signals.get_top_momentum_symbols(df, 10),
    ],
)
def test_window_group_limit_is_applied_before_shuffle(inputs, plan, operator):
    assert re.search(r"WindowGroupLimit .*Partial", plan(operator(inputs.prices())))


def test_cleaning_uses_partial_aggregation_without_windows_or_python_udfs(inputs, plan):
    plan_text = plan(cleaning.clean_quotes(inputs.quote_feed()))
    assert "partial_max_by" in plan_text and not re.search(
        "Window|Python|Arrow", plan_text
    )


def test_parsing_codegen_stays_below_jit_size_limit(inputs, plan):
    plan_text = plan(
        cleaning.drop_invalid_quotes(cleaning.parse_quotes(inputs.quote_feed())),
        "codegen",
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_text)))
        < MAX_COMPILED_METHOD_BYTES
    )
