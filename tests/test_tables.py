"""Tests that loads and snapshots on file-backed tables modify only the intended data."""

import math
import re
import shutil
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemill import RunSettings
from quotemill.operators.history import apply_changes, snapshot_changes
from quotemill.operators.quality import null_counts, find_duplicate_keys
from quotemill.operators.watchlists import create_watchlist
from quotemill.plans import checks, ingest, transform
from quotemill.schemas import BAR_KEY, HISTORY, INDICATORS, PRICES
from quotemill.sources import scratch
from quotemill.sources.inputs import Inputs
from quotemill.sources.sinks import DataQualityError, materialize_table, merge_into
from quotemill.sources.tables import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    create_input_df,
    make_quote,
    make_price_rows,
    values,
)

T1, T2, T3 = (datetime(2024, 6, day_of_month) for day_of_month in (1, 2, 3))


def load(spark, table, rows, run_ts, **options):
    quotes_df = create_input_df(spark, "quote_feed", rows)
    return ingest.load_prices(
        quotes_df,
        create_watchlist(spark, "AAA,BBB"),
        table,
        RunSettings(run_ts),
        **options,
    )


def apply_scd2_snapshot(history_df, prices_df, run_ts):
    return apply_changes(history_df, snapshot_changes(history_df, prices_df, run_ts))


def get_scanned_months(rows):
    return {int(re.search(r"month=(\d+)", file)[1]) for file in rows.inputFiles()}


@pytest.fixture
def stored(spark, warehouse):
    """Return a price table partitioned by month, with bars in January, February and March."""
    table = warehouse.table(PRICES)
    table.draft(
        create_input_df(spark, "stock_prices", make_price_rows("AAA", [1.0] * 70))
    ).publish()
    return table


def test_upsert_overwrites_matched_rows_even_with_nulls(spark, warehouse):
    table = warehouse.table(PRICES)
    first_batch = [
        make_quote(1, n, "AAA", day(n), str(8 + n), volume="100") for n in (2, 3, 4)
    ]
    second_batch = [
        make_quote(2, 1, "AAA", day(3), "11.5"),
        first_batch[2],
        make_quote(2, 3, "BBB", day(2), "20", volume="200"),
    ]
    assert load(spark, table, first_batch, T1) == ingest.LoadReport(3, 3)
    assert (
        load(spark, table, second_batch, T2)
        == load(spark, table, second_batch, T2)
        == ingest.LoadReport(3, 4)
    )
    assert values(table.read(), *BAR_KEY, "close", "volume", "load_ts") == [
        ("AAA", day(2), 10, 100, T1),
        ("AAA", day(3), 11.5, None, T2),
        ("AAA", day(4), 12, 100, T2),
        ("BBB", day(2), 20, 200, T2),
    ]
    assert load(spark, table, second_batch, T3, replace=True) == ingest.LoadReport(3, 3)


@pytest.mark.parametrize("largest_broadcast", [0, 2**20])
def test_load_filters_by_watchlist_and_lookback_window(
    spark, warehouse, monkeypatch, largest_broadcast
):
    monkeypatch.setattr(
        "quotemill.operators.skew.LARGEST_BROADCAST_BYTES", largest_broadcast
    )
    out_of_window_quote = make_quote(1, 3, "AAA", day(-400), "3", adj_close="2.5")
    load(
        spark,
        warehouse.table(PRICES),
        [
            make_quote(1, 1, "aaa", day(1), "1"),
            make_quote(1, 2, "X", day(1), "2"),
            out_of_window_quote,
        ],
        T1,
    )
    assert values(warehouse.table(PRICES).read(), "symbol", "close", "adj_close") == [
        ("AAA", 1.0, 1.0)
    ]


def test_empty_batch_is_noop_except_in_replace_mode(spark, stored):
    version_before = stored.version()
    assert load(spark, stored, [], T1) == ingest.LoadReport(0, 70)
    assert stored.version() == version_before
    assert load(spark, stored, [], T1, replace=True) == ingest.LoadReport(0, 0)
    assert stored.read().schema == PRICES.schema and stored.read().isEmpty()


def test_merge_rewrites_only_affected_month_partitions(spark, stored):
    version_before = stored.version()
    merge_into(
        stored,
        create_input_df(
            spark,
            "stock_prices",
            make_price_rows("AAA", [2.0], 40) + make_price_rows("BBB", [3.0], 100),
        ),
    )
    assert stored.changed_since(version_before.number) == {202402, 202404}
    assert stored.read().agg(F.count("*"), F.sum("close")).first() == (71, 74.0)
    assert stored.unused_folders() == [version_before.folders["202402"]]


def test_out_of_range_dates_use_first_and_last_month_partitions(spark, warehouse):
    table = warehouse.table(PRICES)
    rows = [
        make_price_rows("AAA", [1.0], n)[0] for n in (-700_000, -29_999, 1, 2_000_000)
    ]
    for batch in (rows[::2], rows[1::2]):
        merge_into(table, create_input_df(spark, "stock_prices", batch))
    assert (sorted(table.version().folders), table.read().count()) == (
        ["197001", "202401", "209912"],
        4,
    )
    assert (
        table.read(end=day(-600_000)).count(),
        table.read(start=day(1_000_000)).count(),
    ) == (1, 1)


def test_date_range_read_scans_only_matching_partitions(spark, warehouse, stored):
    recent_df = Inputs(spark, warehouse.root).prices(start=day(40))
    assert (get_scanned_months(recent_df), recent_df.count()) == ({202402, 202403}, 31)
    assert get_scanned_months(stored.read(start=day(40), end=day(45))) == {202402}


def test_month_filter_prunes_partitions(stored):
    march_df = stored.scan().filter("month = 202403")
    assert re.search(
        r"PartitionFilters: \[.*202403",
        march_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert march_df.count() == 10


def test_copied_warehouse_reads_its_own_files(spark, warehouse, stored, tmp_path):
    shutil.copytree(warehouse.root, tmp_path / "a copy")
    copied_table = Warehouse(spark, str(tmp_path / "a copy")).table(PRICES)
    assert all("a%20copy" in file for file in copied_table.read().inputFiles())
    assert (copied_table.read().count(), copied_table.state()) == (70, stored.state())


def test_path_with_glob_characters_is_rejected(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="must not hold"):
        transform.daily_indicators(spark, awkward_dir, out_dir=str(tmp_path / "wh[1]"))


@pytest.mark.parametrize(
    "write",
    [merge_into, lambda table, rows: materialize_table(rows, table, unique=True)],
)
def test_invalid_or_failed_writes_preserve_existing_rows(spark, stored, write):
    rows_before = values(stored.read())
    valid_df = create_input_df(
        spark, "stock_prices", make_price_rows("AAA", [2.0, 3.0])
    )
    with pytest.raises(DataQualityError, match="2 repeated keys"):
        write(stored, valid_df.union(valid_df))
    with pytest.raises(DataQualityError, match="1 null symbol"):
        write(
            stored,
            valid_df.union(
                create_input_df(spark, "stock_prices", make_price_rows(None, [2.0]))
            ),
        )
    with pytest.raises(Exception, match="lost midway"):
        write(
            stored,
            valid_df.repartition(2).withColumn(
                "open", F.when(valid_df.close > 2, F.raise_error("lost midway"))
            ),
        )
    assert values(stored.read()) == rows_before


def test_registered_view_reflects_subsequent_writes(spark, warehouse, tmp_path):
    previous_table = Warehouse(spark, str(tmp_path / "other")).table(PRICES)
    table = warehouse.table(PRICES)
    previous_table.register()
    table.register()
    for days in ((), (1, 400), (1, 2)):
        merge_into(
            table,
            create_input_df(
                spark,
                "stock_prices",
                [make_price_rows("AAA", [float(sum(days))], n)[0] for n in days],
            ),
        )
        view_df = spark.sql("SELECT * FROM raw.stock_prices")
        assert (view_df.dtypes, values(view_df)) == (
            table.read().dtypes,
            values(table.read()),
        )
    merge_into(
        previous_table,
        create_input_df(spark, "stock_prices", make_price_rows("BBB", [1.0])),
    )
    assert spark.table("raw.stock_prices").count() == 3


def test_drafts_are_isolated_and_conflicting_publish_fails(spark, stored):
    slow_draft, fast_draft = (
        stored.draft(
            create_input_df(spark, "stock_prices", make_price_rows(symbol, [1.0]))
        )
        for symbol in ("SLOW", "FAST")
    )
    assert stored.read().count() == 70
    fast_draft.publish()
    with pytest.raises(FileExistsError):
        slow_draft.publish()
    assert values(stored.read(), "symbol") == [("FAST",)]
    assert len(stored.unused_folders()) == 2


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (ingest.rewrite_prices_by_month, PRICES),
        (transform.daily_indicators, INDICATORS),
    ],
)
def test_files_are_sorted_with_full_schema_and_rerun_adds_no_rows(
    spark, awkward_dir, warehouse, job, spec
):
    row_counts = []
    for _ in range(2):
        job(spark, awkward_dir, out_dir=warehouse.root)
        row_counts.append(warehouse.table(spec).read().count())
    assert row_counts[0] == row_counts[1] > 0
    for file in warehouse.table(spec).read().inputFiles():
        arrow_table = pq.ParquetFile(urlparse(file).path).read()
        keys = list(
            zip(
                arrow_table["symbol"].to_pylist(), arrow_table["trade_date"].to_pylist()
            )
        )
        assert arrow_table.column_names == spec.schema.names and keys == sorted(keys)


def test_snapshot_tracks_only_close_and_volume_changes(spark, warehouse):
    def create_prices_df(*rows):
        return create_input_df(
            spark,
            "stock_prices",
            [dict(zip((*BAR_KEY, "open", "close", "volume"), row)) for row in rows],
        )

    unchanged_row = ("NAN", day(2), 1.0, math.nan, None)
    initial_df = create_prices_df(
        ("AAA", day(2), 9.0, 10.0, 100),
        ("AAA", day(3), 10.0, 11.0, None),
        ("BBB", day(2), 19.0, 20.0, 200),
        ("BBB", day(3), 20.0, 21.0, 220),
        unchanged_row,
    )
    updated_df = create_prices_df(
        ("AAA", day(2), 9.0, 10.5, 100),
        ("AAA", day(3), 10.0, 11.0, 110),
        ("BBB", day(2), 19.5, 20.0, 200),
        ("BBB", day(4), 22.0, 23.0, 240),
        unchanged_row,
    )
    expected = [
        ("AAA-2024-01-02", 9.0, T1, T2),
        ("AAA-2024-01-02", 9.0, T2, None),
        ("AAA-2024-01-03", 10.0, T1, T2),
        ("AAA-2024-01-03", 10.0, T2, None),
        ("BBB-2024-01-02", 19.0, T1, None),
        ("BBB-2024-01-03", 20.0, T1, None),
        ("BBB-2024-01-04", 22.0, T2, None),
        ("NAN-2024-01-02", 1.0, T1, None),
    ]
    history_table = warehouse.table(HISTORY)
    transform.take_snapshot(initial_df, history_table, RunSettings(T1))
    computed_df = apply_scd2_snapshot(history_table.read(), updated_df, T2)
    transform.take_snapshot(updated_df, history_table, RunSettings(T2))
    assert_same_rows(
        values(history_table.read(), "row_key", "open", "valid_from", "valid_to"),
        expected,
    )
    assert_same_rows(values(history_table.read()), values(computed_df))
    assert find_duplicate_keys(history_table.read(), ["version_id"]).isEmpty()

    version_before = history_table.version()
    transform.take_snapshot(updated_df, history_table, RunSettings(T3))
    assert history_table.version() == version_before


def test_second_snapshot_at_same_timestamp_replaces_version(spark):
    history_df = create_input_df(spark, "stock_snapshot", [])
    for close in (1.0, 2.0):
        history_df = apply_scd2_snapshot(
            history_df,
            create_input_df(spark, "stock_prices", make_price_rows("AAA", [close])),
            T1,
        )
    assert values(history_df, "close", "valid_from", "valid_to") == [(2.0, T1, None)]


def test_null_check_fails_only_for_required_columns(spark):
    prices_df = create_input_df(
        spark, "stock_prices", make_price_rows("AAA", [1.0, None, math.nan])
    ).select("symbol", "open", "close")
    report_df = null_counts(prices_df, ["symbol", "close"]).withColumn(
        "table_name", F.lit("bars")
    )
    expected = [("close", 1, False), ("open", 3, True), ("symbol", 0, True)]
    assert values(report_df, "column_name", "null_rows", "passed") == expected
    with pytest.raises(DataQualityError, match="bars.close"):
        checks.enforce_null_checks(report_df)


def test_staged_data_is_written_under_scratch_root_and_cleaned_up(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staged_df.count() == 3 and staging_dir.parent == Path(
            urlparse(scratch.get_scratch_root(spark)).path
        )
    assert not staging_dir.exists() and staging_dir.parent.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)
