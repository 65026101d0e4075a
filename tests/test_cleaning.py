"""Tests for reshaping and cleaning against hand-computed results. The malformed values are synthetic."""

import pytest

from quotemill import schemas
from quotemill.operators import cleaning, reshaping
from quotemill.operators.watchlists import filter_by_watchlist, create_watchlist
from quotemill.plans import ingest
from quotemill.sources.inputs import FORMATS, Inputs, scan_table
from tests.support import (
    assert_same_rows,
    day,
    create_input_df,
    make_quote,
    make_price_rows,
    values,
)

RAW_COLUMNS = [
    "ts",
    "AAA_Close",
    "AAA_Adj Close",
    "AAA_Volume",
    "BRK.B_Close",
    "BRK.B_Adj_Close",
    "BRK.B_Volume",
]
RAW_ROWS = [
    ("2024-01-02 23:30:00-05:00", "10", "9.5", "100", "20", None, "200"),
    ("2024-01-03 00:00:00-05:00", "11", None, "x", None, None, "210"),
    ("2024-01-03 00:00:00-05:00", "12", "11.5", "120", "21", None, "220"),
    ("bad", "13", "12.5", "130", "22", "21.5", "230"),
    ("2024-01-04 00:00:00-05:00", "oops", "13.5", "140", "23", None, "240.0"),
]
RAW_SYMBOLS = [" aaa ", "brk.b", "CCC", "AAA"]
EXPECTED_BARS = [
    ("AAA", day(2), None, 10.0, 9.5, 100),
    ("AAA", day(3), None, 11.0, None, None),
    ("BRK.B", day(2), None, 20.0, 20.0, 200),
    ("BRK.B", day(3), None, 21.0, 21.0, 220),
    ("BRK.B", day(4), None, 23.0, 23.0, 240),
]


def collect_bar_values(bars_df):
    return values(
        bars_df, "symbol", "trade_date", "open", "close", "adj_close", "volume"
    )


@pytest.fixture
def messy(spark):
    rows = [(1, seq, *row) for seq, row in enumerate(RAW_ROWS)]
    return spark.createDataFrame(rows, ["frame_id", "seq", *RAW_COLUMNS])


def test_cleans_wide_quotes(messy):
    assert (
        collect_bar_values(ingest.clean_wide_quotes(messy, RAW_SYMBOLS))
        == EXPECTED_BARS
    )


@pytest.mark.parametrize("lines_per_piece", [1, 2, 100])
def test_cleans_csv_quotes_regardless_of_chunk_size(spark, lines_per_piece):
    body = "\r\n".join(
        ",".join(cell or "" for cell in row) for row in [RAW_COLUMNS, *RAW_ROWS]
    )
    files_df = create_input_df(
        spark,
        "quote_files",
        [{"file_id": 1, "symbols": RAW_SYMBOLS, "body": body}, {"file_id": 2}],
    )
    quotes_df = reshaping.files_to_long(files_df, lines_per_piece)
    assert (
        collect_bar_values(cleaning.clean_quotes(quotes_df, per_delivery=True))
        == EXPECTED_BARS
    )


@pytest.mark.parametrize("symbols", [[], [" "], ["CCC"]])
def test_no_matching_symbols_returns_empty_df_with_full_schema(messy, symbols):
    bars_df = ingest.clean_wide_quotes(messy, symbols)
    assert (
        bars_df.isEmpty()
        and bars_df.dtypes == ingest.clean_wide_quotes(messy, ["AAA"]).dtypes
    )


def test_unprefixed_columns_require_single_symbol(spark):
    wide_df = spark.createDataFrame(
        [(1, 1, day(2), 10.0, 2**60 + 1)], ["frame_id", "seq", "ts", "Close", "Volume"]
    )
    assert collect_bar_values(ingest.clean_wide_quotes(wide_df, ["AAA"])) == [
        ("AAA", day(2), None, 10.0, 10.0, 2**60 + 1)
    ]
    assert ingest.clean_wide_quotes(wide_df, ["AAA", "BBB"]).isEmpty()


def test_handles_mixed_column_types_across_symbols(spark):
    rows = [(1, 1, day(2), 10.5, "N/A"), (1, 2, day(3), 11.0, "7")]
    wide_df = spark.createDataFrame(
        rows, ["frame_id", "seq", "ts", "AAA_Close", "BBB_Close"]
    )
    assert values(
        ingest.clean_wide_quotes(wide_df, ["AAA", "BBB"]), "symbol", "close"
    ) == [("AAA", 10.5), ("AAA", 11), ("BBB", 7)]


def test_dedup_keeps_first_valid_row_of_latest_delivery(spark):
    rows = [
        make_quote(1, 1, "AAA", day(2), "10", volume="100"),
        make_quote(2, 1, "aaa", day(2), "N/A", volume="1"),
        make_quote(2, 2, " AAA", day(2), "11"),
        make_quote(2, 2, " AAA", day(2), "11"),
        make_quote(2, 3, "AAA", day(2), "12", volume="3"),
        make_quote(3, 1, "AAA", day(2), None),
    ]
    assert values(
        cleaning.clean_quotes(create_input_df(spark, "quote_feed", rows)),
        "close",
        "volume",
    ) == [(11.0, None)]


def test_adj_close_falls_back_to_close_only_when_missing_from_delivery(spark):
    rows = [
        make_quote(1, 1, "NONE", day(2), "10", adj_close="NaN"),
        make_quote(1, 2, "NONE", "bad", "10", adj_close="9"),
        make_quote(1, 3, "JUNK", day(2), "10", adj_close="N/A"),
        make_quote(1, 4, "SOME", day(2), "10"),
        make_quote(1, 5, "SOME", day(3), None, adj_close="9"),
        make_quote(2, 1, "SOME", day(4), "12"),
    ]
    bars_df = cleaning.clean_quotes(create_input_df(spark, "quote_feed", rows))
    expected = [
        ("JUNK", day(2), None),
        ("NONE", day(2), 10.0),
        ("SOME", day(2), None),
        ("SOME", day(4), 12.0),
    ]
    assert values(bars_df, "symbol", "trade_date", "adj_close") == expected


def test_date_range_end_is_exclusive(spark):
    parsed_df = cleaning.parse_quotes(
        create_input_df(
            spark,
            "quote_feed",
            [make_quote(1, n, "AAA", day(n), "1") for n in (2, 3, 9, 10)],
        )
    )
    assert values(cleaning.filter_date_range(parsed_df, day(3), day(10)), "seq") == [
        (3,),
        (9,),
    ]


@pytest.mark.parametrize(
    ("symbols", "kept"),
    [(["aaa", "AAA "], 2), ('["aaa"]', 2), ("aaa,bbb", 3), ([], 0), ("", 0)],
)
def test_watchlist_filter_does_not_duplicate_rows(spark, symbols, kept):
    prices_df = create_input_df(
        spark,
        "stock_prices",
        make_price_rows("AAA", [1.0, 2.0])
        + make_price_rows("BBB", [3.0])
        + make_price_rows("", [4.0]),
    )
    filtered_df = filter_by_watchlist(prices_df, create_watchlist(spark, symbols))
    assert (filtered_df.count(), filtered_df.columns) == (kept, prices_df.columns)


@pytest.mark.parametrize("file_format", FORMATS)
def test_valid_quotes_match_across_file_formats(
    spark, awkward_dir, tmp_path, file_format
):
    feed_df = Inputs(spark, awkward_dir).quote_feed()
    path = str(tmp_path / "landed")
    if file_format == "csv":
        feed_df = feed_df.filter("not concat_ws('', *) rlike '[\\r\\n]'")
    write_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    feed_df.write.save(
        path, FORMATS[file_format]["format"], header=True, **write_options
    )
    reloaded_df = scan_table(spark, path, schemas.QUOTE_FEED, file_format)
    assert_same_rows(
        values(cleaning.valid_quotes(reloaded_df)),
        values(cleaning.valid_quotes(feed_df)),
    )
