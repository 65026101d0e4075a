"""Helpers for building small test inputs and comparing results."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill import schemas
from quotemill.schemas import BIGINT, DOUBLE, MEASURES, TEXT, TIME, columns

WIDE_MEASURES = {
    "zundex": MEASURES,
    "qorvaj": MEASURES,
    "velqoz": ("open", "high", "low", "close", "volume"),
    "xantuq": ("close", "adj_close", "volume"),
}
NESTED_SYMBOLS = ("zundex", "juvroq", "kwelzu")
_WIDE_COLUMNS = {
    f"{symbol}_{measure}": TEXT
    for symbol, measures in WIDE_MEASURES.items()
    for measure in measures
}
_NESTED_COLUMNS = dict.fromkeys(
    NESTED_SYMBOLS, columns(**dict.fromkeys(MEASURES, DOUBLE))
)

INPUT_SCHEMAS = {
    "quote_feed": schemas.QUOTE_FEED,
    "quote_files": schemas.QUOTE_FILES,
    "quotes_wide": columns(frame_id=BIGINT, seq=BIGINT, ts=TEXT, **_WIDE_COLUMNS),
    "quotes_nested": columns(frame_id=BIGINT, seq=BIGINT, ts=TIME, **_NESTED_COLUMNS),
    "stock_prices": schemas.PRICES.schema,
    "stock_snapshot": schemas.HISTORY.schema,
    "forecasts": schemas.FORECASTS.schema,
    "model_output": schemas.MODEL_OUTPUT,
    "watchlist": schemas.WATCHLIST,
    "run_settings": schemas.USER_SETTINGS,
}


def day(day_of_year):
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=day_of_year)


def make_price_rows(symbol, closes, first_day=1):
    """Build price rows with the given closing prices on consecutive days."""
    return [
        {"symbol": symbol, "trade_date": day(first_day + i), "close": close}
        for i, close in enumerate(closes)
    ]


def make_quote(delivery_id, seq, symbol, ts, close, **overrides):
    """Build a quote feed row."""
    base_fields = {
        "delivery_id": delivery_id,
        "seq": seq,
        "fetched_at": datetime(2024, 3, 1),
        "symbol": symbol,
    }
    return {**base_fields, "ts": ts and str(ts), "close": close, **overrides}


def build_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_input_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using the input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        build_arrow_table(INPUT_SCHEMAS[table_name], rows), INPUT_SCHEMAS[table_name]
    )


def write_inputs(input_dir, **tables):
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    Path(input_dir).mkdir(parents=True, exist_ok=True)
    for table_name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(table_name, ())),
            f"{input_dir}/{table_name}.parquet",
        )
    return str(input_dir)


def values(rows, *names):
    """Collect a DataFrame as sorted tuples, optionally selecting only the named columns."""
    return sorted(
        map(tuple, (rows.select(*names) if names else rows).collect()), key=_sort_key
    )


def run_sql(query, input_dir):
    """Run a DuckDB query over a directory of Parquet inputs and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df, query, input_dir):
    """Assert that column names, types and rows match the query within float tolerance. Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(query, input_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(
            zip(*[column.to_pylist() for column in table.columns])
            for table in (actual, expected)
        )
    )
    return actual.num_rows


def assert_same_rows(actual, expected, tolerance=1e-8):
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row):
    """Sort by non-float values first so that floating-point error does not change the row order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
