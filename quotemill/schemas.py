"""Input schemas, and the schema, key and partitioning of every output table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
TIME = TimestampNTZType()
TEXT = StringType()
DOUBLE = DoubleType()
BIGINT = LongType()
INT = IntegerType()

BAR_KEY = ("symbol", "trade_date")
PRICE_MEASURES = ("open", "high", "low", "close", "adj_close")
MEASURES = (*PRICE_MEASURES, "volume")
# Change detection columns: a bar counts as corrected when one of these changes.
CHECKED_MEASURES = ("close", "volume")

BAR_COLUMNS = {
    "trade_date": DATE,
    "symbol": TEXT,
    **dict.fromkeys(PRICE_MEASURES, DOUBLE),
    "volume": BIGINT,
}

# Boundary partitions. Earlier and later dates are clamped to these months.
FIRST_MONTH, LAST_MONTH = 197001, 209912


def columns(**types: DataType) -> StructType:
    """Build a schema from column names and data types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning of a table into ``<name>=<value>`` directories by an integer SQL expression.

    Every task writes one file to each partition it has rows for. When a write spans many partitions, ``gather``
    rebalances the rows by partition first to avoid small files.
    """

    name: str
    expression: str
    gather: bool = False

    def may_hold(self, value: int, start: date | None, end: date | None) -> bool:
        """Return whether a partition can contain rows dated from ``start`` through ``end``."""
        start_month, end_month = (
            day.year * 100 + day.month for day in (start or date.min, end or date.max)
        )
        return self.name != "month" or min(start_month, LAST_MONTH) <= value <= max(
            end_month, FIRST_MONTH
        )


def partition_by_month(column: str, bounded: bool = True) -> PartitionSpec:
    """Partition by month, e.g. ``month=202509``. If ``bounded``, clamp out-of-range dates to the boundary months."""
    month_expr = f"year({column}) * 100 + month({column})"
    return PartitionSpec(
        "month",
        (
            f"least(greatest({month_expr}, {FIRST_MONTH}), {LAST_MONTH})"
            if bounded
            else month_expr
        ),
        gather=True,
    )


def partition_by_day(column: str) -> PartitionSpec:
    """Partition by day, e.g. ``day=20250930``."""
    return PartitionSpec(
        "day", f"year({column}) * 10000 + month({column}) * 100 + day({column})"
    )


def bucket_by_symbol(num_buckets: int) -> PartitionSpec:
    """Hash-partition by symbol into a fixed number of buckets, keeping each series in one bucket."""
    return PartitionSpec(
        "bucket", f"pmod(hash(symbol), {num_buckets})", gather=num_buckets > 16
    )


@dataclass(frozen=True)
class TableSpec:
    """Definition of an output table. Files are sorted by ``key``, and nulls in ``required`` columns are rejected.

    ``layout`` is the default partitioning, used until the table is rewritten with a different one.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    layout: PartitionSpec | None = None

    @property
    def dated_by(self) -> str | None:
        """The date column of the key, if it has one."""
        return next(
            (name for name in self.key if self.schema[name].dataType == DATE), None
        )


# Input schemas

QUOTE_FEED = columns(
    delivery_id=BIGINT,
    seq=BIGINT,
    fetched_at=TIME,
    symbol=TEXT,
    ts=TEXT,
    **dict.fromkeys(MEASURES, TEXT),
)
QUOTE_FILES = columns(
    file_id=BIGINT, fetched_at=TIME, symbols=ArrayType(TEXT), body=TEXT
)
MODEL_OUTPUT = columns(
    run_id=BIGINT, trained_at=TIME, horizon_d=INT, series=TEXT, ts=TIME, forecast=DOUBLE
)
WATCHLIST = columns(symbol=TEXT)
USER_SETTINGS = columns(
    setting_id=BIGINT,
    stock_symbols=TEXT,
    lookback_days=TEXT,
    forecast_horizon_days=TEXT,
)

# Daily run tables

PRICES = TableSpec(
    "raw/stock_prices",
    columns(**BAR_COLUMNS, load_ts=TIME),
    key=BAR_KEY,
    required=BAR_KEY,
    layout=partition_by_month("trade_date"),
)
HISTORY = TableSpec(
    "snapshots/stock_snapshot",
    columns(
        **BAR_COLUMNS,
        load_ts=TIME,
        row_key=TEXT,
        version_id=TEXT,
        valid_from=TIME,
        valid_to=TIME,
    ),
    key=(*BAR_KEY, "valid_from"),
    required=(*BAR_KEY, "row_key", "version_id", "valid_from"),
    layout=partition_by_month("trade_date"),
)
INDICATORS = TableSpec(
    "analytics/stock_analytics",
    columns(
        trade_date=DATE,
        symbol=TEXT,
        close=DOUBLE,
        ma_20=DOUBLE,
        price_momentum=DOUBLE,
        rsi_14=DOUBLE,
        load_ts=TIME,
    ),
    key=BAR_KEY,
    required=("trade_date", "symbol", "ma_20", "rsi_14"),
    layout=partition_by_month("trade_date"),
)
MODELS = TableSpec(
    "model/price_models",
    columns(
        symbol=TEXT,
        status=TEXT,
        method=TEXT,
        bars=BIGINT,
        last_date=DATE,
        level=DOUBLE,
        trend=DOUBLE,
        phi=DOUBLE,
    ),
    key=("symbol",),
)
FORECASTS = TableSpec(
    "model/forecasts",
    columns(
        symbol=TEXT,
        ts=DATE,
        predicted_close=DOUBLE,
        model_name=TEXT,
        trained_at=TIME,
        horizon_d=INT,
        load_ts=TIME,
    ),
    key=("symbol", "ts", "model_name"),
    required=(
        "symbol",
        "ts",
        "predicted_close",
        "model_name",
        "trained_at",
        "horizon_d",
    ),
    layout=partition_by_month("ts"),
)
FINAL = TableSpec(
    "analytics/final_prices_forecast",
    columns(
        symbol=TEXT, ts=DATE, close=DOUBLE, source=TEXT, model_name=TEXT, load_ts=TIME
    ),
    key=("symbol", "ts", "source", "model_name"),
    required=("symbol", "ts", "source"),
)

# Staging and auxiliary tables

FILE_BARS = TableSpec(
    "staging/file_bars",
    columns(file_id=BIGINT, **BAR_COLUMNS),
    key=("file_id", *BAR_KEY),
)
BASKET_PRICES = TableSpec(
    "raw/basket_prices",
    columns(**BAR_COLUMNS, frame_id=BIGINT),
    key=BAR_KEY,
    required=BAR_KEY,
)
ACCEPTED_OUTPUT = TableSpec(
    "staging/model_output", MODEL_OUTPUT, required=("series", "ts", "forecast")
)
QUARANTINE = TableSpec(
    "raw/quarantine",
    columns(
        delivery_id=BIGINT, seq=BIGINT, symbol=TEXT, ts=TEXT, close=TEXT, reason=TEXT
    ),
    key=("delivery_id", "seq"),
)
REBUILT_HISTORY = TableSpec(
    "snapshots/rebuilt_history",
    columns(
        symbol=TEXT,
        trade_date=DATE,
        version_no=INT,
        delivery_id=BIGINT,
        close=DOUBLE,
        volume=BIGINT,
        valid_from=TIME,
        valid_to=TIME,
    ),
    key=(*BAR_KEY, "version_no"),
)

# Persisted models

TREND_MODELS = TableSpec(
    "model/trend_models",
    columns(
        symbol=TEXT,
        status=TEXT,
        bars=BIGINT,
        last_date=DATE,
        slope=DOUBLE,
        intercept=DOUBLE,
    ),
    key=("symbol",),
)
ROBUST_MODELS = TableSpec(
    "model/robust_trend_models",
    columns(symbol=TEXT, bars=BIGINT, slope=DOUBLE, intercept=DOUBLE, mae=DOUBLE),
    key=("symbol",),
)
HOLT_PARAMETERS = TableSpec(
    "model/holt_parameters",
    columns(symbol=TEXT, alpha=DOUBLE, beta=DOUBLE, phi=DOUBLE, rmse=DOUBLE),
    key=("symbol",),
)
_WEIGHTS = columns(term=TEXT, weight=DOUBLE)
NEXT_CLOSE_MODEL = TableSpec("model/next_close", _WEIGHTS, key=("term",))
DIRECTION_MODEL = TableSpec("model/direction", _WEIGHTS, key=("term",))
INTERVAL_MODEL = TableSpec("model/intervals", _WEIGHTS, key=("term",))
