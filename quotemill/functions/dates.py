"""Date and ``timestamp_ntz`` expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_trade_date(text: Column) -> Column:
    """Parse the leading ``yyyy-MM-dd`` of a timestamp string, returning null if it is not a valid date.

    The date is already local to the exchange, so the trailing time and zone must not shift it.
    """
    return F.when(text.rlike(_ISO_DATE), F.substring(text, 1, 10).try_cast("date"))


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000, which can appear in a bad feed."""
    return F.lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the local time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds without time zone conversion."""
    seconds = (timestamp - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert through the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def lookback_bounds(as_of: date, days: Column) -> tuple[Column, Column]:
    """Return the inclusive start date and exclusive end date of the lookback window."""
    return F.date_sub(F.lit(as_of), days), F.lit(as_of)


def row_key(symbol: Column, trade_date: Column) -> Column:
    """Build a bar's ``<symbol>-<trade_date>`` key, which is null if either part is null."""
    return F.concat(symbol, F.lit("-"), trade_date.cast("string"))
