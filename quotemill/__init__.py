"""Daily market data on Spark: ingest quotes, track their history, compute indicators and forecast closing prices."""

from quotemill.session import build_session
from quotemill.settings import RunSettings

__all__ = ["RunSettings", "build_session"]
