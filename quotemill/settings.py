"""Run parameters and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

# Default run parameters.
DEFAULT_SYMBOLS = ("AAPL", "MSFT", "TSLA")
DEFAULT_LOOKBACK_DAYS = 365
DEFAULT_HORIZON_DAYS = 14
# Symbols requested from wide-format downloads.
DEFAULT_BASKET = ("ZUNDEX", "QORVAJ", "VELQOZ", "XANTUQ", "JUVROQ")


@dataclass(frozen=True)
class RunSettings:
    """The timestamp, lookback window and forecast horizon of a run.

    Jobs never read the system clock: every row a run writes is stamped with ``run_ts``, a naive UTC datetime.
    """

    run_ts: datetime
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    horizon_days: int = DEFAULT_HORIZON_DAYS

    def __post_init__(self) -> None:
        if self.run_ts.tzinfo is not None:
            raise ValueError("run_ts must be a UTC time without a zone")
        if self.lookback_days < 1:
            raise ValueError(
                f"the lookback must be at least 1 day, not {self.lookback_days}"
            )
        if self.horizon_days < 1:
            raise ValueError(
                f"the horizon must be at least 1 day, not {self.horizon_days}"
            )

    @property
    def as_of(self) -> date:
        """The run date. That day's bar is incomplete, so loads use it as an exclusive upper bound."""
        return self.run_ts.date()

    @property
    def start_date(self) -> date:
        """The first day of the lookback window."""
        return self.as_of - timedelta(days=self.lookback_days)


# Default for jobs called without settings. The fixed timestamp keeps their results reproducible.
PINNED_RUN = RunSettings(datetime(2025, 10, 1, 23, 0, 0))
