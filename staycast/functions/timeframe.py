"""Date helpers and lookback windows. All timestamps are timezone-naive (``timestamp_ntz``)."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = date(2025, 8, 25)
DEFAULT_LOOKBACK_DAYS = 90


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a timestamp literal independent of the session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def monthly_dates(end_date: date, count: int) -> list[date]:
    """Return ``count`` monthly dates through ``end_date``, clamped to month end in short months."""
    dates = []
    for months_back in reversed(range(count)):
        year, month = divmod(end_date.year * 12 + end_date.month - 1 - months_back, 12)
        dates.append(
            date(year, month + 1, min(end_date.day, monthrange(year, month + 1)[1]))
        )
    return dates


@dataclass(frozen=True)
class Lookback:
    """Lookback window for recent tickets, starting ``days`` before ``as_of`` with no end date."""

    as_of: date = DEFAULT_AS_OF
    days: int = DEFAULT_LOOKBACK_DAYS

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError(f"A lookback cannot be negative, got {self.days} days.")

    @property
    def cutoff(self) -> date:
        return self.as_of - timedelta(days=self.days)

    @property
    def column(self) -> str:
        """Name of the feature that counts recent tickets."""
        return f"tickets_last_{self.days}_days"

    def covers(self, timestamp_column: str) -> Column:
        """Check whether a timestamp is at or after the cutoff, including times after ``as_of``."""
        return F.col(timestamp_column) >= timestamp_literal(self.cutoff)


DEFAULT_LOOKBACK = Lookback()
