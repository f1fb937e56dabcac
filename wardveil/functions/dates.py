"""Date arithmetic that does not depend on the session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardveil.functions import ColumnOrName, as_column


def as_timestamp_ntz(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def subtract_days(value: ColumnOrName, days: Column) -> Column:
    """Subtract whole days from a date or timestamp, preserving its type and time of day."""
    return as_column(value) - days.cast("interval day")


@dataclass(frozen=True)
class Period:
    """A date range of ``days`` whole days ending on ``last_day``, inclusive."""

    last_day: date
    days: int

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a period has at least one day, not {self.days}")

    @property
    def first_day(self) -> date:
        return self.last_day - timedelta(days=self.days - 1)

    def shifted(self, periods: int) -> "Period":
        """Return this period shifted by ``periods`` times its length; -1 is the previous period."""
        return Period(self.last_day + timedelta(days=self.days * periods), self.days)

    def contains(self, timestamp: ColumnOrName) -> Column:
        """Return a plain range predicate for this period, which scans can use for data skipping."""
        value = as_column(timestamp)
        end = self.last_day + timedelta(days=1)
        return (value >= as_timestamp_ntz(self.first_day)) & (
            value < as_timestamp_ntz(end)
        )
