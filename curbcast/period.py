"""Wall-clock time intervals, such as a file's month, a panel's span or a holdout week."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column

from curbcast.functions.times import wall_clock

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DAY_HOURS = 24
WEEK_HOURS = 168


@dataclass(frozen=True)
class Period:
    """A half-open time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError("a period is wall-clock time and takes no time zone")
        if self.end < self.start:
            raise ValueError(
                f"period ends at {self.end}, before its start at {self.start}"
            )

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(
            datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
        )

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> Period:
        """Create a period of whole days from ``first_day`` through ``last_day``, inclusive."""
        return cls(
            datetime.combine(first_day, time()),
            datetime.combine(last_day, time()) + DAY,
        )

    @classmethod
    def empty(cls) -> Period:
        return cls(datetime(1970, 1, 1), datetime(1970, 1, 1))

    @property
    def hours(self) -> int:
        return (self.end - self.start) // HOUR

    @property
    def last_hour(self) -> datetime:
        return self.end - HOUR

    @property
    def days(self) -> list[date]:
        """The dates in the period, which must start and end at midnight."""
        if self.start.time() != time() or self.end.time() != time():
            raise ValueError(f"{self} does not consist of whole days")
        return [
            self.start.date() + offset * DAY
            for offset in range((self.end - self.start).days)
        ]

    def contains(self, timestamp: Column) -> Column:
        """Return a range predicate on ``timestamp``, with literal bounds for Parquet pushdown."""
        return (timestamp >= wall_clock(self.start)) & (
            timestamp < wall_clock(self.end)
        )

    def overlaps(self, other: Period) -> bool:
        return max(self.start, other.start) < min(self.end, other.end)

    def last(self, hours: int) -> Period:
        """Return the final ``hours`` hours, or the whole period if it is shorter."""
        return Period(max(self.start, self.end - hours * HOUR), self.end)

    def following(self, hours: int) -> Period:
        return Period(self.end, self.end + hours * HOUR)

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"
