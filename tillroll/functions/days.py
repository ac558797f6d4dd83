"""Days and day ranges: the unit every daily job works on.

A run is labelled with a logical date and processes the target day before it. A range of
target days is inclusive at both ends, so a daily run and a backfill share one code path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LAG_DAYS = 1


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def target_day(logical_date: dt.date | str, lag_days: int = LAG_DAYS) -> dt.date:
    """The day a run labelled ``logical_date`` processes: ``lag_days`` before it."""
    return as_date(logical_date) - dt.timedelta(days=lag_days)


def midnight(day: dt.date) -> Column:
    """A ``timestamp_ntz`` literal at the start of ``day`` (wall time, no zone)."""
    return F.lit(day).cast("timestamp_ntz")


def wall_time(moment: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a naive ``datetime``, read as wall time whatever the
    session or process time zone (built from text, never through a zoned timestamp)."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Calendar day of a wall-time timestamp."""
    return F.to_date(ts)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar days."""

    first: dt.date
    last: dt.date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(f"empty day range {self.first}..{self.last}")

    @staticmethod
    def of(first: dt.date | str, last: dt.date | str | None = None) -> "DayRange":
        first = as_date(first)
        return DayRange(first, as_date(last) if last is not None else first)

    @staticmethod
    def for_logical_date(logical_date: dt.date | str, lag_days: int = LAG_DAYS) -> "DayRange":
        return DayRange.of(target_day(logical_date, lag_days))

    def covers_time(self, ts: Column | str) -> Column:
        """Half-open timestamp range ``[first 00:00, last + 1 00:00)``; pushed down to scans."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        return (ts >= midnight(self.first)) & (ts < midnight(self.last + dt.timedelta(days=1)))

    def covers_day(self, day: Column | str) -> Column:
        day = F.col(day) if isinstance(day, str) else day
        return day.between(F.lit(self.first), F.lit(self.last))

    def days(self) -> list[dt.date]:
        return [self.first + dt.timedelta(days=i) for i in range((self.last - self.first).days + 1)]

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __contains__(self, day: dt.date) -> bool:
        return self.first <= day <= self.last


@dataclass(frozen=True)
class DaySet:
    """Single calendar days, in ascending order; at least one. Usable wherever a ``DayRange`` is."""

    members: tuple[dt.date, ...]

    @staticmethod
    def of(days: Iterable[dt.date | str]) -> "DaySet":
        found = tuple(sorted({as_date(day) for day in days}))
        if not found:
            raise ValueError("no days")
        return DaySet(found)

    @property
    def first(self) -> dt.date:
        return self.members[0]

    @property
    def last(self) -> dt.date:
        return self.members[-1]

    def covers_time(self, ts: Column | str) -> Column:
        """The time range from the first to the last day reaches the scan; the days in between are checked after it."""
        ts = F.col(ts) if isinstance(ts, str) else ts
        return DayRange(self.first, self.last).covers_time(ts) & self.covers_day(day_of(ts))

    def covers_day(self, day: Column | str) -> Column:
        day = F.col(day) if isinstance(day, str) else day
        return day.isin(list(self.members))

    def days(self) -> list[dt.date]:
        return list(self.members)

    def __len__(self) -> int:
        return len(self.members)

    def __contains__(self, day: dt.date) -> bool:
        return day in self.members
