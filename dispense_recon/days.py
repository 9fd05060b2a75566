"""Sets of calendar days that turn into filters which reach the scan."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Days:
    """A set of days, held as ordered inclusive spans. An open span runs to the calendar's end."""

    spans: tuple[tuple[date, date], ...]

    @classmethod
    def spanning(cls, spans: Iterable[tuple[date, date]]) -> Days:
        """The days in any of the inclusive spans, which may overlap."""
        merged: list[tuple[date, date]] = []
        for first, last in sorted(spans):
            if merged and first <= _shift(merged[-1][1], 1):
                merged[-1] = (merged[-1][0], max(merged[-1][1], last))
            else:
                merged.append((first, last))
        return cls(tuple(merged))

    @classmethod
    def of(cls, days: Iterable[date]) -> Days:
        """Exactly the given days."""
        return cls.spanning((day, day) for day in days)

    @classmethod
    def between(cls, first: date | None = None, last: date | None = None) -> Days:
        """The days from `first` to `last` inclusive; an end left out is open."""
        first, last = first or date.min, last or date.max
        if first > last:
            raise ValueError(f"the first day {first} lies after the last day {last}")
        return cls(((first, last),))

    @classmethod
    def found_in(cls, rows: DataFrame, day: Column | str) -> Days:
        """The days that occur in a date column. Runs a job whose result the calendar bounds."""
        return cls.of(
            found for (found,) in rows.select(day).distinct().collect() if found
        )

    @property
    def ends(self) -> tuple[date, date]:
        """The first and the last day. Without any day, the first lies after the last."""
        return (self.spans[0][0], self.spans[-1][1]) if self else (date.max, date.min)

    def widened(self, before: int, after: int | None) -> Days:
        """These days and their neighbours; `after=None` adds every later day."""
        return Days.spanning(
            (_shift(first, -before), date.max if after is None else _shift(last, after))
            for first, last in self.spans
        )

    def meets(self, first: date, last: date) -> bool:
        """Whether any day from `first` to `last` inclusive is one of these."""
        return any(start <= last and first <= end for start, end in self.spans)

    def has_date(self, column: str) -> Column:
        """Whether the named date column holds one of these days."""
        return self._within(column, "DATE")

    def has_time(self, column: str) -> Column:
        """Whether the named timestamp column falls on one of these days."""
        return self._within(column, "TIMESTAMP_NTZ")

    def _within(self, column: str, literal_type: str) -> Column:
        alternatives = []
        for first, last in self.spans:
            bounds = []
            if first > date.min:
                bounds.append(f"{column} >= {literal_type}'{first}'")
            if last < date.max:
                bounds.append(f"{column} < {literal_type}'{_shift(last, 1)}'")
            alternatives.append(" AND ".join(bounds) or f"{column} IS NOT NULL")
        return F.expr(" OR ".join(alternatives) or "false")

    def __contains__(self, day: date) -> bool:
        return any(first <= day <= last for first, last in self.spans)

    def __bool__(self) -> bool:
        return bool(self.spans)

    def __or__(self, other: Days) -> Days:
        return Days.spanning(self.spans + other.spans)

    def __le__(self, other: Days) -> bool:
        return self | other == other


def _shift(day: date, days: int) -> date:
    """Move a day, but no further than the ends of the calendar."""
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


ALL_DAYS = Days.between()
