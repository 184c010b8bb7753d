"""Date intervals, the unit in which history is loaded, staged and published."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_day(bound: date | datetime | str) -> date:
    """Convert a date, datetime or ISO string to a date, using UTC for timezone-aware values."""
    if isinstance(bound, str):
        bound = datetime.fromisoformat(bound.strip())
    if isinstance(bound, datetime):
        return (bound.astimezone(timezone.utc) if bound.tzinfo else bound).date()
    return bound


@dataclass(frozen=True)
class Interval:
    """An inclusive date range from `start` to `end`, empty if `start` is after `end`.

    The bounds may be any type that `to_day` accepts, so scheduler values can be passed directly.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", to_day(self.start))
        object.__setattr__(self, "end", to_day(self.end))

    def __str__(self) -> str:
        return f"{self.start} through {self.end}"

    @classmethod
    def ending(cls, end: date, days_back: int) -> Interval:
        """Create the interval that starts `days_back` calendar days before `end`."""
        return cls(end - timedelta(days=days_back), end)

    def days(self) -> list[date]:
        return [
            self.start + timedelta(days=n)
            for n in range((self.end - self.start).days + 1)
        ]

    def holds(self, day: Column) -> Column:
        """Check whether `day` is in the interval, in a form that supports predicate pushdown."""
        return day.between(F.expr(f"DATE '{self.start}'"), F.expr(f"DATE '{self.end}'"))

    def holds_text(self, text: Column) -> Column:
        """Check whether untrimmed, unparsed `text` sorts between the ISO bounds; false for null."""
        return F.coalesce(
            text.between(self.start.isoformat(), self.end.isoformat()), F.lit(False)
        )
