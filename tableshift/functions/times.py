"""Helpers for ``TIMESTAMP_NTZ`` values and the half-open ranges that partition a table by time."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    day,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    when,
)


def timestamp_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal, independent of the session and system time zones."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def hour_start(time: Column | str) -> Column:
    """Truncate to the hour. ``date_trunc`` would convert through the session time zone."""
    parts = (F.year(time), month(time), day(time), hour(time))
    return make_timestamp_ntz(*parts, lit(0), lit(0))


@dataclass(frozen=True)
class Period:
    """A labelled half-open time range ``[start, end)``, unbounded if ``end`` is None."""

    label: str
    start: datetime
    end: datetime | None = None

    def holds(self, time: Column) -> Column:
        """Return a predicate for ``time`` being in range that supports Parquet filter pushdown."""
        lower_bound = time >= timestamp_literal(self.start)
        return (
            lower_bound
            if self.end is None
            else lower_bound & (time < timestamp_literal(self.end))
        )

    def overlaps(self, start: datetime, end: datetime) -> bool:
        """Return whether this period overlaps ``[start, end)``."""
        return self.start < end and (self.end is None or start < self.end)


Periods = tuple[Period, ...]


def parse_periods(text: str) -> Periods:
    """Parse ``LABEL=START/END,...`` with ISO dates or timestamps. The last end is optional."""
    periods = []
    for entry in text.split(","):
        label, _, bounds = entry.partition("=")
        start, _, end = bounds.partition("/")
        end_time = datetime.fromisoformat(end) if end else None
        periods.append(Period(label, datetime.fromisoformat(start), end_time))
    return tuple(periods)


def format_periods(periods: Periods) -> str:
    """Serialize periods to the format accepted by ``parse_periods``."""
    return ",".join(
        f"{period.label}={period.start}/{period.end or ''}" for period in periods
    )


def require_disjoint(periods: Periods) -> None:
    """Raise ``ValueError`` if periods are empty, overlap, are out of order or share a label."""
    if len({period.label for period in periods}) < max(len(periods), 1):
        raise ValueError("there must be periods, each with a label of its own")
    if any(period.end and period.end <= period.start for period in periods):
        raise ValueError("a period must end after it starts")
    for earlier, later in pairwise(periods):
        if earlier.end is None or later.start < earlier.end:
            raise ValueError(
                f"the period {earlier.label} overlaps or follows {later.label}"
            )


def yearly_periods(first_year: int, last_year: int, later: str) -> Periods:
    """Build one period per calendar year, followed by an open-ended period labelled ``later``."""
    years = [
        Period(str(year), datetime(year, 1, 1), datetime(year + 1, 1, 1))
        for year in range(first_year, last_year + 1)
    ]
    return (*years, Period(later, datetime(last_year + 1, 1, 1)))


def within(time: Column, periods: Sequence[Period]) -> Column:
    """Return whether ``time`` falls in any of the sorted periods."""
    return reduce(
        or_, (span.holds(time) for span in _merge_adjacent_periods(periods)), lit(False)
    )


def covers_range(periods: Sequence[Period], start: datetime, end: datetime) -> bool:
    """Return whether the sorted periods cover ``[start, end)`` without gaps."""
    return any(
        span.start <= start and end <= (span.end or end)
        for span in _merge_adjacent_periods(periods)
    )


def period_of(time: Column, periods: Sequence[Period]) -> Column:
    """Return the label of the period containing ``time``, or null if there is none."""
    return coalesce(*[when(period.holds(time), period.label) for period in periods])


def _merge_adjacent_periods(periods: Sequence[Period]) -> list[Period]:
    """Merge contiguous periods into single ranges."""
    merged: list[Period] = []
    for period in periods:
        if merged and merged[-1].end == period.start:
            merged[-1] = replace(merged[-1], end=period.end)
        else:
            merged.append(period)
    return merged
