"""Date and time helpers. All timestamps are ``timestamp_ntz`` in UTC, so no result depends on the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, least, lit, sequence, when

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

DateLike = date | str


def as_date(value: DateLike | None = None) -> date:
    """Convert a date, datetime or ISO string to a date. Defaults to today in UTC."""
    if value is None:
        value = datetime.now(timezone.utc)
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    return value.date() if isinstance(value, datetime) else value


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The range ends on {self.last}, before it starts on {self.first}."
            )

    @classmethod
    def of(
        cls, first: DateLike | None = None, last: DateLike | None = None
    ) -> DayRange:
        """Create a range. ``first`` defaults to today and ``last`` defaults to ``first``."""
        start = as_date(first)
        return cls(start, as_date(last or start))

    def dates(self) -> list[date]:
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def reaching_back(self, lookback_days: int) -> DayRange:
        return DayRange(self.first - timedelta(lookback_days), self.last)

    def holds_time(self, column: str) -> Column:
        return (col(column) >= midnight_literal(self.first)) & is_before_day(
            column, self.last + timedelta(1)
        )

    def holds_day(self, column: str) -> Column:
        return expr(f"{column} BETWEEN DATE '{self.first}' AND DATE '{self.last}'")

    def days_between(self, start: Column, end: Column) -> Column:
        """Return an array of the dates from ``start`` to ``end`` clipped to this range, or null if there are none."""
        clipped_start = greatest(start, date_literal(self.first))
        clipped_end = least(end, date_literal(self.last))
        return when(clipped_start <= clipped_end, sequence(clipped_start, clipped_end))

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one row per day in the column ``dt``."""
        return spark.sql(
            f"SELECT explode(sequence(DATE '{self.first}', DATE '{self.last}')) AS dt"
        )


def date_literal(value: DateLike) -> Column:
    return expr(f"DATE '{as_date(value)}'")


def midnight_literal(value: DateLike) -> Column:
    return expr(f"TIMESTAMP_NTZ '{as_date(value)} 00:00:00'")


def is_before_day(column: str, day: DateLike) -> Column:
    """Check whether a timestamp is before the start of the given day."""
    return col(column) < midnight_literal(day)


def time_range_predicates(column: str, boundaries: Iterable[DateLike]) -> list[Column]:
    """Return a predicate per interval: before, between and from the ``boundaries``, which may be dates or timestamps."""
    before_boundary = [
        col(column) < expr(f"TIMESTAMP_NTZ '{boundary}'") for boundary in boundaries
    ]
    return [
        ~previous & current
        for previous, current in pairwise([lit(False), *before_boundary, lit(True)])
    ]


def is_on_days(column: str, days: Iterable[date]) -> Column:
    """Check whether a date is one of the given days."""
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{column} IN ({literals})" if literals else "false")


def utc_now() -> Column:
    return expr(f"TIMESTAMP_NTZ '{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S.%f}'")


def as_utc(column: str) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return from_micros(f"unix_micros({column})")


def from_micros(column: str) -> Column:
    return expr(f"{EPOCH} + {column} * INTERVAL '0.000001' SECOND")


def week_start(column: str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return expr(f"date_sub(CAST({column} AS date), weekday({column}))")


def month_key(column: str) -> Column:
    """Return the month as a ``yyyyMM`` integer, such as 202407."""
    return expr(f"year({column}) * 100 + month({column})")


def first_snapshot_date(column: str) -> Column:
    """Return the first date whose 23:59:59.000000 cutoff is at or after a timestamp, so 23:59:59.5 gives the next day."""
    return expr(f"CAST({column} + INTERVAL '0.999999' SECOND AS date)")


def period_number(column: str, period_seconds: int) -> Column:
    """Return the index of a timestamp's tumbling window since the epoch. ``period_seconds`` must divide a day evenly."""
    date_part = f"CAST({column} AS date)"
    second_of_day = f"CAST({column} - CAST({date_part} AS timestamp_ntz) AS bigint)"
    return expr(
        f"unix_date({date_part}) * {86400 // period_seconds}L + {second_of_day} DIV {period_seconds}"
    )


def period_start(column: str, period_seconds: int) -> Column:
    """Return the start timestamp of the tumbling window with the given index."""
    return expr(f"{EPOCH} + {column} * INTERVAL '{period_seconds}' SECOND")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in decimal seconds."""
    return expr(f"CAST({end} - {start} AS decimal(18, 6))")


def micros_between(start: str, end: str) -> Column:
    return (seconds_between(start, end) * 1_000_000).cast("bigint")
