"""Date and TIMESTAMP_NTZ utilities. All are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import add_months, expr, trunc


@dataclass(frozen=True)
class Period:
    """A date range from `first_day` to `last_day`, inclusive."""

    first_day: date = date.min
    last_day: date = date.max

    @classmethod
    def before(cls, day: date) -> Period:
        return cls(last_day=day - timedelta(days=1))

    @classmethod
    def starting(cls, day: date, days: int) -> Period:
        return cls(day, day + timedelta(days=days - 1))

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def month_starts(self) -> list[date]:
        first, last = (
            12 * day.year + day.month - 1 for day in (self.first_day, self.last_day)
        )
        return [
            date(index // 12, index % 12 + 1, 1) for index in range(first, last + 1)
        ]

    def contains(self, timestamp_col: str) -> Column:
        """Return a timestamp range predicate that can be pushed down to a Parquet scan."""
        return expr(
            f"{timestamp_col} >= TIMESTAMP_NTZ '{self.first_day} 00:00:00'"
            f" AND {timestamp_col} <= TIMESTAMP_NTZ '{self.last_day} 23:59:59.999999'"
        )


def is_in_days(date_col: str, days: Iterable[date | str]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{date_col} IN ({date_literals})" if date_literals else "false")


def month_start(date_col: str | Column) -> Column:
    return trunc(date_col, "month")


def month_number(date_col: str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return expr(f"12 * year({date_col}) + month({date_col}) - 1")


def month_from_number(month_number_col: str | Column) -> Column:
    """Convert a `month_number` to the first day of that month."""
    return add_months(expr("DATE '0000-01-01'"), month_number_col)


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    return expr(
        f"CAST(CAST({timestamp_col} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp_col}))"
    )


def epoch_minute(timestamp_col: str) -> Column:
    """Return the number of whole minutes since the Unix epoch."""
    return expr(
        f"1440L * unix_date(CAST({timestamp_col} AS DATE))"
        f" + 60 * hour({timestamp_col}) + minute({timestamp_col})"
    )
