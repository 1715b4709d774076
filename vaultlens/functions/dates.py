"""Run clock and calendar-day arithmetic on wall-clock timestamps.

Vault times are ``TIMESTAMP_NTZ``: local wall-clock time with no zone. Ages are counted
in calendar days (midnights crossed), not 24-hour periods, so 23:59 to 00:01 the next day
is one day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_column(as_of: str | dt.datetime | None = None) -> Column:
    """The run timestamp as a ``TIMESTAMP_NTZ`` literal; the session's local time when
    ``as_of`` is None. It is one value for the whole run."""
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, dt.datetime):
        as_of = as_of.isoformat(sep=" ")
    elif isinstance(as_of, dt.date):
        as_of = f"{as_of.isoformat()} 00:00:00"
    return F.lit(str(as_of)).cast("timestamp_ntz")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Signed number of calendar days from ``start`` to ``end`` (``end`` later is positive)."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def date_label(ts: str | Column) -> Column:
    """The report's day label: ``dd.mm.yyyy`` followed by two spaces (12 characters)."""
    return F.concat(F.date_format(_col(ts).cast("date"), "dd.MM.yyyy"), F.lit("  "))


def delay(age: str | Column, grace_days: int) -> Column:
    """The overdue report's delay: 1 when ``age - grace_days`` is 0 or -1, else ``age``."""
    a = _col(age)
    return F.when((a - F.lit(grace_days)).isin(0, -1), F.lit(1)).otherwise(a).cast("int")


def month_label(ts: str | Column) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM``."""
    return F.date_format(_col(ts).cast("date"), "yyyy-MM")
