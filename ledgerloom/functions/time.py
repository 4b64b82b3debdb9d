"""Run instants and day bounds as TIMESTAMP_NTZ literals.

Every job reads its clock once: an ``as_of`` instant or a run ``day`` is taken as an
argument (or read once from the session clock) and turned into a literal, so a run that
crosses midnight never deletes one day and fills another.  Day filters are written as
half-open ranges on the raw timestamp so that Parquet row groups and JDBC partitions are
pruned by min/max statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(day: str | dt.date) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day).strip())


def as_instant(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value).strip())


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal that keeps the wall-clock value whatever the session zone."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = as_instant(value).isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def date_lit(day: str | dt.date) -> Column:
    return F.lit(as_date(day).isoformat()).cast("date")


def up_to(c: Column, as_of: str | dt.datetime) -> Column:
    """Rows at or before an instant; NULL times drop out."""
    return c <= ntz(as_of)


def on_day(c: Column, day: str | dt.date) -> Column:
    """Timestamps that fall on one calendar day, as a half-open range [day, day + 1)."""
    start = as_date(day)
    return (c >= ntz(start)) & (c < ntz(start + dt.timedelta(days=1)))


def in_range(c: Column, since: str | dt.datetime | None, until: str | dt.datetime | None) -> Column:
    """since <= c < until; a missing bound is open.  With neither bound, every row passes."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (c >= ntz(since))
    if until is not None:
        cond = cond & (c < ntz(until))
    return cond


def end_of_day(day: str | dt.date) -> dt.datetime:
    return dt.datetime.combine(as_date(day), dt.time(23, 59, 59, 999999))


def now_instant() -> dt.datetime:
    """The run instant, read once, to the second."""
    return dt.datetime.now().replace(microsecond=0)
