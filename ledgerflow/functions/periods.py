"""Report periods and date arithmetic on zone-less times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or ISO text for a report date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(as_of: dt.date | str) -> dt.date:
    return as_date(as_of).replace(day=1)


def next_month_start(as_of: dt.date | str) -> dt.date:
    first = month_start(as_of)
    return (first.replace(year=first.year + 1, month=1) if first.month == 12 else first.replace(month=first.month + 1))


def previous_month_start(as_of: dt.date | str) -> dt.date:
    first = month_start(as_of)
    return (first.replace(year=first.year - 1, month=12) if first.month == 1 else first.replace(month=first.month - 1))


def period_label(as_of: dt.date | str) -> str:
    """Store key of a report month, e.g. '2016-08'."""
    return month_start(as_of).strftime("%Y-%m")


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def local_time(value: dt.datetime | dt.date) -> Column:
    """A zone-less time literal, the same whatever the session's time zone.

    Built from text: a Python datetime literal would pass through the
    session time zone on its way to a zone-less time.
    """
    if not isinstance(value, dt.datetime):
        value = midnight(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_month(ts: Column, as_of: dt.date | str) -> Column:
    """Half-open month range on a timestamp; NULL times never match.

    Written as a range of literals so the Parquet reader can skip row groups.
    """
    lo = local_time(month_start(as_of))
    hi = local_time(next_month_start(as_of))
    return (ts >= lo) & (ts < hi)


def credit_deadline(billed_at: Column, eom_terms: Column, credit_days: Column) -> Column:
    """When a billing line becomes overdue.

    Plain terms: the billing time plus ``credit_days + 1`` days. End-of-month
    terms: midnight of the last day of the billing month plus the same.
    NULL credit days or billing time give NULL.
    """
    base = F.when(
        F.coalesce(eom_terms, F.lit(False)),
        F.last_day(billed_at).cast("timestamp_ntz"),
    ).otherwise(billed_at)
    return F.timestamp_add("DAY", credit_days + F.lit(1), base)


def bonus_window_end(bonus_to: Column, started_at: Column, term_months: Column) -> Column:
    """The bonus end date, else the start date plus the term in months."""
    return F.coalesce(F.to_date(bonus_to), F.add_months(F.to_date(started_at), term_months))


def day_of(ts: Column) -> Column:
    """Calendar date of a time; NULL stays NULL."""
    return F.to_date(ts)
