"""Run dates and time-zone independent time arithmetic.

All "midnight UTC" arithmetic is done on epoch numbers (``unix_date`` and
``unix_seconds``), so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# First day of history the missing-dates check covers by default.
HISTORY_START = dt.date(2014, 1, 2)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_utc_timestamp(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


@dataclass(frozen=True)
class RunDates:
    """Dates of one daily run: checks stop at ``cutoff`` and the variation check
    looks at days after ``from_date``."""

    execution_date: dt.date
    cutoff: dt.date
    from_date: dt.date


def run_dates(execution_date: dt.date | str, lag_days: int = 3, lookback_days: int = 1) -> RunDates:
    ex = as_date(execution_date)
    cutoff = ex - dt.timedelta(days=lag_days)
    return RunDates(ex, cutoff, cutoff - dt.timedelta(days=lookback_days))


def date_lit(value: dt.date | str) -> Column:
    return F.lit(as_date(value)).cast("date")


def timestamp_lit(value: dt.datetime | str) -> Column:
    """A UTC instant as a Spark timestamp, independent of the session time zone."""
    seconds = as_utc_timestamp(value).timestamp()
    return F.timestamp_micros(F.lit(int(round(seconds * 1_000_000))))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch (fractional) of a timestamp."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def day_midnight_seconds(day: Column) -> Column:
    """Epoch seconds of midnight UTC of a date."""
    return F.unix_date(day).cast("long") * SECONDS_PER_DAY


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def lag_seconds(delivered_at: Column, day: Column) -> Column:
    """Seconds from midnight UTC of ``day`` to ``delivered_at``."""
    return epoch_seconds(delivered_at) - day_midnight_seconds(day)
