"""Epoch-millisecond time handling that never depends on the session time zone.

Event times are epoch milliseconds in UTC.  The library turns them into
``TIMESTAMP_NTZ`` values that hold the UTC wall clock, so ``hour``,
``dayofmonth``, ``weekofyear`` and friends give UTC answers whatever
``spark.sql.session.timeZone`` says.  ``timestamp_millis`` and ``date_format``
are avoided on purpose: the first follows the session zone and the second
shifts even zone-less values that fall into a daylight-saving gap.

Everything here is a built-in expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Fractional epoch seconds as a double (1541105830796 -> 1541105830.796)."""
    return _col(ts) / F.lit(1000.0)


def utc_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds as a zone-less timestamp holding UTC, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ts), _epoch_ntz())


def utc_text(ts: Column | str) -> Column:
    """UTC time as 'yyyy-MM-dd HH:mm:ss', the fraction truncated toward the past."""
    return F.substring(utc_timestamp(ts).cast("string"), 1, 19)


def epoch_day(ts: Column | str) -> Column:
    """Whole days since 1970-01-01 (UTC), flooring toward the past."""
    return F.floor(_col(ts) / F.lit(MS_PER_DAY)).cast("int")


def day_start(ts: Column | str) -> Column:
    """Epoch milliseconds at which the UTC day of ``ts`` begins."""
    return epoch_day(ts).cast("long") * F.lit(MS_PER_DAY)


def day_to_date(day: Column | str) -> Column:
    """Inverse of :func:`epoch_day`: a day number back to a DATE."""
    return F.date_add(_epoch_date(), _col(day))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return day_to_date(epoch_day(ts))


def calendar_fields(ts: Column | str) -> dict[str, Column]:
    """The six calendar fields of the time dimension, all ints, in UTC.

    ``week`` is the ISO-8601 week and ``year`` the calendar year, so
    2024-12-30 is week 1 of 2024.  ``day_of_week`` runs 1 = Sunday .. 7 = Saturday.
    """
    t = utc_timestamp(ts)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "day_of_week": F.dayofweek(t).cast("int"),
    }


def year_month(ts: Column | str) -> dict[str, Column]:
    """UTC calendar year and month of an epoch-millisecond time, as ints."""
    t = utc_timestamp(ts)
    return {"year": F.year(t).cast("int"), "month": F.month(t).cast("int")}


def iso_week_monday(date: Column | str) -> Column:
    """The Monday that starts the ISO week holding ``date``."""
    return F.date_trunc("week", _col(date)).cast("date")
