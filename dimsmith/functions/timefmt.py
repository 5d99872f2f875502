"""Date keys, times of day and day-number dates.

Epoch seconds are turned into wall-clock time without consulting the
session time zone: the seconds are added to a zone-less epoch, then moved
from UTC to the requested zone. Results are the same on every cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWEST_DATE = dt.date(1753, 1, 1)
HIGHEST_DATE = dt.date(9999, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_local(seconds: Column | str, tz: str = "UTC") -> Column:
    """Unix seconds as a zone-less local timestamp in ``tz``."""
    ntz = F.timestamp_add("SECOND", _col(seconds), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    if tz.upper() == "UTC":
        return ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz)


def epoch_seconds(day: dt.date | str) -> Column:
    """Unix seconds of midnight UTC starting ``day``, independent of the session zone."""
    return F.unix_date(F.lit(str(day)).cast("date")).cast("bigint") * 86400


def date_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` of a date or zone-less timestamp, as an integer."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def month_key(ts: Column | str) -> Column:
    """``yyyyMM`` of a date or zone-less timestamp, as an integer."""
    t = _col(ts)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss`` of a zone-less timestamp."""
    return F.date_format(_col(ts), "HH:mm:ss")


def date_key_to_date(key: Column | str) -> Column:
    """Date of a ``yyyyMMdd`` integer key."""
    k = _col(key)
    return F.make_date((k / 10000).cast("int"), (k / 100).cast("int") % 100, k % 100)


def day_serial_to_date(n: Column | str, epoch: str = "1900-01-01") -> Column:
    """Date ``epoch + n`` days, for calendar files that store day numbers."""
    return F.date_add(F.lit(epoch).cast("date"), _col(n).cast("int"))
