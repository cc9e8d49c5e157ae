"""Time literals and ranges on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: "str | dt.datetime | dt.date") -> Column:
    """A zone-less timestamp literal, so comparisons never shift by a time zone."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def as_datetime(value: "str | dt.datetime") -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def closed_range(c: Column, start=None, end=None) -> Column:
    """``start <= c <= end``; a missing bound leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= ts_lit(start))
    if end is not None:
        cond = cond & (c <= ts_lit(end))
    return cond


def look_back(c: Column, as_of, minutes: float, closed_start: bool = False) -> Column:
    """``as_of - minutes < c <= as_of`` (or ``<=`` at the start when ``closed_start``)."""
    end = as_datetime(as_of)
    start = end - dt.timedelta(minutes=minutes)
    lower = (c >= ts_lit(start)) if closed_start else (c > ts_lit(start))
    return lower & (c <= ts_lit(end))


def day_range(start=None, end=None) -> "tuple[dt.date | None, dt.date | None]":
    """Calendar days covering a time range, for pruning day partitions."""
    lo = as_datetime(start).date() if start is not None else None
    hi = as_datetime(end).date() if end is not None else None
    return lo, hi


# Calendar arithmetic on zone-less timestamps.  Spark's ``date_trunc`` and
# ``date_format`` pass through the session time zone, which shifts or
# rejects wall-clock times inside a daylight-saving gap; building the result
# from the timestamp's own fields never does.


def trunc_hour(c: "Column | str") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def trunc_minute(c: "Column | str") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0)
    )


def day_of(c: "Column | str") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.make_date(F.year(c), F.month(c), F.dayofmonth(c))


# English month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_abbr(c: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(c))


def clock(c: "Column | str") -> Column:
    """``HH:mm:ss`` of a zone-less timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string("%02d:%02d:%02d", F.hour(c), F.minute(c), F.second(c))


def day_mon_yy_hh_mi(c: "Column | str") -> Column:
    """``DD-MON-YY, HH24:MI`` with the month in upper case, e.g. ``05-MAR-24, 14:07``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string(
        "%02d-%s-%02d, %02d:%02d",
        F.dayofmonth(c), F.upper(month_abbr(c)), F.year(c) % 100, F.hour(c), F.minute(c),
    )


def day_mon_yyyy_time(c: "Column | str") -> Column:
    """``DD-Mon-YYYY HH24:MI:SS``, e.g. ``05-Mar-2024 14:07:09``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string(
        "%02d-%s-%04d %02d:%02d:%02d",
        F.dayofmonth(c), month_abbr(c), F.year(c), F.hour(c), F.minute(c), F.second(c),
    )
