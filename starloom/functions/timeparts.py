"""Time conversions and calendar parts, as native column expressions.

Epoch values in the logs are milliseconds since 1970-01-01 UTC. Arrival
dates are SAS day numbers: whole days since 1960-01-01. All parts are taken
in UTC (see ``starloom.session.ensure_utc``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH = _dt.date(1960, 1, 1)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_ms_timestamp(col: str | Column) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_c(col))


def epoch_ms_seconds(col: str | Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds."""
    return F.timestamp_seconds(F.floor(_c(col) / F.lit(1000)))


def epoch_ms_date(col: str | Column) -> Column:
    """Epoch milliseconds to its UTC calendar date."""
    return F.to_date(F.timestamp_millis(_c(col)))


def parse_compact_datetime(col: str | Column, fmt: str = "yyyyMMddHHmmss") -> Column:
    """Digit strings such as ``20181101213546`` (or ``20181101`` with ``yyyyMMdd``)."""
    parsed = F.try_to_timestamp(_c(col), F.lit(fmt))
    return parsed.cast("date") if fmt == "yyyyMMdd" else parsed


def weekday_number(col: str | Column, convention: str) -> Column:
    """Day of week under one of three numbering conventions.

    ``monday0``: Monday = 0 .. Sunday = 6;
    ``sunday1``: Sunday = 1 .. Saturday = 7;
    ``sunday0``: Sunday = 0 .. Saturday = 6.
    """
    c = _c(col)
    if convention == "monday0":
        return F.weekday(c)
    if convention == "sunday1":
        return F.dayofweek(c)
    if convention == "sunday0":
        return F.dayofweek(c) - 1
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_parts(col: str | Column, weekday: str, hour: bool = True) -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday of ``col``.

    With ``hour=False`` the hour is the constant 0 (date-grain dimensions).
    """
    c = _c(col)
    return [
        (F.hour(c) if hour else F.lit(0)).cast("int").alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        weekday_number(c, weekday).cast("int").alias("weekday"),
    ]


def sas_date(col: str | Column) -> Column:
    """SAS day number to a timestamp at midnight: 1960-01-01 plus the whole days.

    The fraction is dropped toward zero (20545.9 is 2016-04-01, -1.5 is
    1959-12-31); NULL stays NULL.
    """
    days = _c(col).cast("int")
    return F.date_add(F.lit(SAS_EPOCH), days).cast("timestamp")


def stay_duration(departure: str | Column, arrival: str | Column) -> Column:
    """Departure minus arrival in days; NULL when either is NULL; negatives kept."""
    return _c(departure) - _c(arrival)
