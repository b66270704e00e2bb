"""Calendar helpers over timestamps without time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp-without-time-zone literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) of the calendar day of as_of."""
    start = dt.datetime.combine(as_of.date(), dt.time())
    return start, start + dt.timedelta(days=1)


def month_bounds(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime, dt.datetime]:
    """Starts of the previous, current and next calendar month of as_of."""
    cur = dt.datetime(as_of.year, as_of.month, 1)
    prev = dt.datetime(as_of.year - 1, 12, 1) if as_of.month == 1 else dt.datetime(as_of.year, as_of.month - 1, 1)
    nxt = dt.datetime(as_of.year + 1, 1, 1) if as_of.month == 12 else dt.datetime(as_of.year, as_of.month + 1, 1)
    return prev, cur, nxt


def in_range(col: Column | str, start: dt.datetime, end: dt.datetime) -> Column:
    """start <= col < end, written so the bounds push down to the scan."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(start)) & (c < ts_lit(end))


def add_minutes(ts: Column | str, minutes: Column) -> Column:
    """ts + minutes, staying a timestamp without time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MINUTE", minutes, t)


def age_years(dob: Column | str, on: dt.date) -> Column:
    """Whole years from a birth date to `on`, one less before the birthday.

    Null when the birth date is unknown or after `on`. 2000-02-29 on 2023-02-28
    gives 22.
    """
    d = F.col(dob) if isinstance(dob, str) else dob
    on_lit = F.lit(on)
    years = F.year(on_lit) - F.year(d)
    before_birthday = (F.month(on_lit) < F.month(d)) | (
        (F.month(on_lit) == F.month(d)) & (F.dayofmonth(on_lit) < F.dayofmonth(d)))
    age = years - F.when(before_birthday, 1).otherwise(0)
    return F.when(d.isNull() | (d > on_lit), F.lit(None)).otherwise(age).cast("int")


def sunday_weekday(d: Column | str) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    c = F.col(d) if isinstance(d, str) else d
    return F.dayofweek(c) - 1


def parse_iso_local(text: Column | str) -> Column:
    """ISO local timestamp text ('2024-01-15T13:00:00', optional fraction) or null."""
    t = F.col(text) if isinstance(text, str) else text
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?\z")
    return F.when(ok, F.try_to_timestamp(F.regexp_replace(t, "T", " ")).cast("timestamp_ntz"))
