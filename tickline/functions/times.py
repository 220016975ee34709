"""Wall-clock time helpers for ``TIMESTAMP_NTZ`` columns.

Exchange times carry no zone. Every helper here works on the wall-clock fields
directly, so the session time zone (and any daylight-saving jump in it) never
shifts a bar or a poll.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trade_date(ts) -> Column:
    """Exchange-local date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def day_start(d) -> Column:
    """Midnight of a DATE as a wall-clock timestamp."""
    return _col(d).cast("timestamp_ntz")


def hour_start(ts) -> Column:
    """Start of the clock hour ``[h, h+1)`` holding ``ts``."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def whole_second(ts) -> Column:
    """``ts`` cut down to the whole second."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def at_hour(d, hour: int) -> Column:
    """The wall-clock timestamp ``hour``:00:00 on date ``d``."""
    return day_start(d) + F.make_dt_interval(F.lit(0), F.lit(hour), F.lit(0), F.lit(0))


def is_weekday(d) -> Column:
    """True for Monday to Friday (Spark's dayofweek counts Sunday as 1)."""
    return F.dayofweek(_col(d)).between(2, 6)


def wall_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp.

    Built from the date and time-of-day fields, so no time zone enters.
    """
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    )


def from_wall_micros(micros) -> Column:
    """The wall-clock timestamp ``micros`` microseconds after 1970-01-01 00:00:00."""
    epoch = timestamp_literal(_dt.datetime(1970, 1, 1))
    return F.timestamp_add("MICROSECOND", _col(micros), epoch)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (wall_micros(later) - wall_micros(earlier)) / F.lit(1e6)


def parse_time_of_day(text) -> Column:
    """Seconds after midnight of an ``h:m`` or ``h:m:s`` text, else NULL.

    Surrounding white space is ignored; each part has one or two digits; hours
    run 0-23, minutes and seconds 0-59.
    """
    t = F.trim(_col(text), F.lit(" \t\r\n"))
    pattern = r"^(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?\z"
    h = F.regexp_extract(t, pattern, 1)
    m = F.regexp_extract(t, pattern, 2)
    s = F.regexp_extract(t, pattern, 3)
    ok = t.rlike(pattern)
    hi = h.cast("int")
    mi = m.cast("int")
    si = F.when(s == "", F.lit(0)).otherwise(s.cast("int"))
    valid = ok & (hi <= 23) & (mi <= 59) & (si <= 59)
    return F.when(valid, hi * 3600 + mi * 60 + si)


def stamp_on_date(d, time_text) -> Column:
    """Join a date and a time-of-day text into a wall-clock timestamp (NULL when unreadable)."""
    secs = parse_time_of_day(time_text)
    return F.when(
        secs.isNotNull(),
        day_start(d) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)")),
    )


def date_literal(value) -> Column:
    """A DATE literal from a ``datetime.date`` or ISO text."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def timestamp_literal(value) -> Column:
    """A wall-clock TIMESTAMP_NTZ literal from a ``datetime``, a ``date`` (midnight) or ISO text.

    The literal is cast from text: a Python ``datetime`` literal would be read in
    the session time zone and shifted by its offset.
    """
    if isinstance(value, _dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
