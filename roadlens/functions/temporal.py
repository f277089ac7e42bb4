"""Lenient parsing of the sources' date and clock text, and hour keys.

The sources write times in several layouts, sometimes with junk.  Each parser
here accepts an explicit list of layouts, keeps the written wall clock (a zone
suffix is dropped, never applied) and gives NULL for anything it cannot read.
Results are ``timestamp_ntz`` so that no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_HOUR = 3_600_000_000

# A day written yyyy-MM-dd or yyyy/MM/dd (one separator throughout).
_DAY = r"^\d{4}([-/])\d{2}\1\d{2}$"

# The last clock in a text: HH:mm or HH:mm:ss, at the very end.
_LAST_CLOCK_HHMM = r"(\d{2}:\d{2})(?::\d{2})?$"

# A day, optionally followed by space or T and a clock with optional seconds,
# fraction and zone (Z, +hh:mm, -hh:mm, +hhmm).
_DAY_AND_CLOCK = (
    r"^(\d{4})([-/])(\d{2})\2(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)?$"
)


def epoch() -> Column:
    """1970-01-01 00:00 as a timestamp_ntz literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """Date from the first ten characters, ``yyyy-MM-dd`` or ``yyyy/MM/dd``.

    Impossible days (``2019-02-30``) and junk give NULL.
    """
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(_DAY), F.translate(head, "/", "-").try_cast("date"))


def last_clock(text: Column | str) -> Column:
    """The last ``HH:mm`` (seconds dropped) at the end of ``text``, or ''."""
    return F.regexp_extract(_col(text), _LAST_CLOCK_HHMM, 1)


def clock_text_minute(hhmm: Column | str) -> Column:
    """Minute of the day of an ``HH:mm`` text; NULL for hours above 23,
    minutes above 59 or anything else."""
    c = _col(hhmm)
    hour = F.substring(c, 1, 2).try_cast("int")
    minute = F.substring(c, 4, 2).try_cast("int")
    return F.when((F.length(c) == 5) & (hour <= 23) & (minute <= 59), hour * 60 + minute)


def clock_minute(text: Column | str) -> Column:
    """Minute of the day (hour * 60 + minute) of the last clock in ``text``.

    Accepts a bare ``HH:mm`` / ``HH:mm:ss`` or one after a date and ``T`` or a
    space.  Seconds are dropped.  Hours above 23 or minutes above 59 give NULL.
    """
    return clock_text_minute(last_clock(text))


def at_minute(day: Column, minute_of_day: Column) -> Column:
    """``day`` (a date) at ``minute_of_day`` as a timestamp_ntz."""
    return F.timestamp_add("MINUTE", minute_of_day, day.cast("timestamp_ntz"))


def day_at_hour(day_text: Column | str, hour: Column | str) -> Column:
    """A day text at a whole hour 0-23; other hours give NULL."""
    h = _col(hour)
    return F.when((h >= 0) & (h <= 23), F.timestamp_add("HOUR", h, parse_day(day_text).cast("timestamp_ntz")))


def day_at_hhmm(day_text: Column | str, hhmm: Column | str) -> Column:
    """A day text at a clock written as the number HHMM (930 is 09:30).

    Hours above 23 or minutes above 59 (2400, 975) give NULL.  A value read as
    a float (930.0) is accepted when it is whole.
    """
    t = _col(hhmm).try_cast("double")
    whole = F.when((t >= 0) & (t == F.floor(t)), t.cast("bigint"))
    h = F.floor(whole / 100)
    m = whole % 100
    return F.when((h <= 23) & (m <= 59), at_minute(parse_day(day_text), (h * 60 + m).cast("int")))


def count_clock(count_date: Column | str, start_time: Column | str) -> Column:
    """Day of ``count_date`` plus the hour and minute of ``start_time``."""
    return at_minute(parse_day(count_date), clock_minute(start_time))


def parse_wall_clock(text: Column | str, keep_fraction: bool = True) -> Column:
    """A day with an optional clock, zone dropped and the written clock kept.

    ``2019-06-03T08:30:00-05:00`` gives 08:30.  A day alone is midnight.  With
    ``keep_fraction=False`` a fractional second is ignored.  Only the layouts
    of ``_DAY_AND_CLOCK`` are accepted; within them Spark's own cast to
    ``timestamp_ntz`` reads the value (it keeps the wall clock of a zoned text
    and rejects impossible dates and clocks).
    """
    c = _col(text)
    ts = F.when(c.rlike(_DAY_AND_CLOCK), F.translate(c, "/", "-").try_cast("timestamp_ntz"))
    if not keep_fraction:
        ts = F.timestamp_add("MICROSECOND", -(F.timestamp_diff("MICROSECOND", epoch(), ts) % 1_000_000), ts)
    return ts


def _hours_since_epoch(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch(), ts) / float(MICROS_PER_HOUR)


def floor_hour(ts: Column | str) -> Column:
    """Cut a timestamp_ntz to its hour."""
    return F.timestamp_add("HOUR", F.floor(_hours_since_epoch(_col(ts))), epoch())


def round_hour(ts: Column | str) -> Column:
    """Round a timestamp_ntz to the nearest hour; exact half hours go to the
    even hour (08:30 -> 08:00, 09:30 -> 10:00, 23:30 -> next midnight)."""
    return F.timestamp_add("HOUR", F.rint(_hours_since_epoch(_col(ts))).cast("bigint"), epoch())


def day_name(ts: Column | str) -> Column:
    """Full English day name (Monday ... Sunday)."""
    return F.date_format(_col(ts), "EEEE")
