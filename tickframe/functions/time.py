"""Column expressions for SAS day counts, times of day and bar timestamps.

Every function returns a built-in ``Column`` expression, so the work stays
inside whole-stage code generation.  Timestamps are ``timestamp_ntz``
throughout: trade times carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH_DATE = "1960-01-01"
SAS_EPOCH_TS = "1960-01-01 00:00:00"
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Days from 1960-01-01 to the first and past the last date of years 1 to 9999.
FIRST_DAY, END_DAY = -715510, 2936550


def sas_date(days) -> Column:
    """Days since 1960-01-01 (possibly fractional) to a date; floors first.
    NULL outside the years 1 to 9999."""
    d = _col(days)
    return F.when((d >= FIRST_DAY) & (d < END_DAY),
                  F.date_add(F.lit(SAS_EPOCH_DATE).cast("date"), F.floor(d).try_cast("int")))


def sas_datetime(seconds) -> Column:
    """Seconds since 1960-01-01 00:00:00 to a timestamp, to the microsecond.
    NULL outside the years 1 to 9999."""
    s = _col(seconds)
    micros = F.bround(s * F.lit(1_000_000.0)).try_cast("bigint")
    return F.when((s >= FIRST_DAY * SECONDS_PER_DAY) & (s < END_DAY * SECONDS_PER_DAY),
                  F.timestamp_add("MICROSECOND", micros, F.lit(SAS_EPOCH_TS).cast("timestamp_ntz")))


def sas_time(seconds) -> Column:
    """Seconds to a time of day in [0, 86400), wrapping at midnight."""
    s = _col(seconds)
    return F.when(F.abs(s) < float("inf"), F.pmod(s, F.lit(float(SECONDS_PER_DAY))))


# Trade-time text comes in four written forms: the Python repr of a time with
# or without seconds, and clock text with or without seconds.
_TIME = (r"^(?:datetime\.time\((\d{1,2}), *(\d{1,2})(?:, *(\d{1,2}))?\)"
         r"|(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)$")


def parse_time_of_day(text) -> Column:
    """Seconds since midnight from trade-time text, NULL when unreadable.

    Accepts ``datetime.time(H, M, S)``, ``datetime.time(H, M)``, ``HH:MM:SS``
    and ``HH:MM``; missing seconds are 0; an hour above 23 or a minute or
    second above 59 makes the value unreadable.
    """
    t = _col(text)
    # One of each pair of groups is empty; the 0 stands for missing seconds.
    parts = F.split(F.when(t.rlike(_TIME), F.regexp_replace(t, _TIME, "$1$4:$2$5:0$3$6")), ":").cast("array<int>")
    h, m, s = parts[0], parts[1], parts[2]
    return F.when((h <= 23) & (m <= 59) & (s <= 59), h * 3600 + m * 60 + s).cast("int")


def trade_timestamp(trade_date, seconds) -> Column:
    """A date plus seconds since midnight as a ``timestamp_ntz``."""
    d = _col(trade_date)
    s = _col(seconds)
    return F.timestamp_add("SECOND", s.cast("bigint"), d.cast("timestamp_ntz"))


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def format_time_of_day(seconds) -> Column:
    """Seconds since midnight as zero-padded ``HH:MM:SS`` text."""
    s = _col(seconds).cast("bigint")
    return F.when(s.isNotNull(), F.format_string(
        "%02d:%02d:%02d", (s / 3600).cast("bigint"), ((s % 3600) / 60).cast("bigint"), s % 60))


def floor_time(ts, seconds: int = 1) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its bar.

    ``seconds`` is the bar width and must divide a day; bars never straddle
    midnight.  The result keeps the zone-less type (``date_trunc`` would
    return a session-zone timestamp).
    """
    if seconds <= 0 or SECONDS_PER_DAY % seconds:
        raise ValueError("bar width must be a positive divisor of 86400 seconds")
    t = _col(ts)
    sod = F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    start = sod - sod % seconds if seconds > 1 else sod
    return F.timestamp_add("SECOND", start, F.to_date(t).cast("timestamp_ntz"))


INTERVALS = {"1 second": 1, "1 minute": 60, "5 minutes": 300, "1 hour": 3600, "1 day": 86400}


def interval_seconds(interval) -> int:
    """Bar width in seconds from ``'1 second'``-style text or an integer."""
    if isinstance(interval, int):
        return interval
    if interval in INTERVALS:
        return INTERVALS[interval]
    count, unit = interval.split()
    unit = unit.rstrip("s")
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(count) * scale
