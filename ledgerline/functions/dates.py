"""Date and calendar expressions.

Dates derived from instants are computed from epoch microseconds, so they are UTC dates
whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import col_of, trim_ws

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
# Last day of an open-ended validity interval.
OPEN_END = dt.date(2999, 12, 12)
# Fallback for missing dates in partition columns and the unknown member.
EARLIEST = dt.date(1900, 1, 1)


def utc_date_of_micros(micros: str | Column) -> Column:
    """UTC calendar date of an epoch-microsecond value."""
    return F.date_from_unix_date(F.floor(col_of(micros) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date_of_micros(F.unix_micros(col_of(ts)))


def utc_instant(value) -> Column:
    """Timestamp literal of an instant; a naive ``datetime`` (or text) is read as UTC.

    PySpark converts naive datetimes with the Python process's local time zone, so load
    marks and run times are made time-zone aware first.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def local_to_utc(local: str | Column, zone: str) -> Column:
    """The instant of a local time that was read as UTC; a time that a clock change skips or repeats counts as standard time."""
    local = col_of(local)
    first = F.to_utc_timestamp(local, zone)
    later = first + F.expr("interval 1 hour")
    return F.when(F.from_utc_timestamp(later, zone) == local, later).otherwise(first)


def micros_to_timestamp(micros: str | Column) -> Column:
    """Timestamp of an epoch-microsecond value."""
    return F.timestamp_micros(col_of(micros))


def hour_start_of_micros(micros: str | Column) -> Column:
    """Start of the UTC hour holding an epoch-microsecond instant."""
    m = col_of(micros)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def month_start(d: str | Column) -> Column:
    """First day of the month."""
    return F.trunc(col_of(d), "month")


def partition_month(d: str | Column) -> Column:
    """Month start used as a partition value; 1900-01-01 when the date is null."""
    return F.coalesce(F.trunc(col_of(d), "month"), F.lit(EARLIEST))


def weekday_index(d: str | Column) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(col_of(d))


def _weekday_count_from_epoch(d: Column) -> Column:
    # W(d): weekdays from 1900-01-01 (a Monday) up to, not including, d.
    days = F.datediff(d, F.lit(EARLIEST))
    return F.lit(5) * F.floor(days / 7) + F.least(F.weekday(d), F.lit(5))


def business_days(start: str | Column, end: str | Column) -> Column:
    """Monday-to-Friday days d with start <= d < end; negative when end is before start.

    Closed form W(end) - W(start), no holidays, no per-row calendar. Null when either
    date is null.
    """
    s, e = col_of(start), col_of(end)
    return (_weekday_count_from_epoch(e) - _weekday_count_from_epoch(s)).cast("int")


def roll_to_weekday(d: str | Column) -> Column:
    """Saturday moves two days and Sunday one day forward, to Monday."""
    d = col_of(d)
    wd = F.weekday(d)
    return F.when(wd == 5, F.date_add(d, 2)).when(wd == 6, F.date_add(d, 1)).otherwise(d)


def run_period(run_date: str | Column, cutover_day: int = 5, override: dt.date | None = None) -> Column:
    """Reporting month of a run: the previous month before the cutover day, else the current one."""
    d = col_of(run_date)
    if override is not None:
        return F.lit(override.replace(day=1))
    return F.when(F.dayofmonth(d) < cutover_day, F.add_months(F.trunc(d, "month"), -1)).otherwise(F.trunc(d, "month"))


def shift_date(ts: str | Column, shift: str | Column, night_shift: str = "3") -> Column:
    """Production date: rows of the night shift stamped before noon belong to the previous day."""
    t = col_of(ts)
    return F.when((col_of(shift) == night_shift) & (F.hour(t) < 12), F.date_sub(F.to_date(t), 1)).otherwise(F.to_date(t))


_MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def parse_date_multi(c: str | Column, earliest: dt.date = EARLIEST) -> Column:
    """First of several layouts that parses the whole (trimmed) text wins.

    Layouts, in order: yyyy-MM-dd, yyyy-MM-dd HH:mm:ss (date part kept), MM/dd/yyyy,
    yyyyMMdd, dd-MMM-yyyy. Unparsable text and dates before ``earliest`` give null.
    Each layout is guarded by a whole-string pattern and parsed with ``try_to_date``, so
    nothing raises under ANSI mode.
    """
    t = trim_ws(c)
    parsed = F.coalesce(
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
               F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))),
        F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "MM/dd/yyyy")),
        F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd")),
        _month_name_date_safe(t),
    )
    return F.when(parsed >= F.lit(earliest), parsed)


def _month_name_date_safe(t: Column) -> Column:
    pattern = r"^(\d{2})-([A-Za-z]{3})-(\d{4})$"
    month_no = F.array_position(F.array(*[F.lit(x) for x in _MONTHS]), F.upper(F.regexp_extract(t, pattern, 2)))
    text = F.concat_ws("-", F.regexp_extract(t, pattern, 3), F.lpad(month_no.cast("string"), 2, "0"),
                       F.regexp_extract(t, pattern, 1))
    return F.when(t.rlike(pattern) & (month_no > 0), F.try_to_date(text, "yyyy-MM-dd"))
