"""Date helpers for ``YYYYMMDD`` date keys and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English labels; Spark's EEEE and MMMM patterns give the same unpadded names.
DAY_NAME_PATTERN = "EEEE"
MONTH_NAME_PATTERN = "MMMM"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_of(date_id) -> Column:
    """``20240315`` -> ``DATE '2024-03-15'``."""
    return F.to_date(_col(date_id).cast("string"), "yyyyMMdd")


def date_id_of(d) -> Column:
    """``DATE '2024-03-15'`` -> ``20240315``."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def as_date(value):
    """Accept a ``date``, an ISO string or a ``YYYYMMDD`` integer."""
    import datetime as _dt
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, int):
        return _dt.date(value // 10000, value // 100 % 100, value % 100)
    return _dt.date.fromisoformat(str(value))


def as_date_id(value) -> int:
    d = as_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def iso_weekday(d) -> Column:
    """1 Monday .. 7 Sunday."""
    return F.weekday(_col(d)) + 1


def whole_years(start, end) -> Column:
    """Calendar years from ``start`` to ``end``; a year counts once its month and day are reached."""
    return F.timestamp_diff("YEAR", _col(start), _col(end)).cast("int")


def calendar_age(start, end) -> Column:
    """Field-by-field age as a struct of years, months and days.

    Years and months count once the day of month is reached; the remaining
    days borrow the length of the start date's month, so 2020-02-29 to
    2021-02-28 is 0 years, 11 months, 28 days.
    """
    s, e = _col(start), _col(end)
    total_months = (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
    day_short = F.dayofmonth(e) < F.dayofmonth(s)
    months = total_months - F.when(day_short, 1).otherwise(0)
    start_month_len = F.dayofmonth(F.last_day(s))
    days = F.when(day_short, F.dayofmonth(e) - F.dayofmonth(s) + start_month_len) \
        .otherwise(F.dayofmonth(e) - F.dayofmonth(s))
    return F.struct(
        F.floor(months / 12).cast("int").alias("years"),
        (months % 12).cast("int").alias("months"),
        days.cast("int").alias("days"),
    )
