"""Calendar column builders.

All are native Spark expressions on DATE or TIMESTAMP_NTZ columns, so they run
inside whole-stage code generation and never depend on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Months in which the membership index rebalances (quarter-end months).
REBALANCE_MONTHS = (3, 6, 9, 12)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(d: Column | str) -> Column:
    """Months since year 0 (year * 12 + month): consecutive months differ by one."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d)


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def month_end(d: Column | str) -> Column:
    """Last calendar day of the month of ``d`` (time of day dropped)."""
    return F.last_day(_col(d).cast("date"))


def quarter_start(d: Column | str) -> Column:
    return F.trunc(_col(d).cast("date"), "quarter")


def quarter_end(d: Column | str) -> Column:
    """Last calendar day of the quarter of ``d`` (time of day dropped)."""
    return F.last_day(F.add_months(quarter_start(d), 2))


def prev_quarter_end(d: Column | str) -> Column:
    """Last day of the quarter before ``d``'s quarter, even when ``d`` is a quarter end."""
    return F.date_sub(quarter_start(d), 1)


def next_quarter_start(d: Column | str) -> Column:
    """First day of the quarter after ``d``'s quarter."""
    return F.add_months(quarter_start(d), 3)


def year_start(d: Column | str) -> Column:
    return F.trunc(_col(d).cast("date"), "year")


def year_end(d: Column | str) -> Column:
    return F.make_date(F.year(_col(d)), F.lit(12), F.lit(31))


def week_end_sunday(d: Column | str) -> Column:
    """The Sunday on or after ``d`` (weeks end on Sunday)."""
    return F.next_day(F.date_sub(_col(d).cast("date"), 1), "Sun")


def business_month_end(d: Column | str) -> Column:
    """Last Monday-to-Friday day of ``d``'s month, without a holiday calendar."""
    last = month_end(d)
    dow = F.dayofweek(last)  # 1 = Sunday ... 7 = Saturday
    return F.when(dow == 1, F.date_sub(last, 2)).when(dow == 7, F.date_sub(last, 1)).otherwise(last)


def hour_floor(ts: Column | str) -> Column:
    """``ts`` truncated to the hour, kept as TIMESTAMP_NTZ."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def is_rebalance_month(d: Column | str) -> Column:
    """True in March, June, September and December."""
    return F.month(_col(d)).isin(*REBALANCE_MONTHS)


def same_month(a: Column | str, b: Column | str) -> Column:
    """True when two dates fall in the same calendar month (any day)."""
    return month_start(a) == month_start(b)


def years_between(start: str, end: str) -> float:
    """Length of a closed date range in years of 365.25 days."""
    return (date.fromisoformat(end) - date.fromisoformat(start)).days / 365.25


def business_day_on_or_before(d: Column | str) -> Column:
    """``d`` when it is Monday to Friday, else the Friday before it."""
    day = _col(d).cast("date")
    dow = F.dayofweek(day)  # 1 = Sunday ... 7 = Saturday
    return F.when(dow == 1, F.date_sub(day, 2)).when(dow == 7, F.date_sub(day, 1)).otherwise(day)


def first_business_day(d: Column | str) -> Column:
    """First Monday-to-Friday day on or after ``d``."""
    day = _col(d).cast("date")
    dow = F.dayofweek(day)
    return F.when(dow == 1, F.date_add(day, 1)).when(dow == 7, F.date_add(day, 2)).otherwise(day)


def _truncated_time(ts: Column, unit: str) -> Column:
    y, mo, d = F.year(ts), F.month(ts), F.dayofmonth(ts)
    h = F.hour(ts) if unit in ("h", "min", "s", "ms") else F.lit(0)
    mi = F.minute(ts) if unit in ("min", "s", "ms") else F.lit(0)
    if unit == "s":
        sec = F.second(ts).cast("decimal(8,6)")
    elif unit == "ms":
        sec = (F.floor(F.date_part(F.lit("SECOND"), ts) * 1000) / 1000).cast("decimal(8,6)")
    else:
        sec = F.lit(0).cast("decimal(8,6)")
    return F.make_timestamp_ntz(y, mo, d, h, mi, sec)


#: Supported frequency aliases: day, business day, week ending Sunday, month,
#: quarter and year starts and ends (with business-day variants), and time units
#: from hour to microsecond.
FREQUENCIES = (
    "D", "B", "W", "MS", "ME", "BMS", "BME", "QS", "QE", "BQS", "BQE", "YS", "YE", "BYS", "BYE",
    "h", "min", "s", "ms", "us",
)


#: Other names of the same frequencies.
ALIASES = {
    "Q": "QE", "A": "YE", "Y": "YE", "AS": "YS", "BM": "BME", "BQ": "BQE", "BA": "BYE", "BY": "BYE", "BAS": "BYS",
    "H": "h", "T": "min", "S": "s", "L": "ms", "U": "us",
}


def period_label(ts: Column | str, freq: str) -> Column:
    """Label of the period of frequency ``freq``, or of one that it is an alias of, that contains ``ts``.

    Day and longer frequencies give a DATE (start or end of the period, business
    variants moved to the nearest Monday-to-Friday day inside it); hour and
    shorter give the truncated TIMESTAMP_NTZ. Spark timestamps stop at
    microseconds, so nanosecond frequencies are rejected.
    """
    t = _col(ts)
    day = t.cast("date")
    labels = {
        "D": lambda: day,
        "B": lambda: business_day_on_or_before(day),
        "W": lambda: week_end_sunday(day),
        "MS": lambda: month_start(day),
        "ME": lambda: month_end(day),
        "BMS": lambda: first_business_day(month_start(day)),
        "BME": lambda: business_month_end(day),
        "QS": lambda: quarter_start(day),
        "QE": lambda: quarter_end(day),
        "BQS": lambda: first_business_day(quarter_start(day)),
        "BQE": lambda: business_day_on_or_before(quarter_end(day)),
        "YS": lambda: year_start(day),
        "YE": lambda: year_end(day),
        "BYS": lambda: first_business_day(year_start(day)),
        "BYE": lambda: business_day_on_or_before(year_end(day)),
        "h": lambda: _truncated_time(t, "h"),
        "min": lambda: _truncated_time(t, "min"),
        "s": lambda: _truncated_time(t, "s"),
        "ms": lambda: _truncated_time(t, "ms"),
        "us": lambda: t.cast("timestamp_ntz"),
    }
    freq = ALIASES.get(freq, freq)
    if freq in ("ns", "N"):
        raise ValueError("nanosecond periods are finer than Spark timestamps (microseconds)")
    if freq not in labels:
        raise ValueError(f"unknown frequency {freq!r}; expected one of {', '.join(FREQUENCIES)}")
    return labels[freq]()
