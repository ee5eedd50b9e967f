"""Column expressions: UTC days, percent changes, IEEE-style comparisons, periods.

All helpers return `Column`s made of built-in Spark functions, so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Period units accepted by trailing-period filters, singular and plural.
_PERIOD_UNITS = {
    "day": "DAYS",
    "days": "DAYS",
    "week": "WEEKS",
    "weeks": "WEEKS",
    "month": "MONTHS",
    "months": "MONTHS",
    "year": "YEARS",
    "years": "YEARS",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ms: str | Column) -> Column:
    """UTC calendar day of an epoch-millisecond value, independent of session zone.

    Integer arithmetic only: ``pmod`` keeps days before 1970 on the right side.
    """
    m = _col(ms)
    days = (m - F.pmod(m, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def day_start(date: str | Column) -> Column:
    """A DATE as TIMESTAMP_NTZ at 00:00:00 (no time-zone shift)."""
    return _col(date).cast("timestamp_ntz")


def is_missing(c: str | Column) -> Column:
    """True when a double is NULL or NaN."""
    x = _col(c)
    return x.isNull() | F.isnan(x)


def ieee_gt(a: Column, b: Column) -> Column:
    """``a > b`` with IEEE semantics: false (not true) when either side is NaN.

    Spark orders NaN above every number, so a plain ``>`` would be true for NaN.
    NULL inputs give NULL, which filters treat as false.
    """
    return F.when(F.isnan(a) | F.isnan(b), F.lit(False)).otherwise(a > b)


def pct_change(c: str | Column, n: int, w: WindowSpec) -> Column:
    """Fractional change of ``c`` against the row ``n`` rows back in window ``w``.

    Division follows IEEE rules as a pandas ``pct_change`` would: a zero base
    gives +/-Infinity by the sign of the value, 0/0 and infinity over infinity give 0, and rows without a
    base (the first ``n`` of a partition) give 0.
    """
    x = _col(c)
    base = F.lag(x, n).over(w)
    return (
        F.when(base.isNull(), F.lit(0.0))
        .when(base == 0, F.when(x > 0, F.lit(float("inf"))).when(x < 0, F.lit(float("-inf"))).otherwise(F.lit(0.0)))
        .otherwise(F.nanvl(x / base - F.lit(1.0), F.lit(0.0)))
    )


def resolve_as_of(as_of: str | datetime | None) -> str:
    """Normalise an as-of moment to an ISO text; ``None`` means now, in UTC."""
    if as_of is None:
        return datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
    if isinstance(as_of, datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(timezone.utc).replace(tzinfo=None)
        return as_of.isoformat(sep=" ", timespec="microseconds")
    return str(as_of)


def as_of_column(as_of: str | datetime | None) -> Column:
    """The as-of moment as a TIMESTAMP_NTZ literal.

    ``lit(datetime)`` would make a zoned timestamp that moves with the session
    zone, so the value travels as text and is cast.
    """
    return F.lit(resolve_as_of(as_of)).cast("timestamp_ntz")


def parse_period(period: str) -> tuple[int, str]:
    """Parse '30 days', '3 months', '1 year' into (amount, SQL interval unit)."""
    m = re.fullmatch(r"\s*(\d+)\s+([A-Za-z]+)\s*", period or "")
    if not m or m.group(2).lower() not in _PERIOD_UNITS:
        raise ValueError(f"unsupported period {period!r}; use e.g. '30 days' or '3 months'")
    return int(m.group(1)), _PERIOD_UNITS[m.group(2).lower()]


def trailing_cutoff(as_of: str | datetime | None, period: str) -> Column:
    """``as_of`` minus ``period``; month arithmetic clamps to the month's last day."""
    amount, unit = parse_period(period)
    return as_of_column(as_of) - F.expr(f"INTERVAL {amount} {unit}")


def asset_window(key: str = "coin_id", order: str = "date") -> WindowSpec:
    """One asset's rows in time order, the frame of every row-offset KPI."""
    return Window.partitionBy(key).orderBy(order)
