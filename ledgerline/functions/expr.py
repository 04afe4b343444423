"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from ledgerline.sources.schemas import SUM_MONEY


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def person_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first || ' ' || last``; NULL when either part is NULL."""
    return F.concat(col_or(first), F.lit(" "), col_or(last))


def contains_ci(column: str | Column, term: str) -> Column:
    """``column`` contains ``term`` ignoring case (Unicode lower-casing).

    The term is matched literally: ``%`` and ``_`` are ordinary characters.
    NULL never matches.
    """
    return F.coalesce(F.lower(col_or(column)).contains(F.lower(F.lit(term))), F.lit(False))


def search_any(columns: Iterable[str | Column], term: str | None) -> Column:
    """True when any of ``columns`` contains ``term``; always true without a term."""
    if term is None or term == "":
        return F.lit(True)
    cond = F.lit(False)
    for c in columns:
        cond = cond | contains_ci(c, term)
    return cond


def sum0(column: str | Column) -> Column:
    """Sum as ``decimal(22,2)``, 0 when there is nothing to add."""
    return F.coalesce(F.sum(col_or(column)), F.lit(0)).cast(SUM_MONEY)


def sum_money(column: str | Column) -> Column:
    """Sum as ``decimal(22,2)``, NULL when there is nothing to add."""
    return F.sum(col_or(column)).cast(SUM_MONEY)


def avg_double(column: str | Column) -> Column:
    """Mean as a double, NULL when there is no value."""
    return F.avg(col_or(column)).cast(DoubleType())


def avg0(column: str | Column) -> Column:
    """Mean as a double, 0 when there is no value."""
    return F.coalesce(F.avg(col_or(column)).cast(DoubleType()), F.lit(0.0))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a long."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast(LongType())


def pct_change(current: str | Column, previous: str | Column) -> Column:
    """``round((current - previous) / previous * 100, 1)`` half-up; 0 unless previous > 0.

    Computed in exact decimal arithmetic, then returned as a double.
    """
    cur, prev = col_or(current), col_or(previous)
    ratio = F.round((cur - prev) * F.lit(100) / prev, 1)
    return F.when(prev > 0, ratio).otherwise(F.lit(0)).cast(DoubleType())


def month_abbr(date: str | Column) -> Column:
    """English three-letter month name (Jan…Dec)."""
    return F.date_format(col_or(date), "MMM")


def weekday_abbr(date: str | Column) -> Column:
    """English three-letter weekday name (Mon…Sun)."""
    return F.date_format(col_or(date), "EEE")


def money_label(amount: str | Column, currency: str | Column | None = None) -> Column:
    """``1,590 DA``: thousands separators, at most three decimals, then the currency."""
    text = F.call_function("format_number", F.round(col_or(amount), 3), F.lit("#,##0.###"))
    cur = F.lit("DA") if currency is None else F.coalesce(col_or(currency), F.lit("DA"))
    return F.concat(text, F.lit(" "), cur)


def in_year(date: str | Column, year: int) -> Column:
    """``date`` lies in ``year``, written as a range so that it reaches the scan."""
    d = col_or(date)
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def previous_month(year: int, month: int) -> tuple[int, int]:
    return (year - 1, 12) if month == 1 else (year, month - 1)


def in_month(date: str | Column, year: int, month: int) -> Column:
    start, end = month_bounds(year, month)
    d = col_or(date)
    return (d >= F.lit(start)) & (d < F.lit(end))


def ts_lit(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_date(as_of: dt.datetime) -> dt.date:
    return as_of.date()
