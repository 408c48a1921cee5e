"""Calendar periods, ISO weeks and local-time shifts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lojista.functions.text import col


def month_start(c: str | Column) -> Column:
    """First day of the calendar month as a DATE."""
    return F.trunc(F.to_date(col(c)), "MM")


def shift_hours(c: str | Column, hours: int) -> Column:
    """Timestamp moved by a fixed number of hours (a fixed-offset zone)."""
    return col(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def iso_week_year(c: str | Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), F.to_date(col(c)))


def iso_week_label(c: str | Column) -> Column:
    """``YYYY-Www`` using the ISO week-year (2024-12-30 is 2025-W01)."""
    d = F.to_date(col(c))
    return F.format_string("%04d-W%02d", iso_week_year(d), F.weekofyear(d))


def iso_week_key(c: str | Column) -> Column:
    """Sortable ISO week number: week-year * 100 + week."""
    d = F.to_date(col(c))
    return (iso_week_year(d) * 100 + F.weekofyear(d)).cast("int")


def roll_weekend_to_monday(d: str | Column) -> Column:
    """Saturday and Sunday move to the next Monday; no holiday calendar."""
    d = col(d)
    dow = F.dayofweek(d)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_add(d, 2)).when(dow == 1, F.date_add(d, 1)).otherwise(d)


def as_date(value) -> Column:
    """A literal date from ``YYYY-MM-DD`` text or a date object."""
    return F.lit(str(value)).cast("date")
