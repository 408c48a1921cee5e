"""Money written as locale text, plain numbers or cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lojista.functions.text import col

DECIMAL = "decimal(18,2)"


def freight_amount(c: str | Column) -> Column:
    """Carrier cost text: ``R$`` and spaces dropped, comma as the point, the
    leading number read; NULL when no number leads."""
    t = F.regexp_replace(F.regexp_replace(col(c), r"R\$|\s", ""), ",", ".")
    num = F.regexp_extract(t, r"^([0-9]+(\.[0-9]+)?)", 1)
    return F.when(num != "", F.round(num.try_cast("decimal(38,10)"), 2).cast(DECIMAL))


def billing_amount(c: str | Column) -> Column:
    """Billing text: dots are thousands marks only when a comma is present;
    unreadable text is 0."""
    t = F.regexp_replace(col(c), r"R\$|\s", "")
    t = F.when(F.contains(t, F.lit(",")), F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")).otherwise(t)
    num = F.regexp_extract(t, r"^(-?[0-9]+(\.[0-9]+)?)", 1)
    parsed = F.when(num != "", F.round(num.try_cast("decimal(38,10)"), 2))
    return F.coalesce(parsed, F.lit(0)).cast(DECIMAL)


def cents(c: str | Column) -> Column:
    """Integer cents to a decimal amount."""
    return (col(c).cast("decimal(38,0)") / 100).cast("decimal(28,2)")


def half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero (``round`` on decimals does this)."""
    return F.round(col(c), scale)
