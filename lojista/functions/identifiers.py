"""Tax ids, phone numbers and account ids as digit keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lojista.functions.text import col, squish


def digits(c: str | Column) -> Column:
    """Only the digits; NULL when there are none."""
    return F.nullif(F.regexp_replace(col(c), r"[^0-9]", ""), F.lit(""))


def tax_root(tax_digits: str | Column) -> Column:
    """First 8 digits of a 14-digit company tax id."""
    d = col(tax_digits)
    return F.when(F.length(d) == 14, F.substring(d, 1, 8))


def tax_branch(tax_digits: str | Column) -> Column:
    """Digits 9-12 (the branch number) of a 14-digit company tax id."""
    d = col(tax_digits)
    return F.when(F.length(d) == 14, F.substring(d, 9, 4))


def phone_digits(c: str | Column) -> Column:
    """Phone digits without the country code 55 when longer than 11."""
    d = digits(c)
    return F.when((F.length(d) > 11) & d.startswith("55"), F.substring(d, 3, 1 << 20)).otherwise(d)


def phone_key(c: str | Column) -> Column:
    """Last 10 phone digits; NULL under 10 digits."""
    d = phone_digits(c)
    return F.when(F.length(d) >= 10, F.substring(d, -10, 10))


def account_id_from_text(c: str | Column) -> Column:
    """Account id given as text, possibly ending in ``.0``, as BIGINT."""
    t = F.regexp_replace(squish(col(c)), r"\.0+$", "")
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))
