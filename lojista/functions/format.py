"""Export formatting: Brazilian money and dates, month labels, yes/no words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lojista.functions.text import col

# Portuguese month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")


def brl(c: str | Column) -> Column:
    """``R$ 1.234,56``: dot thousands, comma decimals, rounded half-up."""
    amount = F.round(col(c).cast("decimal(38,4)"), 2)
    return F.concat(F.lit("R$ "), F.translate(F.format_number(amount, 2), ",.", ".,"))


def br_date(c: str | Column) -> Column:
    return F.date_format(col(c), "dd/MM/yyyy")


def month_label(c: str | Column) -> Column:
    """``jan/2025`` style label of a date's month."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.concat(F.element_at(names, F.month(col(c))), F.lit("/"), F.year(col(c)).cast("string"))


def yes_no(c: str | Column, yes: str = "sim", no: str = "nao") -> Column:
    return F.when(F.coalesce(col(c), F.lit(False)), F.lit(yes)).otherwise(F.lit(no))
