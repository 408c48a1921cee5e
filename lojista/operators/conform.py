"""Give loosely kept rows fixed, typed columns and set unusable ones aside with a reason."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojista.functions.text import squish


@dataclass(frozen=True)
class Field:
    """A column filled from cells under any of ``headers``, written in lower case without blanks or punctuation."""

    name: str
    headers: tuple[str, ...]
    parse: Callable[[Column], Column] | None = None
    default: object = None


def header_key(header: Column) -> Column:
    """Letters and digits of a header, in lower case."""
    return F.regexp_replace(F.lower(header), r"[^\p{L}\p{N}]", "")


def conform_cells(rows: DataFrame, fields: list[Field], keep: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """One typed row for each sheet row, whatever the order and spelling of its headers.

    A field takes its first value that isn't blank, from left to right and trimmed; without one it takes its default.
    """
    placed = F.array_sort(F.transform("cells", lambda cell, place: F.struct(
        cell["col_no"], place, header_key(cell["header"]).alias("header"), squish(cell["value"]).alias("value"))))
    filled = rows.select(*keep, F.filter(placed, lambda cell: cell["value"] != "").alias("cells"))

    def column(field: Field) -> Column:
        text = F.get(F.filter("cells", lambda cell: cell["header"].isin(*field.headers)), F.lit(0))["value"]
        value = field.parse(text) if field.parse else text
        return (value if field.default is None else F.coalesce(value, F.lit(field.default))).alias(field.name)

    return filled.select(*keep, *[column(field) for field in fields])


def ignored_headers(rows: DataFrame, fields: list[Field]) -> DataFrame:
    """Headers that no field reads, with the number of filled cells below each."""
    known = [header for field in fields for header in field.headers]
    cells = rows.select(F.explode("cells").alias("cell")).filter((squish("cell.value") != "") & (squish("cell.header") != ""))
    return cells.filter(~header_key(F.col("cell.header")).isin(*known)).groupBy(F.col("cell.header").alias("header")).agg(
        F.count(F.lit(1)).alias("cells"))


def first_reason(rules: Mapping[str, Column]) -> Column:
    """Name of the first rule that a row breaks, null for rows that keep them all."""
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules.items()])
