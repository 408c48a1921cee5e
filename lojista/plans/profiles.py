"""Common values of text columns, found before rules are written for them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lojista.sources.tables import Tables

PROFILED = ("shop_orders", "legacy_orders", "companies", "company_registry", "invoice_items", "tickets")
MIN_PERCENT = 1


def frequent_values(df: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Every value that fills at least ``min_percent`` of the rows in a text column, with its exact count; null is a value too.

    A mergeable summary of each column finds the candidates in a first pass. It misses none, as its error stays below a
    tenth of the share asked for. A second pass counts only the candidates, so the many rare values are never shuffled.
    Candidates are at most twice 100 / ``min_percent`` for each column.
    """
    columns = [field.name for field in df.schema if isinstance(field.dataType, StringType)]
    most, tracked = 2 * (100 // min_percent), 10_000 // min_percent
    found = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        F.call_function("approx_top_k", df[c], F.lit(most), F.lit(tracked))["item"].alias(c) for c in columns]).first()
    cells = F.array(*[F.when(df[c].isNull() | df[c].isin(found[c]), F.struct(F.lit(c).alias("column_name"), df[c].alias("value"))) for c in columns])
    counted = df.select(F.explode(F.array_compact(cells)).alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter(100 * F.col("rows") >= min_percent * found["_rows"]).withColumn("share", F.col("rows") / F.lit(found["_rows"]))


def run_frequent_values(spark: SparkSession, root: str, names: tuple[str, ...] = PROFILED) -> DataFrame:
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [frequent_values(t[name]).select(F.lit(name).alias("table_name"), "*") for name in names])
