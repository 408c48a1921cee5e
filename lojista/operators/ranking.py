"""Sorting, paging and ranks over whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lojista.session import ensure_checkpoint_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered from 1.

    Each task keeps its own top ``k`` before the single final merge, so only
    ``k`` rows per partition cross the network.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def page(df: DataFrame, order: Sequence[Column], page_no: int, size: int,
         position_col: str = "position") -> DataFrame:
    """Rows ``page_no * size + 1`` to ``(page_no + 1) * size`` under a total
    ``order``, with their 1-based position. A top-k, never a full sort."""
    end = (page_no + 1) * size
    return top_k(df, order, end, position_col).filter(F.col(position_col) > page_no * size)


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Dense 1-based row numbers (BIGINT) under a total ``order`` without
    moving the whole table into one task.

    Rows are range-partitioned on the order, numbered inside each range, and
    shifted by the row count of all earlier ranges (one row per partition,
    broadcast). The ranged rows are checkpointed so the counts and the
    numbering see the same partitioning even if a task is retried.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_off"))
