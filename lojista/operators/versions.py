"""Pick one version per key: latest row, or the per-column maximum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    Written as ``row_number() == 1`` so the optimizer inserts a partial
    per-partition group limit before the shuffle (``WindowGroupLimit``): each
    map task ships at most one row per key, whatever the key's skew.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "n") -> DataFrame:
    """The first ``n`` rows per key under ``order``, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def current_orders(orders: DataFrame) -> DataFrame:
    """Current version of each order: the latest ``updated_at``; among equal
    times the greatest payment status (NULL lowest). Exact repeats collapse."""
    return latest_per_key(orders, ["order_id"],
                          [F.col("updated_at").desc_nulls_last(),
                           F.col("payment_status").desc_nulls_last()])


def latest_ticket_versions(tickets: DataFrame) -> DataFrame:
    """Latest version of each ticket: greatest ``modified_at``, then stage
    code, then subject (NULLs lowest)."""
    return latest_per_key(tickets, ["ticket_id"],
                          [F.col("modified_at").desc_nulls_last(),
                           F.col("stage_code").desc_nulls_last(),
                           F.col("subject").desc_nulls_last()])


def collapse_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key holding the maximum of **each column independently**
    over non-NULL values, so a result row may mix versions.

    A plain hash aggregate with map-side partial aggregation; text compares by
    code point and booleans order false < true.
    """
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others]).select(*df.columns)
