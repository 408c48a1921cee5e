"""Order validity, derived fields and KPI aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojista.functions.status import current_status_class, is_cancelled_order, payment_method_class
from lojista.functions.time import month_start
from lojista.operators.versions import current_orders

MAX_VALID_AMOUNT = 50000


def validity(max_amount: float = MAX_VALID_AMOUNT) -> Column:
    """Account id and time present and ``0 < amount < max_amount``."""
    return (F.col("account_id").isNotNull() & F.col("created_at").isNotNull()
            & F.coalesce((F.col("amount") > 0) & (F.col("amount") < max_amount), F.lit(False)))


def valid_orders(orders: DataFrame, max_amount: float = MAX_VALID_AMOUNT) -> DataFrame:
    """Current, valid orders with ``method`` and UTC ``month`` added."""
    return (current_orders(orders).filter(validity(max_amount))
            .withColumn("method", payment_method_class("payment_method"))
            .withColumn("month", month_start("created_at")))


def with_order_fields(df: DataFrame) -> DataFrame:
    """Adds ``status`` (current-system class), ``method`` and UTC ``month``."""
    return (df.withColumn("status", current_status_class())
            .withColumn("method", payment_method_class("payment_method"))
            .withColumn("month", month_start("created_at")))


def _count_sum(cond: Column, name: str, amount: Column) -> list[Column]:
    return [F.count_if(cond).alias(f"{name}_orders"),
            F.coalesce(F.sum(F.when(cond, amount)), F.lit(0)).cast("decimal(28,2)").alias(f"{name}_amount")]


def mix_aggregates(amount: str | Column = "amount", paid: bool = False) -> list[Column]:
    """Pix, card, (paid) and all-order counts and amounts; ``method`` must exist."""
    amt = F.col(amount) if isinstance(amount, str) else amount
    out = (_count_sum(F.col("method") == "pix", "pix", amt)
           + _count_sum(F.col("method") == "card", "card", amt))
    if paid:
        out += _count_sum(F.coalesce(F.col("is_paid"), F.lit(False)), "paid", amt)
    out += [F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum(amt), F.lit(0)).cast("decimal(28,2)").alias("amount")]
    return out


def kpi_aggregates() -> list[Column]:
    """A1 measures: all, paid, cancelled and pending counts and amounts.

    Paid is the paid flag and cancelled the status or cancel flag, so the two
    may overlap. Pending is flag false and not cancelled; a NULL flag is
    neither paid nor pending. NULL amounts count as 0.
    """
    amt = F.coalesce(F.col("amount"), F.lit(0))
    paid = F.coalesce(F.col("is_paid"), F.lit(False))
    cancelled = is_cancelled_order("order_status", "is_canceled")
    pending = F.coalesce(~F.col("is_paid"), F.lit(False)) & ~cancelled

    def cs(cond: Column, name: str) -> list[Column]:
        return [F.count_if(cond).alias(f"{name}_orders"),
                F.sum(F.when(cond, amt).otherwise(0)).cast("decimal(28,2)").alias(f"{name}_amount")]

    return ([F.count(F.lit(1)).alias("orders"), F.sum(amt).cast("decimal(28,2)").alias("amount")]
            + cs(paid, "paid") + cs(cancelled, "cancelled") + cs(pending, "pending"))
