"""Checks of card payments across the order system and the payment provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.functions.status import payment_method_class
from lojista.functions.text import squish
from lojista.operators.conform import first_reason
from lojista.operators.versions import current_orders
from lojista.plans.receivables import COLLAPSED_CTE, collapse_receivables
from lojista.plans.sql_common import CURRENT_ORDERS_CTE, METHOD_SQL
from lojista.sources.tables import Tables

# Rounding allowed for each instalment.
CENT = 0.01


def payment_reconciliation(orders: DataFrame, purchases: DataFrame, receivables: DataFrame) -> DataFrame:
    """Money of each order as the order system, the provider's purchases and its instalments state it.

    The three sides are stacked and added up by order, which shuffles each once and needs no outer join. An order whose
    values differ by more than a cent for each instalment is ``different``.
    """
    paid = current_orders(orders).filter(F.col("is_paid") & (payment_method_class("payment_method") == "card")).select(
        "order_id", F.coalesce("transaction_value", "amount", F.lit(0)).alias("order_value"))
    newest = purchases.groupBy("purchase_id").agg(F.max(F.struct("generated_at", "updated_at", "status", "amount_cents", "order_id")).alias("newest"))
    bought = newest.select("newest.order_id", (F.col("newest.amount_cents").cast("decimal(26,0)") / 100).alias("purchase_value"))
    due = collapse_receivables(receivables).select("order_id", F.col("gross").alias("receivables_value"), F.lit(1).alias("installments"))
    sides = paid.unionByName(bought, allowMissingColumns=True).unionByName(due, allowMissingColumns=True).filter(squish("order_id") != "")
    values = ("order_value", "purchase_value", "receivables_value")
    found = sides.groupBy("order_id").agg(*[F.sum(c).cast("decimal(28,2)").alias(c) for c in values],
                                          F.coalesce(F.sum("installments"), F.lit(0)).alias("installments"))
    gaps = {f"{c.removesuffix('_value')}_gap": (F.col(c) - F.col("order_value")).cast("decimal(28,2)") for c in values[1:]}
    found = found.withColumns(gaps)
    allowed = F.greatest("installments", F.lit(1)) * F.lit(CENT).cast("decimal(3,2)")
    no_purchase, no_receivables = F.col("purchase_value").isNull(), F.col("receivables_value").isNull()
    state = first_reason({"no_card_order": F.col("order_value").isNull(), "no_payment": no_purchase & no_receivables,
                          "incomplete": no_purchase | no_receivables, "different": F.greatest(*[F.abs(c) for c in gaps]) > allowed})
    return found.withColumn("state", F.coalesce(state, F.lit("equal")))


def run_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return payment_reconciliation(t.shop_orders, t.purchases, t.receivables)


PAYMENT_RECONCILIATION_SQL = "WITH " + CURRENT_ORDERS_CTE + ",\n" + COLLAPSED_CTE + """,
o AS (SELECT order_id, coalesce(transaction_value, amount, 0) AS v FROM cur
      WHERE is_paid AND trim(order_id) <> '' AND (""" + METHOD_SQL + """) = 'card'),
p AS (SELECT order_id, sum(amount_cents) / 100 AS v FROM (
        SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id
          ORDER BY generated_at DESC, updated_at DESC, status DESC, amount_cents DESC, order_id DESC) = 1)
      WHERE trim(order_id) <> '' GROUP BY order_id),
r AS (SELECT order_id, sum(gross) AS v, count(*) AS n FROM col WHERE trim(order_id) <> '' GROUP BY order_id),
j AS (SELECT order_id, o.v::DECIMAL(28,2) AS order_value, p.v::DECIMAL(28,2) AS purchase_value, r.v::DECIMAL(28,2) AS receivables_value,
             coalesce(r.n, 0)::BIGINT AS installments
      FROM o FULL JOIN p USING (order_id) FULL JOIN r USING (order_id)),
g AS (SELECT *, purchase_value - order_value AS purchase_gap, receivables_value - order_value AS receivables_gap FROM j)
SELECT *, CASE WHEN order_value IS NULL THEN 'no_card_order' WHEN purchase_value IS NULL AND receivables_value IS NULL THEN 'no_payment'
               WHEN purchase_value IS NULL OR receivables_value IS NULL THEN 'incomplete'
               WHEN abs(purchase_gap) * 100 > greatest(installments, 1) OR abs(receivables_gap) * 100 > greatest(installments, 1) THEN 'different'
               ELSE 'equal' END AS state FROM g"""
