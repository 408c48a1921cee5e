"""Freight: per-order parcel cost against the charged freight, and monthly
cost and charge totals per account from both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.functions.money import freight_amount
from lojista.functions.text import blank_to_null, squish
from lojista.functions.time import month_start
from lojista.operators.versions import current_orders
from lojista.plans.sql_common import CURRENT_ORDERS_CTE
from lojista.sources.tables import Tables


def parcel_costs(costs: DataFrame) -> DataFrame:
    """Parcel costs summed per ``(account_id, order_number)``, read from the
    parcel key (account, underscore, order number) before any join, so the
    join meets one row per order. ``cost`` is NULL when no parcel is readable."""
    parts = F.split(F.col("parcel_key"), "_", 2)
    keyed = costs.select(
        F.nullif(squish(parts[0]), F.lit("")).try_cast("bigint").alias("account_id"),
        F.nullif(squish(F.get(parts, F.lit(1))), F.lit("")).try_cast("bigint").alias("order_number"),
        freight_amount("cost_text").alias("_cost"))
    return (keyed.filter(F.col("order_number").isNotNull())
            .groupBy("account_id", "order_number").agg(F.sum("_cost").cast("decimal(28,2)").alias("cost")))


def freight_margin(orders: DataFrame, costs: DataFrame, carrier: str) -> DataFrame:
    """One carrier's dated orders with summed parcel cost, charged freight,
    their margin (NULL if either is missing) and whether a label exists."""
    cur = current_orders(orders).filter((F.lower(squish("carrier")) == carrier.lower())
                                        & F.col("created_at").isNotNull())
    return (cur.join(parcel_costs(costs), ["account_id", "order_number"], "left")
            .select("order_id", "account_id", "order_number", "created_at", "cost",
                    F.col("freight_quote").alias("charge"),
                    (F.col("freight_quote") - F.col("cost")).cast("decimal(28,2)").alias("margin"),
                    blank_to_null("label_url").isNotNull().alias("has_label")))


def run_freight_margin(spark: SparkSession, root: str, carrier: str = "carrier_one") -> DataFrame:
    t = Tables(spark, root)
    return freight_margin(t.shop_orders, t.freight_costs, carrier)


PARCELS_CTE = """pk AS (SELECT TRY_CAST(nullif(trim(split_part(parcel_key, '_', 1)), '') AS BIGINT) AS account_id,
              TRY_CAST(nullif(trim(substr(parcel_key, strpos(parcel_key, '_') + 1)), '') AS BIGINT) AS order_number,
              TRY_CAST(nullif(regexp_extract(replace(regexp_replace(cost_text, 'R\\$|\\s', '', 'g'), ',', '.'),
                                             '^([0-9]+(\\.[0-9]+)?)', 1), '') AS DECIMAL(38,10)) AS c
       FROM freight_costs WHERE strpos(parcel_key, '_') > 0),
pc AS (SELECT account_id, order_number, sum(round(c, 2))::DECIMAL(28,2) AS cost FROM pk
       WHERE order_number IS NOT NULL GROUP BY ALL)"""

FREIGHT_MARGIN_SQL = "WITH " + CURRENT_ORDERS_CTE + ",\n" + PARCELS_CTE + """
SELECT o.order_id, o.account_id, o.order_number, o.created_at, pc.cost, o.freight_quote AS charge,
       (o.freight_quote - pc.cost)::DECIMAL(28,2) AS margin, nullif(trim(o.label_url), '') IS NOT NULL AS has_label
FROM cur o LEFT JOIN pc ON pc.account_id = o.account_id AND pc.order_number = o.order_number
WHERE lower(trim(o.carrier)) = 'carrier_one' AND o.created_at IS NOT NULL"""


def freight_monthly_totals(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Parcel costs (dated by their order) and charged freight of current
    orders, bag-unioned and summed per account and UTC month; months where
    neither total is positive are dropped."""
    cur = current_orders(orders).withColumn("month", month_start("created_at"))
    cost_feed = (parcel_costs(costs).join(cur.select("account_id", "order_number", "month"),
                                          ["account_id", "order_number"])
                 .select("account_id", "month", "cost", F.lit(None).cast("decimal(18,2)").alias("charge")))
    charge_feed = cur.select("account_id", "month", F.lit(None).cast("decimal(28,2)").alias("cost"),
                             F.col("freight_quote").alias("charge"))
    totals = cost_feed.unionByName(charge_feed).groupBy("account_id", "month").agg(
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,2)").alias("cost"),
        F.coalesce(F.sum("charge"), F.lit(0)).cast("decimal(28,2)").alias("charge"),
        F.count("charge").alias("charged_orders"))
    return totals.filter((F.col("cost") > 0) | (F.col("charge") > 0))


def run_freight_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return freight_monthly_totals(t.shop_orders, t.freight_costs)


FREIGHT_MONTHLY_TOTALS_SQL = "WITH " + CURRENT_ORDERS_CTE + ",\n" + PARCELS_CTE + """,
c AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM cur),
u AS (SELECT c.account_id, c.month, pc.cost, NULL::DECIMAL(18,2) AS charge FROM pc JOIN c
        ON c.account_id = pc.account_id AND c.order_number = pc.order_number
      UNION ALL SELECT account_id, month, NULL, freight_quote FROM c),
t AS (SELECT account_id, month, coalesce(sum(cost), 0)::DECIMAL(28,2) AS cost,
             coalesce(sum(charge), 0)::DECIMAL(28,2) AS charge, count(charge)::BIGINT AS charged_orders
      FROM u GROUP BY ALL)
SELECT * FROM t WHERE cost > 0 OR charge > 0"""
