"""What accounts sell under each of their subscription plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.functions.text import blank_to_null, squish
from lojista.functions.time import as_date
from lojista.operators.asof import with_current_state
from lojista.operators.orders import valid_orders
from lojista.plans.sql_common import VALID_ORDERS_CTE
from lojista.sources.tables import Tables

DEFAULT_AS_OF = "2026-04-01"


def plan_periods(items: DataFrame, customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Periods of each account under one plan, read from the invoice items due before ``as_of``.

    Of the items due on one day that with the greatest invoice id counts. A plan spelled in another case is the same plan.
    """
    billed = items.select("customer_id", "invoice_id", blank_to_null("plan").alias("plan"), F.col("due_date").alias("started_on")).filter(
        (F.col("started_on") < as_date(as_of)) & F.col("plan").isNotNull() & (F.lower(squish(items["status"])) != "canceled"))
    owners = customers.select("customer_id", "account_id").filter(F.col("account_id").isNotNull())
    daily = billed.join(owners, "customer_id").groupBy("account_id", "started_on").agg(F.max(F.struct("invoice_id", "plan"))["plan"].alias("plan"))
    by_account = Window.partitionBy("account_id").orderBy("started_on")
    changed = F.coalesce(F.lower("plan") != F.lower(F.lag("plan").over(by_account)), F.lit(True))
    return daily.withColumn("_changed", changed).filter("_changed").select(
        "account_id", "started_on", F.lead("started_on").over(by_account).alias("ended_on"), "plan", F.lag("plan").over(by_account).alias("previous_plan"))


def plan_change_impact(items: DataFrame, customers: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid orders of each account under each of its plans, as a total, for 30 days, and against the plan before.

    Orders are added up by day before they meet the plans, so an account's size doesn't matter.
    """
    sales = (valid_orders(orders).filter(F.col("created_at") < as_date(as_of)).groupBy("account_id", F.to_date("created_at").alias("started_on"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")))
    dated = with_current_state(sales, plan_periods(items, customers, as_of), "account_id", "started_on").filter(F.col("state").isNotNull())
    totals = dated.groupBy("state").agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                                        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount")).select("state.*", "orders", "amount")
    days = F.date_diff(F.coalesce("ended_on", as_date(as_of)), "started_on")
    totals = totals.withColumn("monthly_amount", 30 * F.col("amount").cast("double") / days)
    before = F.lag("monthly_amount").over(Window.partitionBy("account_id").orderBy("started_on"))
    return totals.withColumn("change", F.try_divide("monthly_amount", before) - 1)


def run_plan_change_impact(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plan_change_impact(t.invoice_items, t.billing_customers, t.shop_orders)


PLAN_CHANGE_IMPACT_SQL = "WITH " + VALID_ORDERS_CTE + """,
billed AS (
  SELECT c.account_id, i.due_date, arg_max(trim(i.plan), (i.invoice_id, trim(i.plan))) AS plan
  FROM invoice_items i JOIN billing_customers c USING (customer_id)
  WHERE i.due_date < DATE '2026-04-01' AND trim(i.plan) <> '' AND lower(trim(i.status)) <> 'canceled' AND c.account_id IS NOT NULL
  GROUP BY ALL),
starts AS (
  SELECT account_id, due_date AS started_on, plan FROM billed
  QUALIFY lower(plan) IS DISTINCT FROM lag(lower(plan)) OVER (PARTITION BY account_id ORDER BY due_date)),
periods AS (
  SELECT *, lead(started_on) OVER w AS ended_on, lag(plan) OVER w AS previous_plan
  FROM starts WINDOW w AS (PARTITION BY account_id ORDER BY started_on)),
sold AS (
  SELECT p.account_id, p.started_on, p.ended_on, p.plan, p.previous_plan, count(v.order_id)::BIGINT AS orders,
         coalesce(sum(v.amount), 0)::DECIMAL(28,2) AS amount
  FROM periods p LEFT JOIN valid v ON v.account_id = p.account_id AND v.created_at >= p.started_on
    AND v.created_at < coalesce(p.ended_on, DATE '2026-04-01')
  GROUP BY ALL),
rated AS (SELECT *, 30 * amount::DOUBLE / date_diff('day', started_on, coalesce(ended_on, DATE '2026-04-01')) AS monthly_amount FROM sold)
SELECT *, monthly_amount / nullif(lag(monthly_amount) OVER (PARTITION BY account_id ORDER BY started_on), 0) - 1 AS change FROM rated"""
