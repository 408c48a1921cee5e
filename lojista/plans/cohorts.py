"""Account cohorts: first full month, new payment adopters, order milestones
and activity spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.functions.time import as_date
from lojista.operators.accounts import active_accounts, head_offices
from lojista.operators.orders import mix_aggregates, valid_orders
from lojista.operators.versions import top_n_per_key
from lojista.plans.sql_common import ACTIVE_ACCOUNT_SQL, VALID_ORDERS_CTE, mix_sql
from lojista.sources.tables import Tables

PRODUCT_METHODS = ("pix", "card")
DEFAULT_AS_OF = "2026-04-01"


def first_full_month_cohort(orders: DataFrame, accounts: DataFrame, since: str, as_of: str) -> DataFrame:
    """Accounts whose first valid order ever is on or after ``since``, with the
    payment mix of the calendar month after their first order's month.

    That month must have ended before ``as_of`` and hold at least one valid
    order of the account. Only active accounts (sales module, no test marker)
    are kept.
    """
    valid = valid_orders(orders)
    monthly = valid.groupBy("account_id", "month").agg(
        F.min("created_at").alias("first_in_month"), *mix_aggregates(paid=True))
    per_account = Window.partitionBy("account_id")
    cohort = (monthly
              .withColumn("first_order_at", F.min("first_in_month").over(per_account))
              .withColumn("full_month", F.add_months(F.trunc(F.to_date("first_order_at"), "MM"), 1))
              .filter((F.col("month") == F.col("full_month"))
                      & (F.col("first_order_at") >= as_date(since))
                      & (F.add_months(F.col("full_month"), 1) <= as_date(as_of))))
    active = active_accounts(accounts, excluded_partners=None).select("account_id")
    return (cohort.join(active, "account_id", "left_semi")
            .select("account_id", "first_order_at", "full_month", "pix_orders", "pix_amount",
                    "card_orders", "card_amount", "paid_orders", "paid_amount", "orders", "amount"))


def run_first_full_month_cohort(spark: SparkSession, root: str, since: str = "2025-01-01",
                                as_of: str = "2026-04-01") -> DataFrame:
    t = Tables(spark, root)
    return first_full_month_cohort(t.shop_orders, t.accounts, since, as_of)


FIRST_FULL_MONTH_COHORT_SQL = "WITH " + VALID_ORDERS_CTE + """,
firsts AS (SELECT account_id, min(created_at) AS first_order_at,
                  CAST(date_trunc('month', min(created_at)) + INTERVAL 1 MONTH AS DATE) AS full_month
           FROM valid GROUP BY account_id)
SELECT v.account_id, f.first_order_at, f.full_month,
       """ + mix_sql(paid=True) + """
FROM valid v JOIN firsts f ON v.account_id = f.account_id AND v.month = f.full_month
WHERE f.first_order_at >= DATE '2025-01-01'
  AND f.full_month + INTERVAL 1 MONTH <= DATE '2026-04-01'
  AND v.account_id IN (SELECT account_id FROM accounts WHERE """ + ACTIVE_ACCOUNT_SQL + """)
GROUP BY v.account_id, f.first_order_at, f.full_month"""


def new_payment_adopters(orders: DataFrame, companies: DataFrame, since: str) -> DataFrame:
    """Accounts whose first valid pix or card order is on or after ``since``;
    one row per month from the adoption month to the account's last month
    with valid orders, empty months as zeros, with the head office."""
    valid = valid_orders(orders)
    product = F.col("method").isin(*PRODUCT_METHODS)
    monthly = valid.groupBy("account_id", "month").agg(
        F.min(F.when(product, F.col("created_at"))).alias("first_product"), *mix_aggregates())
    spans = (monthly.groupBy("account_id")
             .agg(F.min("first_product").alias("adopted_at"), F.max("month").alias("last_month"))
             .filter(F.col("adopted_at") >= as_date(since)))
    spine = spans.select(
        "account_id", "adopted_at",
        F.explode(F.sequence(F.trunc(F.to_date("adopted_at"), "MM"), F.col("last_month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    measures = ["pix_orders", "pix_amount", "card_orders", "card_amount", "orders", "amount"]
    filled = (spine.join(monthly.drop("first_product"), ["account_id", "month"], "left")
              .join(head_offices(companies), "account_id", "left"))
    return filled.select("account_id", "adopted_at", "month", "head_company_id",
                         *[F.coalesce(F.col(m), F.lit(0).cast(monthly.schema[m].dataType)).alias(m)
                           for m in measures])


def run_new_payment_adopters(spark: SparkSession, root: str, since: str = "2025-06-01") -> DataFrame:
    t = Tables(spark, root)
    return new_payment_adopters(t.shop_orders, t.companies, since)


NEW_PAYMENT_ADOPTERS_SQL = "WITH " + VALID_ORDERS_CTE + """,
spans AS (SELECT account_id, min(created_at) FILTER (WHERE method IN ('pix', 'card')) AS adopted_at,
                 max(month) AS last_month
          FROM valid GROUP BY account_id),
adopters AS (SELECT * FROM spans WHERE adopted_at >= DATE '2025-06-01'),
spine AS (SELECT account_id, adopted_at, CAST(m AS DATE) AS month
          FROM adopters, LATERAL (SELECT unnest(generate_series(date_trunc('month', adopted_at),
                                                                CAST(last_month AS TIMESTAMP), INTERVAL 1 MONTH)) AS m)),
monthly AS (SELECT account_id, month, """ + mix_sql() + """ FROM valid GROUP BY account_id, month),
heads AS (SELECT account_id, company_id AS head_company_id FROM (
            SELECT account_id, company_id, row_number() OVER (PARTITION BY account_id
                   ORDER BY created_at ASC NULLS LAST, company_id) AS rn
            FROM companies WHERE account_id IS NOT NULL) WHERE rn = 1)
SELECT s.account_id, s.adopted_at, s.month, h.head_company_id,
       coalesce(m.pix_orders, 0)::BIGINT AS pix_orders, coalesce(m.pix_amount, 0)::DECIMAL(28,2) AS pix_amount,
       coalesce(m.card_orders, 0)::BIGINT AS card_orders, coalesce(m.card_amount, 0)::DECIMAL(28,2) AS card_amount,
       coalesce(m.orders, 0)::BIGINT AS orders, coalesce(m.amount, 0)::DECIMAL(28,2) AS amount
FROM spine s LEFT JOIN monthly m USING (account_id, month) LEFT JOIN heads h USING (account_id)"""


def order_milestones(orders: DataFrame, start: str, end: str, threshold: int = 80) -> DataFrame:
    """Account-months in ``[start, end]`` with at least ``threshold`` valid
    orders: when the threshold-th order came in, the month's payment mix,
    the account's lifetime valid orders and its number of qualifying months.

    The threshold-th order is found with ``row_number() == threshold``; the
    partial window group limit keeps at most ``threshold`` rows per
    account-month in each map task, so a hot account never floods one task.
    """
    valid = valid_orders(orders)
    in_period = (F.col("month") >= F.trunc(as_date(start), "MM")) & (F.col("month") <= as_date(end))
    monthly = (valid.filter(in_period).groupBy("account_id", "month").agg(*mix_aggregates())
               .filter(F.col("orders") >= threshold))
    nth = (top_n_per_key(valid.filter(in_period), ["account_id", "month"],
                         [F.col("created_at").asc(), F.col("order_id").asc()], threshold, "_rn")
           .filter(F.col("_rn") == threshold)
           .select("account_id", "month", F.col("created_at").alias("reached_at")))
    lifetime = valid.groupBy("account_id").agg(F.count(F.lit(1)).alias("lifetime_orders"))
    per_account = Window.partitionBy("account_id")
    return (monthly.join(nth, ["account_id", "month"])
            .join(lifetime, "account_id")
            .withColumn("qualifying_months", F.count(F.lit(1)).over(per_account))
            .select("account_id", "month", "reached_at", "orders", "amount", "pix_orders", "pix_amount",
                    "card_orders", "card_amount", "lifetime_orders", "qualifying_months"))


def run_order_milestones(spark: SparkSession, root: str, start: str = "2025-01-01",
                         end: str = "2026-03-31", threshold: int = 80) -> DataFrame:
    return order_milestones(Tables(spark, root).shop_orders, start, end, threshold)


ORDER_MILESTONES_SQL = "WITH " + VALID_ORDERS_CTE + """,
per AS (SELECT * FROM valid WHERE month BETWEEN DATE '2025-01-01' AND DATE '2026-03-31'),
monthly AS (SELECT account_id, month, """ + mix_sql() + """ FROM per GROUP BY account_id, month HAVING count(*) >= 80),
ranked AS (SELECT account_id, month, created_at,
                  row_number() OVER (PARTITION BY account_id, month ORDER BY created_at, order_id) AS rn FROM per),
life AS (SELECT account_id, count(*)::BIGINT AS lifetime_orders FROM valid GROUP BY account_id)
SELECT m.account_id, m.month, r.created_at AS reached_at, m.orders, m.amount, m.pix_orders, m.pix_amount,
       m.card_orders, m.card_amount, l.lifetime_orders,
       (count(*) OVER (PARTITION BY m.account_id))::BIGINT AS qualifying_months
FROM monthly m JOIN ranked r ON r.account_id = m.account_id AND r.month = m.month AND r.rn = 80
JOIN life l ON l.account_id = m.account_id"""


def activity_span(orders: DataFrame) -> DataFrame:
    """First and last valid order time and counts per account, overall and
    for paid pix or card orders."""
    valid = valid_orders(orders)
    product = F.coalesce(F.col("is_paid"), F.lit(False)) & F.col("method").isin(*PRODUCT_METHODS)
    return valid.groupBy("account_id").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("orders"),
        F.min(F.when(product, F.col("created_at"))).alias("first_product_at"),
        F.max(F.when(product, F.col("created_at"))).alias("last_product_at"),
        F.count_if(product).alias("product_orders"))


def run_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return activity_span(Tables(spark, root).shop_orders)


ACTIVITY_SPAN_SQL = "WITH " + VALID_ORDERS_CTE + """
SELECT account_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*)::BIGINT AS orders,
       min(created_at) FILTER (WHERE is_paid AND method IN ('pix', 'card')) AS first_product_at,
       max(created_at) FILTER (WHERE is_paid AND method IN ('pix', 'card')) AS last_product_at,
       count(*) FILTER (WHERE is_paid AND method IN ('pix', 'card'))::BIGINT AS product_orders
FROM valid GROUP BY account_id"""


def account_retention(orders: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Accounts of each month's newcomers that order again in each later month, up to the last whole one before ``as_of``.

    Orders are added up by account and month first, so everything after that grows with accounts and months.
    """
    monthly = (valid_orders(orders).filter(F.col("created_at") < as_date(as_of)).groupBy("account_id", "month").agg(F.sum("amount").alias("amount"))
               .withColumn("cohort", F.min("month").over(Window.partitionBy("account_id"))))
    last_month = F.add_months(F.trunc(as_date(as_of), "MM"), -1)
    active = monthly.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("amount").alias("amount"))
    months = active.filter((F.col("month") == F.col("cohort")) & (F.col("cohort") <= last_month)).select(
        "cohort", F.col("active").alias("accounts"), F.explode(F.sequence("cohort", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    found = months.join(active, ["cohort", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    share = F.round((100 * F.col("active")).cast("decimal(18,0)") / F.col("accounts").cast("decimal(18,0)"), 1)
    return found.select("cohort", F.months_between("month", "cohort").cast("int").alias("months_later"), "accounts", "active",
                        share.cast("double").alias("retained_pct"), F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("amount"))


def run_account_retention(spark: SparkSession, root: str) -> DataFrame:
    return account_retention(Tables(spark, root).shop_orders)


ACCOUNT_RETENTION_SQL = "WITH " + VALID_ORDERS_CTE + """,
v AS (SELECT *, min(month) OVER (PARTITION BY account_id) AS cohort FROM valid WHERE created_at < DATE '2026-04-01'),
sizes AS (SELECT cohort, count(DISTINCT account_id) AS accounts FROM v GROUP BY cohort),
grid AS (SELECT cohort, accounts, unnest(range(0, date_diff('month', cohort, DATE '2026-04-01')))::INTEGER AS months_later FROM sizes)
SELECT g.cohort, g.months_later, g.accounts, count(DISTINCT v.account_id)::BIGINT AS active,
       floor(count(DISTINCT v.account_id) * 1000.0 / g.accounts + 0.5) / 10 AS retained_pct, coalesce(sum(v.amount), 0)::DECIMAL(28,2) AS amount
FROM grid g LEFT JOIN v ON v.cohort = g.cohort AND date_diff('month', v.cohort, v.month) = g.months_later
GROUP BY g.cohort, g.months_later, g.accounts"""
