"""Card receivables: version collapse, eligibility, per-order roll-up, the
local-time ledger, payout dates, stand-in rows for orders not yet seen by
the provider, and the current-state table kept by upserts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.functions.status import is_card_method
from lojista.functions.text import blank_to_null, squish
from lojista.functions.time import month_start, roll_weekend_to_monday, shift_hours
from lojista.llm.storage import new_folder
from lojista.operators.versions import collapse_versions, current_orders
from lojista.plans.sql_common import CURRENT_ORDERS_CTE
from lojista.session import output_path
from lojista.sinks.versioned import VersionedTable, upsert
from lojista.sources.tables import Tables

LOCAL_OFFSET_HOURS = -3


def collapse_receivables(receivables: DataFrame) -> DataFrame:
    """One row per receivable id: the maximum of each column independently."""
    return collapse_versions(receivables, ["receivable_id"])


def run_receivable_versions_collapse(spark: SparkSession, root: str) -> DataFrame:
    return collapse_receivables(Tables(spark, root).receivables)


_COLS = ["order_id", "company_id", "account_id", "provider", "number", "buyer_paid_at", "due_at", "paid_at",
         "status", "net", "gross", "fee", "antifraud_fee", "advance_fee", "transaction_id"]

COLLAPSED_CTE = "col AS (SELECT receivable_id, " + ", ".join(f"max({c}) AS {c}" for c in _COLS) + \
    " FROM receivables GROUP BY receivable_id)"

RECEIVABLE_VERSIONS_COLLAPSE_SQL = "WITH " + COLLAPSED_CTE + "\nSELECT * FROM col"


def advancing_companies(settings: DataFrame) -> DataFrame:
    """Companies with a settings row that enables advances or sets a rate."""
    cond = F.coalesce(F.col("advance_enabled"), F.lit(False)) | F.coalesce(F.col("advance_rate") > 0, F.lit(False))
    return settings.filter(cond).select("company_id").distinct().withColumn("_adv_company", F.lit(True))


def eligible_installments(receivables: DataFrame, settings: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Instalments kept for payout reporting: blank orders dropped; zero-net
    rows and rows of unknown accounts dropped unless the company advances.
    ``accounts=None`` turns the account test off."""
    rows = (collapse_receivables(receivables).filter(blank_to_null("order_id").isNotNull())
            .join(advancing_companies(settings), "company_id", "left")
            .withColumn("advanced", F.coalesce("_adv_company", F.lit(False))))
    keep = F.col("net") != 0
    if accounts is not None:
        known = accounts.select("account_id").distinct().withColumn("_known", F.lit(True))
        rows = rows.join(known, "account_id", "left")
        keep = keep & F.coalesce("_known", F.lit(False))
    return (rows.filter(keep | F.col("advanced"))
            .select("receivable_id", "order_id", "company_id", "account_id", "net", "advanced"))


def run_eligible_installments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return eligible_installments(t.receivables, t.payment_settings, t.accounts)


ADV_CTE = """adv AS (SELECT DISTINCT company_id FROM payment_settings
         WHERE coalesce(advance_enabled, false) OR coalesce(advance_rate > 0, false))"""

ELIGIBLE_INSTALLMENTS_SQL = "WITH " + COLLAPSED_CTE + ",\n" + ADV_CTE + """
SELECT receivable_id, order_id, company_id, account_id, net, coalesce(company_id IN (SELECT company_id FROM adv), false) AS advanced
FROM col
WHERE nullif(trim(order_id), '') IS NOT NULL
  AND ((net <> 0 AND account_id IN (SELECT account_id FROM accounts)) OR coalesce(company_id IN (SELECT company_id FROM adv), false))"""


def order_receivables(receivables: DataFrame, settings: DataFrame) -> DataFrame:
    """Per order: instalment counts, due-date span, next unpaid due date,
    money totals, whether all are paid and whether it is advanced."""
    rows = (collapse_receivables(receivables).filter(blank_to_null("order_id").isNotNull())
            .join(advancing_companies(settings), "company_id", "left"))
    unpaid = F.col("paid_at").isNull()

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c)

    agg = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("installments"), F.count_if(~unpaid).alias("paid_count"),
        F.count_if(unpaid).alias("pending_count"), F.min("due_at").alias("first_due"),
        F.max("due_at").alias("last_due"), F.min(F.when(unpaid, F.col("due_at"))).alias("next_due"),
        total("net"), total("gross"), total("fee"),
        F.bool_or(F.coalesce(F.col("_adv_company"), F.lit(False))
                  | F.coalesce(F.col("advance_fee") > 0, F.lit(False))).alias("advanced"))
    return agg.select("order_id", "installments", "paid_count", "pending_count", "first_due", "last_due",
                      "next_due", "net", "gross", "fee", (F.col("pending_count") == 0).alias("all_paid"), "advanced")


def run_order_receivables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_receivables(t.receivables, t.payment_settings)


ORDER_RECEIVABLES_SQL = "WITH " + COLLAPSED_CTE + ",\n" + ADV_CTE + """
SELECT order_id, count(*)::BIGINT AS installments, count(paid_at)::BIGINT AS paid_count,
       count(*) FILTER (WHERE paid_at IS NULL)::BIGINT AS pending_count, min(due_at) AS first_due, max(due_at) AS last_due,
       min(due_at) FILTER (WHERE paid_at IS NULL) AS next_due,
       coalesce(sum(net), 0)::DECIMAL(28,2) AS net, coalesce(sum(gross), 0)::DECIMAL(28,2) AS gross,
       coalesce(sum(fee), 0)::DECIMAL(28,2) AS fee,
       count(*) FILTER (WHERE paid_at IS NULL) = 0 AS all_paid,
       bool_or(coalesce(company_id IN (SELECT company_id FROM adv), false) OR coalesce(advance_fee > 0, false)) AS advanced
FROM col WHERE nullif(trim(order_id), '') IS NOT NULL GROUP BY order_id"""


def receivables_ledger(receivables: DataFrame, orders: DataFrame, settings: DataFrame, provider: str,
                       offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """One provider's instalments in local time with the order header and
    the company's advance setting. Zero-net rows and rows of companies
    without settings are dropped unless advanced."""
    has_settings = settings.select("company_id").distinct().withColumn("_has_settings", F.lit(True))
    rows = (collapse_receivables(receivables)
            .filter((F.lower(squish("provider")) == provider.lower()) & blank_to_null("order_id").isNotNull())
            .join(advancing_companies(settings), "company_id", "left")
            .join(has_settings, "company_id", "left")
            .withColumn("advanced", F.coalesce("_adv_company", F.lit(False))
                        | F.coalesce(F.col("advance_fee") > 0, F.lit(False))))
    rows = rows.filter(((F.col("net") != 0) & F.coalesce("_has_settings", F.lit(False))) | F.col("advanced"))
    header = current_orders(orders).select(
        "order_id", shift_hours("created_at", offset_hours).alias("order_at"),
        F.col("amount").alias("order_amount"), "buyer_name")
    return rows.join(header, "order_id", "left").select(
        "receivable_id", "order_id", "company_id", "number",
        shift_hours("due_at", offset_hours).alias("due_at"), shift_hours("paid_at", offset_hours).alias("paid_at"),
        shift_hours("buyer_paid_at", offset_hours).alias("buyer_paid_at"), "status", "net", "gross", "fee",
        "advanced", "order_at", "order_amount", "buyer_name")


def run_receivables_ledger(spark: SparkSession, root: str, provider: str = "gateway_a") -> DataFrame:
    t = Tables(spark, root)
    return receivables_ledger(t.receivables, t.shop_orders, t.payment_settings, provider)


RECEIVABLES_LEDGER_SQL = "WITH " + COLLAPSED_CTE + ",\n" + ADV_CTE + ",\n" + CURRENT_ORDERS_CTE + """,
l AS (SELECT *, coalesce(company_id IN (SELECT company_id FROM adv), false) OR coalesce(advance_fee > 0, false) AS advanced
      FROM col WHERE lower(trim(provider)) = 'gateway_a' AND nullif(trim(order_id), '') IS NOT NULL)
SELECT l.receivable_id, l.order_id, l.company_id, l.number, l.due_at - INTERVAL 3 HOUR AS due_at,
       l.paid_at - INTERVAL 3 HOUR AS paid_at, l.buyer_paid_at - INTERVAL 3 HOUR AS buyer_paid_at, l.status,
       l.net, l.gross, l.fee, l.advanced, o.created_at - INTERVAL 3 HOUR AS order_at, o.amount AS order_amount,
       o.buyer_name
FROM l LEFT JOIN cur o ON o.order_id = l.order_id
WHERE (l.net <> 0 AND l.company_id IN (SELECT company_id FROM payment_settings)) OR l.advanced"""


def payout_schedule(ledger: DataFrame) -> DataFrame:
    """Expected payout date per instalment. Advanced: the day after the first
    of buyer payment, instalment payment and order time, weekends rolled to
    Monday (no holidays). Otherwise the payment date, else the due date."""
    advanced_day = F.date_add(F.to_date(F.coalesce("buyer_paid_at", "paid_at", "order_at")), 1)
    plain_day = F.to_date(F.coalesce("paid_at", "due_at"))
    payout = F.when(F.col("advanced"), roll_weekend_to_monday(advanced_day)).otherwise(plain_day)
    return ledger.select("receivable_id", "order_id", "advanced", payout.alias("payout_date"), "net")


def run_payout_schedule(spark: SparkSession, root: str, provider: str = "gateway_a") -> DataFrame:
    return payout_schedule(run_receivables_ledger(spark, root, provider))


PAYOUT_SCHEDULE_SQL = "WITH led AS (" + RECEIVABLES_LEDGER_SQL.replace("WITH ", "WITH ", 1) + """),
p AS (SELECT *, CAST(coalesce(buyer_paid_at, paid_at, order_at) AS DATE) + 1 AS ad FROM led)
SELECT receivable_id, order_id, advanced,
       CASE WHEN advanced THEN CAST(CASE dayofweek(ad) WHEN 6 THEN ad + 2 WHEN 0 THEN ad + 1 ELSE ad END AS DATE)
            ELSE CAST(coalesce(paid_at, due_at) AS DATE) END AS payout_date, net
FROM p"""


def receivables_with_order_fallback(receivables: DataFrame, orders: DataFrame) -> DataFrame:
    """All collapsed receivables plus one stand-in row for each paid card
    order whose id matches no receivable yet (an anti join, so NULL ids never
    block a match)."""
    rec = collapse_receivables(receivables)
    paid_card = current_orders(orders).filter(F.coalesce(F.col("is_paid"), F.lit(False))
                                              & is_card_method("payment_method"))
    missing = paid_card.join(rec.select("order_id").filter(F.col("order_id").isNotNull()), "order_id", "left_anti")
    cols = ["receivable_id", "order_id", "company_id", "number", "due_at", "gross", "from_order"]
    stand_in = missing.select(F.lit(None).cast("string").alias("receivable_id"), "order_id", "company_id",
                              F.lit(1).alias("number"), F.col("paid_at").alias("due_at"),
                              F.col("amount").alias("gross"), F.lit(True).alias("from_order"))
    return rec.withColumn("from_order", F.lit(False)).select(*cols).unionByName(stand_in)


def run_receivables_with_order_fallback(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return receivables_with_order_fallback(t.receivables, t.shop_orders)


RECEIVABLES_WITH_ORDER_FALLBACK_SQL = "WITH " + COLLAPSED_CTE + ",\n" + CURRENT_ORDERS_CTE + """
SELECT receivable_id, order_id, company_id, number, due_at, gross, false AS from_order FROM col
UNION ALL
SELECT NULL, order_id, company_id, 1, paid_at, amount, true FROM cur
WHERE is_paid AND regexp_matches(lower(coalesce(payment_method, '')), 'credit|card|cartao')
  AND order_id NOT IN (SELECT order_id FROM col WHERE order_id IS NOT NULL)"""


UPSERT_COLUMNS = ["receivable_id", "order_id", "status", "due_at", "paid_at", "net", "gross", "fee"]


def apply_receivable_batches(receivables: DataFrame, table: VersionedTable) -> DataFrame:
    """Apply the receivables as batches, one per due month in ascending
    order (undated first), each upserted on ``receivable_id``.

    Every row keeps the month of its batch. A batch adds new ids and replaces rows
    of its own or an earlier month, so late rows of an old month are still added
    but never undo a newer one. A batch that would change nothing writes nothing.

    As months ascend, no batch holds back rows of a later one. So all rows are compared with the table
    once, before the first batch, and stored by month.
    """
    spark = receivables.sparkSession
    rows = collapse_versions(receivables.select(*UPSERT_COLUMNS, month_start("due_at").alias("batch_month")), ["receivable_id", "batch_month"])
    current = table.read()
    if current is not None:
        known = current.select(F.col("receivable_id").alias("_id"), F.struct(*rows.columns).alias("_known"))
        month, held = F.col("batch_month"), F.col("_known.batch_month")
        undone = held.isNotNull() & (month.isNull() | (month < held))
        rows = (rows.join(known, F.col("receivable_id").eqNullSafe(F.col("_id")), "left")
                .filter(F.col("_known").isNull() | ~(undone | F.struct(*rows.columns).eqNullSafe(F.col("_known")))).select(rows.columns))
    batches = new_folder(spark, "receivable-batches")
    rows.write.partitionBy("batch_month").parquet(batches)
    rows = spark.read.schema(rows.schema).parquet(batches).select(rows.columns)
    for (month,) in rows.select("batch_month").distinct().orderBy(F.col("batch_month").asc_nulls_first()).collect():
        upsert(table, rows.filter(F.col("batch_month").eqNullSafe(F.lit(month))), ["receivable_id"], collapse=False)
    current = table.read()
    return receivables.select(*UPSERT_COLUMNS) if current is None else current.select(*UPSERT_COLUMNS)


def run_receivables_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keeps the current receivables table under the job output folder; the
    folder name is derived from the source path so different sources never
    share a table."""
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    table = VersionedTable(spark, output_path(spark, "receivables_by_month", tag))
    return apply_receivable_batches(Tables(spark, root).receivables, table)


RECEIVABLES_UPSERT_SQL = """
WITH b AS (SELECT *, date_trunc('month', due_at) AS m FROM receivables),
c AS (SELECT receivable_id, m, max(order_id) AS order_id, max(status) AS status, max(due_at) AS due_at,
             max(paid_at) AS paid_at, max(net) AS net, max(gross) AS gross, max(fee) AS fee
      FROM b GROUP BY receivable_id, m)
SELECT receivable_id, order_id, status, due_at, paid_at, net, gross, fee FROM (
  SELECT *, row_number() OVER (PARTITION BY receivable_id ORDER BY m DESC NULLS LAST) AS rn FROM c) WHERE rn = 1"""
