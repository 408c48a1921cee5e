"""One order history across the current and legacy systems: multiset
de-duplication of legacy rows, common status and owner, reconciliation
between systems, ranked export shards and CSV exports."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lojista.functions.status import current_status_class, legacy_status_class
from lojista.functions.text import blank_to_null
from lojista.operators.accounts import head_offices
from lojista.operators.ranking import global_rank, top_k
from lojista.operators.versions import current_orders
from lojista.plans.sql_common import CURRENT_ORDERS_CTE
from lojista.session import output_path
from lojista.sinks.files import write_csv_export, write_table
from lojista.sources.tables import Tables

MATCH_KEY = ["company_id", "_day", "amount"]
SHARD_SIZE = 50


def legacy_order_dedupe(orders: DataFrame, legacy: DataFrame) -> DataFrame:
    """Legacy rows not already in the current system, as a multiset
    difference on company, UTC day and amount.

    Each current order with a number or a buyer name cancels one legacy row
    of its key, newer legacy source first, then smallest legacy order id.
    Copies of a legacy order are collapsed to a count first, so the running
    total per key walks distinct legacy orders, not copies; the surviving
    copies are expanded back at the end.
    """
    cur = (current_orders(orders)
           .filter(F.col("order_number").isNotNull() | blank_to_null("buyer_name").isNotNull())
           .withColumn("_day", F.to_date("created_at")))
    complete = F.col("company_id").isNotNull() & F.col("_day").isNotNull() & F.col("amount").isNotNull()
    credits = cur.filter(complete).groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("_credits"))
    leg = legacy.withColumn("_day", F.to_date("created_at"))
    copies = leg.groupBy(*leg.columns).agg(F.count(F.lit(1)).alias("_m"))
    order = [F.col("source_rank").desc(), F.col("order_id").asc()]
    w = Window.partitionBy(*MATCH_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    walked = (copies.join(credits, MATCH_KEY, "left")
              .withColumn("_credits", F.coalesce("_credits", F.lit(0)))
              .withColumn("_cum", F.sum("_m").over(w)))
    # Copies left of this legacy order after the key's credits are spent.
    left = F.least(F.col("_m"), F.greatest(F.col("_cum") - F.col("_credits"), F.lit(0)))
    kept = walked.withColumn("_left", left).filter(F.col("_left") > 0)
    return (kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_left").cast("int"))))
            .select(*legacy.columns))


def run_legacy_order_dedupe(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return legacy_order_dedupe(t.shop_orders, t.legacy_orders)


LEGACY_DEDUPE_CTE = CURRENT_ORDERS_CTE + """,
cr AS (SELECT company_id, CAST(created_at AS DATE) AS d, amount, count(*) AS credits FROM cur
       WHERE (order_number IS NOT NULL OR nullif(trim(buyer_name), '') IS NOT NULL)
         AND company_id IS NOT NULL AND created_at IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
lg AS (SELECT *, row_number() OVER (PARTITION BY company_id, CAST(created_at AS DATE), amount
                                    ORDER BY source_rank DESC, order_id) AS rn
       FROM legacy_orders),
rest AS (SELECT lg.* EXCLUDE (rn) FROM lg LEFT JOIN cr
           ON cr.company_id = lg.company_id AND cr.d = CAST(lg.created_at AS DATE) AND cr.amount = lg.amount
         WHERE lg.rn > coalesce(cr.credits, 0))"""

LEGACY_ORDER_DEDUPE_SQL = "WITH " + LEGACY_DEDUPE_CTE + "\nSELECT * FROM rest"


def unified_order_history(orders: DataFrame, legacy: DataFrame, companies: DataFrame) -> DataFrame:
    """Current orders plus the legacy rows left by the de-duplication, with a
    common status, the owner company and the buyer name. Current rows are
    owned by their registered company; legacy rows fall back to the
    account's head office; rows without an owner are dropped."""
    registered = companies.select(F.col("company_id").alias("_reg"))
    cur = (current_orders(orders).join(registered, F.col("company_id") == F.col("_reg"))
           .select("order_id", F.lit("current").alias("system"), F.col("_reg").alias("company_id"), "created_at",
                   "amount", current_status_class().alias("status"),
                   blank_to_null("buyer_name").alias("buyer_name")))
    rest = legacy_order_dedupe(orders, legacy)
    heads = head_offices(companies)
    leg = (rest.join(registered, F.col("company_id") == F.col("_reg"), "left")
           .join(heads, "account_id", "left")
           .select("order_id", F.lit("legacy").alias("system"),
                   F.coalesce("_reg", "head_company_id").alias("company_id"), "created_at", "amount",
                   legacy_status_class().alias("status"), F.lit(None).cast("string").alias("buyer_name"))
           .filter(F.col("company_id").isNotNull()))
    return cur.unionByName(leg)


def company_shards(history: DataFrame, size: int = SHARD_SIZE) -> DataFrame:
    """Companies with orders ranked by order count (then id): 1-based rank,
    zero-based shard of ``size`` companies, and latest order time. The rank
    is computed over the small per-company aggregate, spread across tasks."""
    per_company = (history.filter(F.col("company_id").isNotNull()).groupBy("company_id")
                   .agg(F.count(F.lit(1)).alias("orders"), F.max("created_at").alias("last_order_at")))
    ranked = global_rank(per_company, [F.col("orders").desc(), F.col("company_id").asc()])
    return ranked.select("company_id", "orders", F.col("rank").cast("int"),
                         F.floor((F.col("rank") - 1) / size).cast("int").alias("shard"), "last_order_at")


def write_order_shards(orders: DataFrame, index: DataFrame, path: str) -> str:
    """Orders partitioned by shard folder, newest first within each file.

    Range partitioning on (shard, time) splits the large first shard, which
    holds the biggest companies, over many tasks instead of one. Overwrite
    replaces every old shard."""
    n = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = orders.join(index.select("company_id", "shard"), "company_id")
    order = [F.col("shard").asc(), F.col("created_at").desc_nulls_last(), F.col("order_id").asc()]
    (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("shard").parquet(path))
    return path


def _tag(root: str) -> str:
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def run_unified_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Builds the history, writes the per-company index (order count and
    shard), and returns the history rows."""
    t = Tables(spark, root)
    history = unified_order_history(t.shop_orders, t.legacy_orders, t.companies)
    write_table(company_shards(history), output_path(spark, "order_history_index", _tag(root)))
    return history


UNIFIED_ORDER_HISTORY_SQL = "WITH " + LEGACY_DEDUPE_CTE + """,
heads AS (SELECT account_id, company_id AS head FROM (SELECT account_id, company_id, row_number() OVER (
            PARTITION BY account_id ORDER BY created_at ASC NULLS LAST, company_id) AS rn
          FROM companies WHERE account_id IS NOT NULL) WHERE rn = 1)
SELECT o.order_id, 'current' AS system, o.company_id, o.created_at, o.amount,
       CASE WHEN upper(trim(payment_status)) = 'PAID' THEN 'paid'
            WHEN coalesce(is_canceled, false) OR coalesce(upper(trim(order_status)) IN ('CANCELED', 'CANCELLED'), false) THEN 'cancelled'
            WHEN upper(trim(payment_status)) IN ('PENDING', 'WAITING') OR upper(trim(order_status)) = 'PENDING' THEN 'pending'
            WHEN upper(trim(payment_status)) IN ('REJECTED', 'REFUSED') THEN 'cancelled'
            WHEN upper(trim(payment_status)) IN ('APPROVED', 'AUTHORIZED') THEN 'paid'
            ELSE 'other' END AS status,
       nullif(trim(o.buyer_name), '') AS buyer_name
FROM cur o WHERE o.company_id IN (SELECT company_id FROM companies)
UNION ALL
SELECT r.order_id, 'legacy', coalesce(c.company_id, h.head), r.created_at, r.amount,
       CASE WHEN upper(trim(strip_accents(coalesce(r.payment_status, '')))) IN ('PAGO', 'AUTORIZADO') THEN 'paid'
            WHEN contains(upper(trim(strip_accents(coalesce(r.payment_status, '')))), 'CANCEL')
                 OR upper(trim(strip_accents(coalesce(r.payment_status, '')))) = 'REJEITADO' THEN 'cancelled'
            WHEN contains(upper(trim(strip_accents(coalesce(r.payment_status, '')))), 'ANALISE') THEN 'pending'
            WHEN r.status_code = 3 THEN 'cancelled' WHEN r.status_code = 1 THEN 'paid' ELSE 'other' END,
       NULL
FROM rest r LEFT JOIN companies c ON c.company_id = r.company_id LEFT JOIN heads h ON h.account_id = r.account_id
WHERE coalesce(c.company_id, h.head) IS NOT NULL"""


def order_shards_export(orders: DataFrame) -> DataFrame:
    """The company-to-shard index over current orders with a company."""
    cur = current_orders(orders).filter(F.col("company_id").isNotNull())
    return company_shards(cur)


def run_order_shards_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes orders partitioned by shard (newest first), then the index,
    replacing old shards; returns the index."""
    orders = Tables(spark, root).shop_orders
    base = output_path(spark, "order_shards", _tag(root))
    index_path = f"{base}/index"
    write_table(order_shards_export(orders), index_path)
    index = spark.read.parquet(index_path)
    cur = current_orders(orders).filter(F.col("company_id").isNotNull())
    write_order_shards(cur, index, f"{base}/orders")
    return index


ORDER_SHARDS_EXPORT_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
p AS (SELECT company_id, count(*)::BIGINT AS orders, max(created_at) AS last_order_at FROM cur
      WHERE company_id IS NOT NULL GROUP BY company_id),
r AS (SELECT *, row_number() OVER (ORDER BY orders DESC, company_id) AS rk FROM p)
SELECT company_id, orders, rk::INTEGER AS rank, ((rk - 1) // 50)::INTEGER AS shard, last_order_at FROM r"""


def orders_csv_rows(orders: DataFrame) -> DataFrame:
    """Export text of each current order: UTC time as ``yyyy-MM-dd HH:mm:ss``,
    amount as plain 2-place decimal text (empty when missing)."""
    cur = current_orders(orders)
    return cur.select("order_id", "company_id",
                      F.date_format("created_at", "yyyy-MM-dd HH:mm:ss").alias("created_at"),
                      F.coalesce(F.col("amount").cast("decimal(18,2)").cast("string"), F.lit("")).alias("amount"),
                      "payment_status", "buyer_name")


def run_orders_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the headered, fully quoted CSV export and returns its rows."""
    rows = orders_csv_rows(Tables(spark, root).shop_orders)
    path = output_path(spark, "orders_csv", _tag(root))
    write_csv_export(rows, path)
    return rows


ORDERS_CSV_EXPORT_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT order_id, company_id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       coalesce(CAST(amount AS VARCHAR), '') AS amount, payment_status, buyer_name FROM cur"""


def order_reconciliation(orders: DataFrame, legacy: DataFrame, tolerance: float = 0.10, min_count: int = 5,
                         top: int = 5) -> DataFrame:
    """Per-account order counts and amounts of the current system against
    the legacy one; accounts whose count gap exceeds ``tolerance`` of the
    legacy count (ignoring those under ``min_count`` on both sides), the
    ``top`` largest gaps. A report only: it never fails the run."""
    def side(df, name):
        return (df.filter(F.col("account_id").isNotNull()).groupBy("account_id")
                .agg(F.count(F.lit(1)).alias(f"{name}_orders"),
                     F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias(f"{name}_amount")))

    both = (side(current_orders(orders), "built").join(side(legacy, "source"), "account_id", "full_outer")
            .fillna(0, ["built_orders", "source_orders", "built_amount", "source_amount"]))
    b, s = F.col("built_orders"), F.col("source_orders")
    gaps = both.filter(~((b < min_count) & (s < min_count)) & (F.abs(b - s) > tolerance * s))
    ranked = top_k(gaps, [F.abs(b - s).desc(), F.col("account_id").asc()], top)
    return ranked.select("account_id", "built_orders", "source_orders", "built_amount", "source_amount",
                         F.when(s != 0, 100.0 * (b - s) / s).cast("double").alias("count_gap_pct"))


def run_order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_reconciliation(t.shop_orders, t.legacy_orders)


ORDER_RECONCILIATION_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
b AS (SELECT account_id, count(*) AS n, coalesce(sum(amount), 0) AS a FROM cur WHERE account_id IS NOT NULL GROUP BY 1),
s AS (SELECT account_id, count(*) AS n, coalesce(sum(amount), 0) AS a FROM legacy_orders WHERE account_id IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(b.account_id, s.account_id) AS account_id, coalesce(b.n, 0) AS bn, coalesce(s.n, 0) AS sn,
             coalesce(b.a, 0) AS ba, coalesce(s.a, 0) AS sa FROM b FULL OUTER JOIN s USING (account_id))
SELECT account_id, bn::BIGINT AS built_orders, sn::BIGINT AS source_orders, ba::DECIMAL(28,2) AS built_amount,
       sa::DECIMAL(28,2) AS source_amount, CASE WHEN sn <> 0 THEN 100.0 * (bn - sn) / sn END::DOUBLE AS count_gap_pct
FROM j WHERE NOT (bn < 5 AND sn < 5) AND abs(bn - sn) > 0.10 * sn
ORDER BY abs(bn - sn) DESC, account_id LIMIT 5"""
