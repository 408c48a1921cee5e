"""Order reports: KPI roll-ups, cleaning, periods, series, payment mix,
search, paging, top-k, time-zone impact and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.functions.status import current_status_class, payment_method_class
from lojista.functions.text import contains_folded, squish
from lojista.functions.time import as_date, iso_week_key, iso_week_label, month_start, shift_hours
from lojista.operators.orders import kpi_aggregates, mix_aggregates, valid_orders, validity
from lojista.operators.ranking import page, top_k
from lojista.operators.versions import current_orders
from lojista.plans.sql_common import CURRENT_ORDERS_CTE, METHOD_SQL, VALID_ORDERS_CTE, mix_sql
from lojista.session import ensure_checkpoint_dir, output_path, source_tag
from lojista.sinks.files import write_table
from lojista.sources.tables import Tables

KPI_MEASURES = ["orders", "amount", "paid_orders", "paid_amount", "cancelled_orders",
                "cancelled_amount", "pending_orders", "pending_amount"]

GRAIN_LABELS = {0: "company_month", 1: "company", 2: "month", 3: "total"}


def kpi_rollup(orders: DataFrame) -> DataFrame:
    """Order KPIs at company-month, company, month and grand-total grain.

    The raw rows are aggregated once to company-month; the coarser grains are
    grouping sets over that small aggregate (partial sums summed again).
    Orders without a company count in the month and total rows only.
    """
    base = (current_orders(orders).filter(F.col("created_at").isNotNull())
            .withColumn("month", month_start("created_at"))
            .groupBy("company_id", "month").agg(*kpi_aggregates()))
    grain = F.grouping_id("company_id", "month")
    label = F.element_at(F.create_map(*[x for k, v in GRAIN_LABELS.items() for x in (F.lit(k), F.lit(v))]),
                         grain.cast("int"))
    rolled = base.groupingSets([["company_id", "month"], ["company_id"], ["month"], []],
                               "company_id", "month").agg(
        label.alias("grain"),
        *[F.sum(m).cast("bigint" if m.endswith("orders") else "decimal(28,2)").alias(m) for m in KPI_MEASURES])
    keep = ~(F.col("grain").isin("company_month", "company") & F.col("company_id").isNull())
    return rolled.filter(keep).select("grain", "company_id", "month", *KPI_MEASURES)


def run_kpi_rollup(spark: SparkSession, root: str) -> DataFrame:
    return kpi_rollup(Tables(spark, root).shop_orders)


_KPI_SQL_MEASURES = """count(*)::BIGINT AS orders, coalesce(sum(coalesce(amount, 0)), 0)::DECIMAL(28,2) AS amount,
       count(*) FILTER (WHERE is_paid)::BIGINT AS paid_orders,
       coalesce(sum(coalesce(amount, 0)) FILTER (WHERE is_paid), 0)::DECIMAL(28,2) AS paid_amount,
       count(*) FILTER (WHERE canc)::BIGINT AS cancelled_orders,
       coalesce(sum(coalesce(amount, 0)) FILTER (WHERE canc), 0)::DECIMAL(28,2) AS cancelled_amount,
       count(*) FILTER (WHERE is_paid = false AND NOT canc)::BIGINT AS pending_orders,
       coalesce(sum(coalesce(amount, 0)) FILTER (WHERE is_paid = false AND NOT canc), 0)::DECIMAL(28,2) AS pending_amount"""

_KPI_BASE_CTE = CURRENT_ORDERS_CTE + """,
k AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month,
             (coalesce(is_canceled, false) OR coalesce(upper(trim(order_status)) IN ('CANCELED', 'CANCELLED'), false)) AS canc
      FROM cur WHERE created_at IS NOT NULL)"""

KPI_ROLLUP_SQL = "WITH " + _KPI_BASE_CTE + """
SELECT 'company_month' AS grain, company_id, month, """ + _KPI_SQL_MEASURES + """
FROM k WHERE company_id IS NOT NULL GROUP BY company_id, month
UNION ALL
SELECT 'company', company_id, NULL, """ + _KPI_SQL_MEASURES + """
FROM k WHERE company_id IS NOT NULL GROUP BY company_id
UNION ALL
SELECT 'month', NULL, month, """ + _KPI_SQL_MEASURES + """ FROM k GROUP BY month
UNION ALL
SELECT 'total', NULL, NULL, """ + _KPI_SQL_MEASURES + """ FROM k"""


# ---------------------------------------------------------------- clean orders

def quarantine_reason():
    """The first validation rule a row fails."""
    return (F.when(F.col("account_id").isNull(), "missing_account")
            .when(F.col("created_at").isNull(), "missing_created_at")
            .when(F.col("amount").isNull(), "missing_amount")
            .when(F.col("amount") <= 0, "amount_not_positive")
            .otherwise("amount_over_limit"))

CLEAN_COLUMNS = ["order_id", "account_id", "company_id", "created_at", "amount", "status", "method",
                 "month", "valid"]


def clean_orders(orders: DataFrame) -> DataFrame:
    """One typed current row per order with its status class, method class,
    UTC month and validity."""
    cur = current_orders(orders)
    return cur.select(
        "order_id", "account_id", "company_id", "created_at", "amount",
        current_status_class().alias("status"), payment_method_class("payment_method").alias("method"),
        month_start("created_at").alias("month"), validity().alias("valid"))


def run_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Writes valid rows to the clean table (partitioned by month) and invalid
    rows with a reason to the quarantine table; returns every kept row."""
    ensure_checkpoint_dir(spark)
    kept = clean_orders(Tables(spark, root).shop_orders).checkpoint()
    write_table(kept.filter("valid").drop("valid"), output_path(spark, "clean_orders", source_tag(root)), ["month"])
    write_table(kept.filter(~F.col("valid")).withColumn("reason", quarantine_reason()),
                output_path(spark, "order_quarantine", source_tag(root)))
    return kept.select(*CLEAN_COLUMNS)


CLEAN_ORDERS_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT order_id, account_id, company_id, created_at, amount,
       CASE WHEN upper(trim(payment_status)) = 'PAID' THEN 'paid'
            WHEN coalesce(is_canceled, false) OR coalesce(upper(trim(order_status)) IN ('CANCELED', 'CANCELLED'), false) THEN 'cancelled'
            WHEN upper(trim(payment_status)) IN ('PENDING', 'WAITING') OR upper(trim(order_status)) = 'PENDING' THEN 'pending'
            WHEN upper(trim(payment_status)) IN ('REJECTED', 'REFUSED') THEN 'cancelled'
            WHEN upper(trim(payment_status)) IN ('APPROVED', 'AUTHORIZED') THEN 'paid'
            ELSE 'other' END AS status,
       """ + METHOD_SQL + """ AS method,
       CAST(date_trunc('month', created_at) AS DATE) AS month,
       (account_id IS NOT NULL AND created_at IS NOT NULL AND coalesce(amount > 0 AND amount < 50000, false)) AS valid
FROM cur"""


# ---------------------------------------------------------------- periods

def order_periods(orders: DataFrame, local_offset_hours: int = -3) -> DataFrame:
    """Day, month, neighbouring months and ISO week of each order in UTC, and
    its month at a fixed local offset."""
    cur = current_orders(orders).filter(F.col("created_at").isNotNull())
    month = month_start("created_at")
    return cur.select(
        "order_id", F.to_date("created_at").alias("day"), month.alias("month"),
        F.add_months(month, -1).alias("prev_month"), F.add_months(month, 1).alias("next_month"),
        iso_week_label("created_at").alias("iso_week"), iso_week_key("created_at").alias("week_key"),
        month_start(shift_hours("created_at", local_offset_hours)).alias("local_month"))


def run_order_periods(spark: SparkSession, root: str) -> DataFrame:
    return order_periods(Tables(spark, root).shop_orders)


ORDER_PERIODS_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT order_id, CAST(created_at AS DATE) AS day, CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(date_trunc('month', created_at) - INTERVAL 1 MONTH AS DATE) AS prev_month,
       CAST(date_trunc('month', created_at) + INTERVAL 1 MONTH AS DATE) AS next_month,
       printf('%04d-W%02d', isoyear(created_at), week(created_at)) AS iso_week,
       (isoyear(created_at) * 100 + week(created_at))::INTEGER AS week_key,
       CAST(date_trunc('month', created_at - INTERVAL 3 HOUR) AS DATE) AS local_month
FROM cur WHERE created_at IS NOT NULL"""


# ---------------------------------------------------------------- series and mix

def monthly_series_nested(orders: DataFrame) -> DataFrame:
    """Each company's monthly valid-order totals folded into one array sorted
    by month (a company has at most one entry per calendar month)."""
    monthly = (valid_orders(orders).groupBy("company_id", "month")
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(28,2)").alias("amount")))
    return monthly.groupBy("company_id").agg(
        F.array_sort(F.collect_list(F.struct("month", "orders", "amount"))).alias("series"))


def run_monthly_series_nested(spark: SparkSession, root: str) -> DataFrame:
    return monthly_series_nested(Tables(spark, root).shop_orders)


MONTHLY_SERIES_NESTED_SQL = "WITH " + VALID_ORDERS_CTE + """,
m AS (SELECT company_id, month, count(*)::BIGINT AS orders, sum(amount)::DECIMAL(28,2) AS amount
      FROM valid GROUP BY company_id, month)
SELECT company_id, list({'month': month, 'orders': orders, 'amount': amount} ORDER BY month) AS series
FROM m GROUP BY company_id"""


def weekly_payment_mix(orders: DataFrame) -> DataFrame:
    """Pix, card and total valid orders per account and ISO week."""
    return (valid_orders(orders).withColumn("iso_week", iso_week_label("created_at"))
            .groupBy("account_id", "iso_week").agg(*mix_aggregates()))


def run_weekly_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return weekly_payment_mix(Tables(spark, root).shop_orders)


WEEKLY_PAYMENT_MIX_SQL = "WITH " + VALID_ORDERS_CTE + """
SELECT account_id, printf('%04d-W%02d', isoyear(created_at), week(created_at)) AS iso_week,
       """ + mix_sql() + """
FROM valid GROUP BY ALL"""


def period_change(orders: DataFrame, as_of: str, months: int = 3) -> DataFrame:
    """Valid orders of each company in the ``months`` calendar months ending
    with ``as_of``'s month against the ``months`` before; empty months are 0."""
    anchor = F.trunc(as_date(as_of), "MM")
    recent_start = F.add_months(anchor, -(months - 1))
    prior_start = F.add_months(anchor, -(2 * months - 1))
    m = F.col("month")
    agg = valid_orders(orders).groupBy("company_id").agg(
        F.count_if((m >= recent_start) & (m <= anchor)).alias("recent"),
        F.count_if((m >= prior_start) & (m < recent_start)).alias("prior"))
    return agg.withColumn("change", F.when(F.col("prior") > 0,
                                           F.col("recent") / F.col("prior") - 1).cast("double"))


def run_period_change(spark: SparkSession, root: str, as_of: str = "2026-04-01") -> DataFrame:
    return period_change(Tables(spark, root).shop_orders, as_of)


PERIOD_CHANGE_SQL = "WITH " + VALID_ORDERS_CTE + """,
a AS (SELECT company_id,
             count(*) FILTER (WHERE month BETWEEN DATE '2026-02-01' AND DATE '2026-04-01')::BIGINT AS recent,
             count(*) FILTER (WHERE month BETWEEN DATE '2025-11-01' AND DATE '2026-01-01')::BIGINT AS prior
      FROM valid GROUP BY company_id)
SELECT company_id, recent, prior, CASE WHEN prior > 0 THEN recent / prior - 1 END::DOUBLE AS change FROM a"""


# ---------------------------------------------------------------- top-k and paging

def top_companies_by_paid(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with the largest paid order amount."""
    paid = F.coalesce(F.col("is_paid"), F.lit(False))
    per_company = (current_orders(orders).filter(F.col("company_id").isNotNull())
                   .groupBy("company_id").agg(
                       F.coalesce(F.sum(F.when(paid, F.coalesce(F.col("amount"), F.lit(0)))), F.lit(0))
                       .cast("decimal(28,2)").alias("paid_amount"),
                       F.count_if(paid).alias("paid_orders")))
    ranked = top_k(per_company, [F.col("paid_amount").desc(), F.col("company_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "company_id", "paid_amount", "paid_orders")


def run_top_companies_by_paid(spark: SparkSession, root: str) -> DataFrame:
    return top_companies_by_paid(Tables(spark, root).shop_orders)


TOP_COMPANIES_BY_PAID_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
p AS (SELECT company_id, coalesce(sum(coalesce(amount, 0)) FILTER (WHERE is_paid), 0)::DECIMAL(28,2) AS paid_amount,
             count(*) FILTER (WHERE is_paid)::BIGINT AS paid_orders
      FROM cur WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY paid_amount DESC, company_id)::INTEGER AS rank, company_id, paid_amount, paid_orders
  FROM p) WHERE rank <= 20"""


def order_page(orders: DataFrame, page_no: int = 2, size: int = 200, collation: str = "pt_CI_AI") -> DataFrame:
    """One page of orders by buyer name under a Portuguese case- and
    accent-insensitive collation (NULLs last), then amount descending with
    NULL as 0, then order id."""
    cur = current_orders(orders)
    order = [F.collate(F.col("buyer_name"), collation).asc_nulls_last(),
             F.coalesce(F.col("amount"), F.lit(0)).desc(), F.col("order_id").asc()]
    return page(cur, order, page_no, size).select(
        F.col("position").cast("bigint"), "order_id", "buyer_name", "amount")


def run_order_page(spark: SparkSession, root: str, page_no: int = 2, size: int = 200) -> DataFrame:
    return order_page(Tables(spark, root).shop_orders, page_no, size)


def order_search(orders: DataFrame, text: str, source: str | None, start: str, end: str) -> DataFrame:
    """Orders whose buyer name, order id or company id contains ``text``
    (case- and accent-blind), with the given source and a UTC day in
    ``[start, end]``."""
    needle = text.lower()
    cur = current_orders(orders)
    cond = (contains_folded("buyer_name", needle) | contains_folded("order_id", needle)
            | contains_folded("company_id", needle))
    if source is not None:
        cond = cond & (F.lower(squish("source")) == source.lower())
    day = F.to_date("created_at")
    cond = cond & (day >= as_date(start)) & (day <= as_date(end))
    return cur.filter(cond).select("order_id", "company_id", "created_at", "amount", "buyer_name", "source")


def run_order_search(spark: SparkSession, root: str, text: str = "FALCÃO", source: str = "app",
                     start: str = "2025-01-01", end: str = "2025-03-31") -> DataFrame:
    return order_search(Tables(spark, root).shop_orders, text, source, start, end)


ORDER_SEARCH_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT order_id, company_id, created_at, amount, buyer_name, source FROM cur
WHERE (contains(lower(strip_accents(coalesce(buyer_name, ''))), 'falcao')
       OR contains(lower(strip_accents(coalesce(order_id, ''))), 'falcao')
       OR contains(lower(strip_accents(coalesce(company_id, ''))), 'falcao'))
  AND lower(trim(source)) = 'app'
  AND CAST(created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'"""


# ---------------------------------------------------------------- time zone

def shifted_orders(orders: DataFrame, offset_hours: int = -3) -> DataFrame:
    """Current orders whose local month (UTC plus ``offset_hours``) is the
    previous UTC month: those early on day 1."""
    cur = current_orders(orders).filter(F.col("created_at").isNotNull())
    return (cur.withColumn("utc_month", month_start("created_at"))
            .withColumn("local_month", month_start(shift_hours("created_at", offset_hours)))
            .filter(F.col("local_month") < F.col("utc_month")))


def timezone_impact(orders: DataFrame, offset_hours: int = -3) -> DataFrame:
    """Per UTC month: orders, and how many (and how much) fall in the
    previous month in local time."""
    cur = current_orders(orders).filter(F.col("created_at").isNotNull())
    shifted = month_start(shift_hours("created_at", offset_hours)) < month_start("created_at")
    return (cur.withColumn("utc_month", month_start("created_at")).groupBy("utc_month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(shifted).alias("shifted"),
        F.coalesce(F.sum(F.when(shifted, F.coalesce(F.col("amount"), F.lit(0)))), F.lit(0))
        .cast("decimal(28,2)").alias("shifted_amount")))


def run_timezone_impact(spark: SparkSession, root: str) -> DataFrame:
    """Writes the shifted orders as detail rows, returns the monthly summary."""
    orders = Tables(spark, root).shop_orders
    write_table(shifted_orders(orders), output_path(spark, "timezone_shifted_orders", source_tag(root)), ["utc_month"])
    return timezone_impact(orders)


TIMEZONE_IMPACT_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
c AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS utc_month,
             date_trunc('month', created_at - INTERVAL 3 HOUR) < date_trunc('month', created_at) AS sh
      FROM cur WHERE created_at IS NOT NULL)
SELECT utc_month, count(*)::BIGINT AS orders, count(*) FILTER (WHERE sh)::BIGINT AS shifted,
       coalesce(sum(coalesce(amount, 0)) FILTER (WHERE sh), 0)::DECIMAL(28,2) AS shifted_amount
FROM c GROUP BY utc_month"""


# ---------------------------------------------------------------- approximate statistics

def approx_distinct_buyers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct buyers per company and UTC month from mergeable HLL sketches.

    Sketches start in an exact list mode, so small groups are counted
    exactly; large ones stay within a fraction of a percent. Sketches merge
    in the partial aggregation, so no buyer list is ever shuffled.
    """
    cur = current_orders(orders).filter(F.col("created_at").isNotNull() & F.col("buyer_id").isNotNull())
    return (cur.withColumn("month", month_start("created_at")).groupBy("company_id", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("buyer_id", lg_config_k)).alias("buyers")))


def run_approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_buyers(Tables(spark, root).shop_orders)


def approx_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of valid amounts per account
    (rank error at most 1/``accuracy`` of the account's rows) with the exact
    order count."""
    return valid_orders(orders).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q")).select(
        "account_id", "orders", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"))


def run_approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_amount_quantiles(Tables(spark, root).shop_orders)


ORDER_PAGE_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY buyer_name COLLATE NOCASE.NOACCENT ASC NULLS LAST,
                                     coalesce(amount, 0) DESC, order_id)::BIGINT AS position,
         order_id, buyer_name, amount
  FROM cur) WHERE position BETWEEN 401 AND 600"""
