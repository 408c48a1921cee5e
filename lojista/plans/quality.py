"""Data-quality gate for per-company builds.

A fresh build may replace the previously published one only if it looks
complete: it has orders, most companies carry a status, and the company
count, order count and order amount have not collapsed against the
previous build. Each rule yields one verdict row (pass, warn or fail); any
fail keeps the previous output in place.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lojista.session import output_path
from lojista.sinks.versioned import VersionedTable
from lojista.sources.tables import Tables

# Previous build of the gate's own job: the tables as they stood before this day.
DEFAULT_PREVIOUS_CUTOFF = dt.datetime(2026, 1, 1)

# Rule thresholds: share of companies without status that fails or warns,
# and the smallest allowed fresh/previous ratios.
STATUS_FAIL_SHARE = 0.6
STATUS_WARN_SHARE = 0.2
MIN_COMPANY_RATIO = 0.8
MIN_ORDER_RATIO = 0.5
MIN_GMV_RATIO = 0.5

VERDICT_COLUMNS = ["rule", "level", "fresh_value", "previous_value"]


def _company_measures(companies: DataFrame, cutoff: dt.datetime) -> DataFrame:
    prev = F.col("created_at") < F.lit(cutoff)
    return companies.agg(
        F.count(F.lit(1)).alias("companies_fresh"),
        F.count_if(prev).alias("companies_prev"),
        F.count_if(F.col("status_code").isNull()).alias("no_status_fresh"),
        F.count_if(prev & F.col("status_code").isNull()).alias("no_status_prev"))


def _order_measures(orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Order count and amount of the latest version of each order, for the
    whole table and for the rows created before ``cutoff``.

    One aggregation on ``order_id`` serves both builds: ``max_by`` ignores
    rows whose ordering is NULL, so the previous build's latest version is
    taken among its own rows only. Partial aggregation runs before the
    shuffle, so repeated versions cost nothing across the network.
    """
    version = F.struct("updated_at", "payment_status")
    prev = F.col("created_at") < F.lit(cutoff)
    per_order = orders.groupBy("order_id").agg(
        F.max_by("amount", version).alias("amount_fresh"),
        F.max_by("amount", F.when(prev, version)).alias("amount_prev"),
        F.max(prev).alias("in_prev"))
    return per_order.agg(
        F.count(F.lit(1)).alias("orders_fresh"),
        F.count_if(F.col("in_prev")).alias("orders_prev"),
        F.coalesce(F.sum("amount_fresh"), F.lit(0)).cast("double").alias("gmv_fresh"),
        F.coalesce(F.sum(F.when(F.col("in_prev"), F.col("amount_prev"))), F.lit(0)).cast("double")
        .alias("gmv_prev"))


def _ratio_rule(name: str, fresh: str, prev: str, min_ratio: float) -> Column:
    level = F.when(F.col(fresh) < F.lit(min_ratio) * F.col(prev), "fail").otherwise("pass")
    return F.struct(F.lit(name).alias("rule"), level.alias("level"),
                    F.col(fresh).cast("double").alias("fresh_value"),
                    F.col(prev).cast("double").alias("previous_value"))


def publish_gate(companies: DataFrame, orders: DataFrame,
                 cutoff: dt.datetime = DEFAULT_PREVIOUS_CUTOFF) -> DataFrame:
    """One verdict row per rule for a fresh build against the previous one.

    The previous build is the same tables restricted to rows created before
    ``cutoff``. The two one-row measure sets are stacked and folded with
    ``max`` into one row, so no join is needed.
    """
    cm = _company_measures(companies, cutoff)
    om = _order_measures(orders, cutoff)
    one = cm.unionByName(om, allowMissingColumns=True)
    return _verdicts(one.agg(*[F.max(c).alias(c) for c in one.columns]))


def view_verdicts(fresh: DataFrame, previous: DataFrame | None) -> DataFrame:
    """The same rules for a per-company view against the published one, from its ``status``, ``orders`` and ``amount``.
    Without a published view, nothing can have collapsed."""
    def measures(view: DataFrame, suffix: str) -> DataFrame:
        return view.agg(F.count(F.lit(1)).alias(f"companies_{suffix}"), F.count_if(F.col("status").isNull()).alias(f"no_status_{suffix}"),
                        F.coalesce(F.sum("orders"), F.lit(0)).alias(f"orders_{suffix}"),
                        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias(f"gmv_{suffix}"))

    one = measures(fresh, "fresh").unionByName(measures(fresh.limit(0) if previous is None else previous, "prev"), allowMissingColumns=True)
    return _verdicts(one.agg(*[F.max(c).alias(c) for c in one.columns]))


def _verdicts(m: DataFrame) -> DataFrame:
    share_fresh = F.try_divide(F.col("no_status_fresh"), F.col("companies_fresh")).cast("double")
    share_prev = F.try_divide(F.col("no_status_prev"), F.col("companies_prev")).cast("double")
    status_level = (F.when(share_fresh > STATUS_FAIL_SHARE, "fail")
                    .when(share_fresh > STATUS_WARN_SHARE, "warn").otherwise("pass"))
    has_orders_level = F.when((F.col("companies_fresh") > 0) & (F.col("orders_fresh") == 0), "fail") \
        .otherwise("pass")
    rules = F.array(
        F.struct(F.lit("has_orders").alias("rule"), has_orders_level.alias("level"),
                 F.col("orders_fresh").cast("double").alias("fresh_value"),
                 F.col("orders_prev").cast("double").alias("previous_value")),
        F.struct(F.lit("status").alias("rule"), status_level.alias("level"),
                 share_fresh.alias("fresh_value"), share_prev.alias("previous_value")),
        _ratio_rule("companies", "companies_fresh", "companies_prev", MIN_COMPANY_RATIO),
        _ratio_rule("orders", "orders_fresh", "orders_prev", MIN_ORDER_RATIO),
        _ratio_rule("gmv", "gmv_fresh", "gmv_prev", MIN_GMV_RATIO))
    return m.select(F.inline(rules)).select(*VERDICT_COLUMNS)


def gate_passes(verdicts: DataFrame) -> bool:
    """True when no rule failed. Reads at most one row."""
    return verdicts.filter(F.col("level") == "fail").limit(1).count() == 0


def publish_if_passing(verdicts: DataFrame, publish: Callable[[], object]) -> bool:
    """Run ``publish`` only when every rule passes or warns; otherwise leave
    the previous output untouched. Returns whether it published."""
    if not gate_passes(verdicts):
        return False
    publish()
    return True


def publish_companies(companies: DataFrame, orders: DataFrame, table: VersionedTable) -> DataFrame:
    """Publish the company build as the table's next version if every rule
    allows it, else keep the version that is there; returns the verdicts."""
    verdicts = publish_gate(companies, orders)
    publish_if_passing(verdicts, lambda: table.commit(companies))
    return verdicts


def run_publish_gate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return publish_companies(t.companies, t.shop_orders, VersionedTable(spark, output_path(spark, "published_companies", tag)))


PUBLISH_GATE_SQL = """
WITH c AS (
  SELECT count(*) AS cf, count(*) FILTER (WHERE created_at < TIMESTAMP '2026-01-01') AS cp,
         count(*) FILTER (WHERE status_code IS NULL) AS nf,
         count(*) FILTER (WHERE status_code IS NULL AND created_at < TIMESTAMP '2026-01-01') AS np
  FROM companies),
fo AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                  ORDER BY updated_at DESC, payment_status DESC NULLS LAST) AS rn
                      FROM shop_orders) WHERE rn = 1),
po AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                  ORDER BY updated_at DESC, payment_status DESC NULLS LAST) AS rn
                      FROM shop_orders WHERE created_at < TIMESTAMP '2026-01-01') WHERE rn = 1),
o AS (SELECT (SELECT count(*) FROM fo) AS of_, (SELECT count(*) FROM po) AS op,
             (SELECT coalesce(sum(amount), 0) FROM fo)::DOUBLE AS gf,
             (SELECT coalesce(sum(amount), 0) FROM po)::DOUBLE AS gp)
SELECT 'has_orders' AS rule, CASE WHEN cf > 0 AND of_ = 0 THEN 'fail' ELSE 'pass' END AS level,
       of_::DOUBLE AS fresh_value, op::DOUBLE AS previous_value FROM c, o
UNION ALL
SELECT 'status', CASE WHEN nf / cf > 0.6 THEN 'fail' WHEN nf / cf > 0.2 THEN 'warn' ELSE 'pass' END,
       CASE WHEN cf > 0 THEN nf / cf END, CASE WHEN cp > 0 THEN np / cp END FROM c
UNION ALL
SELECT 'companies', CASE WHEN cf < 0.8 * cp THEN 'fail' ELSE 'pass' END, cf::DOUBLE, cp::DOUBLE FROM c
UNION ALL
SELECT 'orders', CASE WHEN of_ < 0.5 * op THEN 'fail' ELSE 'pass' END, of_::DOUBLE, op::DOUBLE FROM o
UNION ALL
SELECT 'gmv', CASE WHEN gf < 0.5 * gp THEN 'fail' ELSE 'pass' END, gf, gp FROM o"""
