import pytest
from pyspark.sql import functions as F

from lojista.plans import orders
from tests.oracle import assert_same

CASES = [
    ("kpi_rollup", orders.run_kpi_rollup, orders.KPI_ROLLUP_SQL),
    ("clean_orders", orders.run_clean_orders, orders.CLEAN_ORDERS_SQL),
    ("order_periods", orders.run_order_periods, orders.ORDER_PERIODS_SQL),
    ("monthly_series", orders.run_monthly_series_nested, orders.MONTHLY_SERIES_NESTED_SQL),
    ("weekly_mix", orders.run_weekly_payment_mix, orders.WEEKLY_PAYMENT_MIX_SQL),
    ("period_change", orders.run_period_change, orders.PERIOD_CHANGE_SQL),
    ("top_paid", orders.run_top_companies_by_paid, orders.TOP_COMPANIES_BY_PAID_SQL),
    ("timezone", orders.run_timezone_impact, orders.TIMEZONE_IMPACT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_order_reports_match_sql(spark, medium_dir, name, job, sql):
    assert_same(job(spark, medium_dir), sql, medium_dir)


def test_kpi_rollup_paid_and_cancelled_overlap(spark):
    rows = [("o1", "c1", "2025-01-05 10:00:00", "2025-01-05 10:00:00", 10.0, "CANCELED", True, False),
            ("o2", "c1", "2025-01-06 10:00:00", "2025-01-06 10:00:00", 5.0, "OPEN", None, False),
            ("o3", None, "2025-02-01 10:00:00", "2025-02-01 10:00:00", 7.0, " pending", False, False)]
    df = spark.createDataFrame(rows, "order_id string, company_id string, created_at string, updated_at string, "
                                     "amount double, order_status string, is_paid boolean, is_canceled boolean")
    df = (df.withColumn("created_at", F.to_timestamp_ntz("created_at"))
          .withColumn("updated_at", F.to_timestamp_ntz("updated_at"))
          .withColumn("amount", F.col("amount").cast("decimal(18,2)")).withColumn("payment_status", F.lit(None)))
    out = {(r.grain, r.company_id, str(r.month)): r for r in orders.kpi_rollup(df).collect()}
    jan = out[("company_month", "c1", "2025-01-01")]
    assert (jan.orders, jan.paid_orders, jan.cancelled_orders, jan.pending_orders) == (2, 1, 1, 0)
    assert ("company", None, "None") not in out
    total = out[("total", None, "None")]
    assert (total.orders, total.pending_orders, float(total.pending_amount)) == (3, 1, 7.0)


def test_timezone_boundary(spark):
    rows = [("a", "2025-10-01 02:59:00"), ("b", "2025-10-01 03:00:00")]
    df = (spark.createDataFrame(rows, "order_id string, created_at string")
          .withColumn("created_at", F.to_timestamp_ntz("created_at")).withColumn("updated_at", F.col("created_at"))
          .withColumn("payment_status", F.lit(None).cast("string")).withColumn("amount", F.lit(1).cast("decimal(18,2)")))
    assert [r.order_id for r in orders.shifted_orders(df).collect()] == ["a"]


def test_order_page_positions(spark, medium_dir):
    df = orders.run_order_page(spark, medium_dir)
    pos = [r.position for r in df.orderBy("position").collect()]
    assert pos == list(range(401, 601))


def test_quantiles_within_rank_error(spark, medium_dir):
    import numpy as np
    got = {r.account_id: r for r in orders.run_approx_amount_quantiles(spark, medium_dir).collect()}
    valid = orders.valid_orders(spark.read.parquet(f"{medium_dir}/shop_orders.parquet"))
    amounts = valid.groupBy("account_id").agg(F.collect_list("amount").alias("a")).collect()
    for r in amounts:
        a = np.sort(np.array([float(x) for x in r.a]))
        n = len(a)
        g = got[r.account_id]
        assert g.orders == n
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            exact_rank = int(np.ceil(q * n))
            lo = np.searchsorted(a, float(v), "left") + 1
            hi = np.searchsorted(a, float(v), "right")
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1


def test_distinct_buyers_close_to_exact(spark, medium_dir):
    got = orders.run_approx_distinct_buyers(spark, medium_dir)
    cur = orders.current_orders(spark.read.parquet(f"{medium_dir}/shop_orders.parquet"))
    exact = (cur.filter("created_at IS NOT NULL AND buyer_id IS NOT NULL")
             .withColumn("month", F.trunc(F.to_date("created_at"), "MM"))
             .groupBy("company_id", "month").agg(F.countDistinct("buyer_id").alias("exact")))
    keyed = [d.withColumn("company_id", F.coalesce("company_id", F.lit("<none>"))) for d in (got, exact)]
    rows = keyed[0].join(keyed[1], ["company_id", "month"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.buyers is not None and r.exact is not None
        if r.exact < 100:
            assert r.buyers == r.exact
        else:
            assert abs(r.buyers - r.exact) <= 0.05 * r.exact


def test_order_search_matches_sql(spark, medium_dir):
    assert_same(orders.run_order_search(spark, medium_dir), orders.ORDER_SEARCH_SQL, medium_dir)
    df = orders.order_search(spark.read.parquet(f"{medium_dir}/shop_orders.parquet"), "SALES", "app",
                             "2025-01-01", "2025-03-31")
    assert_same(df, orders.ORDER_SEARCH_SQL.replace("'falcao'", "'sales'"), medium_dir)


def test_order_page_matches_sql(spark, medium_dir):
    assert_same(orders.run_order_page(spark, medium_dir), orders.ORDER_PAGE_SQL, medium_dir)
