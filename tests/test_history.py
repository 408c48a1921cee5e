import csv
import glob

import pytest
from pyspark.sql import functions as F

from lojista.plans import freight, history
from tests.oracle import assert_same

CASES = [
    ("freight_margin", freight.run_freight_margin, freight.FREIGHT_MARGIN_SQL),
    ("freight_monthly", freight.run_freight_monthly_totals, freight.FREIGHT_MONTHLY_TOTALS_SQL),
    ("legacy_dedupe", history.run_legacy_order_dedupe, history.LEGACY_ORDER_DEDUPE_SQL),
    ("unified", history.run_unified_order_history, history.UNIFIED_ORDER_HISTORY_SQL),
    ("shards", history.run_order_shards_export, history.ORDER_SHARDS_EXPORT_SQL),
    ("csv", history.run_orders_csv_export, history.ORDERS_CSV_EXPORT_SQL),
    ("reconciliation", history.run_order_reconciliation, history.ORDER_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_history_reports_match_sql(spark, medium_dir, name, job, sql):
    assert_same(job(spark, medium_dir), sql, medium_dir)


def test_multiset_difference_keeps_uncancelled_copies(spark):
    cur = spark.createDataFrame(
        [("c1", 1, "k", "2025-01-01 10:00:00", 10.0, None), ("c2", 2, "k", "2025-01-01 11:00:00", 10.0, None)],
        "order_id string, order_number bigint, company_id string, created_at string, amount double, buyer_name string")
    cur = (cur.withColumn("created_at", F.to_timestamp_ntz("created_at")).withColumn("updated_at", F.col("created_at"))
           .withColumn("amount", F.col("amount").cast("decimal(18,2)")).withColumn("payment_status", F.lit(None).cast("string")))
    leg_rows = [(1, "L1", "k", "2025-01-01 09:00:00", 10.0), (2, "L2", "k", "2025-01-01 08:00:00", 10.0),
                (1, "L3", "k", "2025-01-01 07:00:00", 10.0), (1, "L3", "k", "2025-01-01 07:00:00", 10.0),
                (1, "L4", "k", "2025-01-02 07:00:00", 10.0)]
    leg = spark.createDataFrame(leg_rows, "source_rank int, order_id string, company_id string, created_at string, amount double")
    leg = leg.withColumn("created_at", F.to_timestamp_ntz("created_at")).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = sorted(r.order_id for r in history.legacy_order_dedupe(cur, leg).collect())
    # Two credits on the day: L2 (newer source) and L1 go; both copies of L3 and L4 stay.
    assert got == ["L3", "L3", "L4"]


def test_shards_written_by_shard(spark, small_dir):
    index = history.run_order_shards_export(spark, small_dir)
    shards = {r.shard for r in index.collect()}
    assert shards == set(range(max(shards) + 1))
