import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lojista.plans import purchases, receivables
from lojista.sinks.versioned import VersionedTable, upsert
from tests.oracle import assert_same

CASES = [
    ("collapse", receivables.run_receivable_versions_collapse, receivables.RECEIVABLE_VERSIONS_COLLAPSE_SQL),
    ("eligible", receivables.run_eligible_installments, receivables.ELIGIBLE_INSTALLMENTS_SQL),
    ("order_receivables", receivables.run_order_receivables, receivables.ORDER_RECEIVABLES_SQL),
    ("ledger", receivables.run_receivables_ledger, receivables.RECEIVABLES_LEDGER_SQL),
    ("payout", receivables.run_payout_schedule, receivables.PAYOUT_SCHEDULE_SQL),
    ("fallback", receivables.run_receivables_with_order_fallback, receivables.RECEIVABLES_WITH_ORDER_FALLBACK_SQL),
    ("flatten", purchases.run_purchase_installments_flatten, purchases.PURCHASE_INSTALLMENTS_FLATTEN_SQL),
    ("lookup_keys", purchases.run_purchase_lookup_keys, purchases.PURCHASE_LOOKUP_KEYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_receivable_reports_match_sql(spark, medium_dir, name, job, sql):
    assert_same(job(spark, medium_dir), sql, medium_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_receivable_reports_match_sql_on_odd_rows(spark, data_root, name, job, sql):
    """Nulls, repeated rows and repeated keys: rows without a company are
    not advanced, never unknown."""
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), sql, odd, min_rows=0)


def test_upsert_job_matches_sql(spark, small_dir):
    assert_same(receivables.run_receivables_upsert(spark, small_dir), receivables.RECEIVABLES_UPSERT_SQL, small_dir)


def test_payout_rolls_weekend(spark):
    rows = [("r1", "o1", True, dt.datetime(2026, 4, 17, 10), None, None, None, 1),
            ("r2", "o2", False, None, dt.datetime(2026, 4, 18, 10), dt.datetime(2026, 4, 1), None, 1),
            ("r3", "o3", False, None, None, None, None, 1)]
    df = spark.createDataFrame(rows, "receivable_id string, order_id string, advanced boolean, "
                                     "buyer_paid_at timestamp_ntz, paid_at timestamp_ntz, due_at timestamp_ntz, "
                                     "order_at timestamp_ntz, net int")
    out = {r.receivable_id: r.payout_date for r in receivables.payout_schedule(df).collect()}
    assert out == {"r1": dt.date(2026, 4, 20), "r2": dt.date(2026, 4, 18), "r3": None}


def test_upsert_is_idempotent(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/upsert-idem")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    upsert(table, first, ["k"])
    second = spark.createDataFrame([("b", 5), ("c", 7)], "k string, v int")
    upsert(table, second, ["k"])
    upsert(table, second, ["k"])
    assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 5), ("c", 7)]


def test_flatten_numbers_by_due(spark):
    it = "struct<id:string,amount_cents:bigint,fee_cents:bigint,due:timestamp_ntz,status:string>"
    rows = [("p1", "w", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), "paid",
             [("b", 1, 0, dt.datetime(2025, 3, 1), "x"), ("a", 1, 0, None, "x"), ("c", 1, 0, dt.datetime(2025, 2, 1), "x")]),
            ("p2", "w", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), "paid", [])]
    df = spark.createDataFrame(rows, f"purchase_id string, workspace_id string, generated_at timestamp_ntz, "
                                     f"updated_at timestamp_ntz, status string, installments array<{it}>")
    got = [(r.number, r.installment_id) for r in purchases.purchase_installments_flatten(df).orderBy("number").collect()]
    assert got == [(1, "a"), (2, "c"), (3, "b")]
