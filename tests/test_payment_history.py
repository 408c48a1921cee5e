"""Reports over plans, payments and purchases against reference SQL, and the history behind them."""

import os

import pytest
from pyspark.sql import functions as F

from lojista.plans import backlog, cohorts, payments, subscriptions, warehouse
from lojista.sinks.versioned import VersionedTable, snapshot_at
from lojista.sources.tables import Tables, read_table
from tests.oracle import assert_same

REPORTS = [(cohorts.run_account_retention, cohorts.ACCOUNT_RETENTION_SQL), (subscriptions.run_plan_change_impact, subscriptions.PLAN_CHANGE_IMPACT_SQL),
           (payments.run_payment_reconciliation, payments.PAYMENT_RECONCILIATION_SQL), (backlog.run_purchase_backlog_daily, backlog.PURCHASE_BACKLOG_DAILY_SQL),
           (warehouse.run_warehouse_refresh, warehouse.WAREHOUSE_REFRESH_SQL)]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("run, sql", REPORTS, ids=lambda v: getattr(v, "__name__", ""))
def test_matches_sql(spark, data_root, run, sql, tables):
    root = os.path.join(data_root, tables)
    found = run(spark, root)
    order = [c.strip() for c in found.columns]
    assert_same(found, f"SELECT {', '.join(order)} FROM ({sql})", root)


def test_history_is_the_same_in_any_order(spark, small_dir, scratch):
    purchases = read_table(spark, small_dir, "purchases")
    part = F.pmod(F.xxhash64("purchase_id", "generated_at"), F.lit(3))
    whole, pieces = VersionedTable(spark, f"{scratch}/states"), VersionedTable(spark, f"{scratch}/states-in-parts")
    backlog.record_states(whole, purchases)
    for n in (2, 0, 1, 0):
        backlog.record_states(pieces, purchases.filter(part == n))
    columns = ["purchase_id", "status", "amount_cents", "valid_from", "valid_to"]
    expected = sorted(whole.read().select(columns).collect(), key=str)
    assert sorted(pieces.read().select(columns).collect(), key=str) == expected
    moments = sorted({row.valid_from for row in expected})
    for moment in moments[len(moments) // 2:][:2]:
        newest = {}
        for row in expected:
            if row.valid_from <= moment:
                newest[row.purchase_id] = max(newest.get(row.purchase_id, (row.valid_from, "")), (row.valid_from, row.status))
        held = snapshot_at(pieces, moment.isoformat()).select("purchase_id", "generated_at", "status").collect()
        assert {row[0]: tuple(row[1:]) for row in held} == newest


def test_a_failed_load_keeps_the_table(spark, small_dir):
    raw = Tables(spark, small_dir).tickets
    spark.sql("CREATE DATABASE IF NOT EXISTS nightly")
    warehouse.load_table(raw, "tickets", "nightly")
    before = spark.table("nightly.tickets").count()
    broken = raw.withColumn("subject", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        warehouse.load_table(broken, "tickets", "nightly")
    assert spark.table("nightly.tickets").count() == before > 0
    # A new load brings its own columns.
    warehouse.load_table(raw.withColumn("team", F.lit("a")), "tickets", "nightly")
    assert "team" in Tables(spark, "catalog:nightly").tickets.columns
