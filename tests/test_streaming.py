import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from lojista.sinks.versioned import VersionedTable
from lojista.sources.tables import read_table
from lojista.streaming import order_kpis
from tests.oracle import assert_same


def test_streaming_kpis_match_batch_sql(spark, data_root):
    root = os.path.join(data_root, "odd")
    assert_same(order_kpis.run_streaming_order_kpis(spark, root), order_kpis.STREAMING_ORDER_KPIS_SQL, root)
    # A second run resumes from the checkpoint and finds nothing new.
    assert_same(order_kpis.run_streaming_order_kpis(spark, root), order_kpis.STREAMING_ORDER_KPIS_SQL, root)


def test_late_older_versions_change_nothing(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    orders = read_table(spark, root, "shop_orders")
    w = Window.partitionBy("order_id").orderBy(F.col("updated_at").desc(), F.col("payment_status").desc_nulls_last())
    ranked = orders.withColumn("_rn", F.row_number().over(w))
    src = os.path.join(scratch, "late-src")
    loc = os.path.join(scratch, "late-kpis")
    schema = orders.schema

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)

    ranked.filter("_rn = 1").drop("_rn").coalesce(1).write.mode("append").parquet(src)
    assert_same(order_kpis.run_order_kpis_stream(spark, stream(), loc), order_kpis.STREAMING_ORDER_KPIS_SQL, root)
    # Older versions and exact repeats arrive afterwards, in their own files.
    ranked.filter("_rn > 1").drop("_rn").coalesce(1).write.mode("append").parquet(src)
    orders.limit(50).coalesce(1).write.mode("append").parquet(src)
    assert_same(order_kpis.run_order_kpis_stream(spark, stream(), loc), order_kpis.STREAMING_ORDER_KPIS_SQL, root)

    # Replaying a committed batch id leaves the table as it is.
    table = VersionedTable(spark, os.path.join(loc, "kpis"))
    before = table.version()
    fake = spark.createDataFrame([("x", "2025-01-01", 1, 100, True, False, False)], order_kpis.DELTA_SCHEMA)
    order_kpis.apply_deltas(table, fake, 0)
    assert table.version() == before


def test_newer_version_moves_contribution(spark, scratch):
    # Made-up orders: o1 is first pending in company a, then paid in company b.
    rows = [("o1", "a", "2025-01-03 10:00:00", "2025-01-03 10:00:00", "10.00", None, False),
            ("o1", "b", "2025-01-03 10:00:00", "2025-01-04 10:00:00", "12.50", "PAID", True),
            ("o2", "a", "2025-02-01 00:00:00", "2025-02-01 00:00:00", "5.00", None, False)]
    df = spark.createDataFrame(rows, "order_id string, company_id string, created_at string, updated_at string, "
                                     "amount string, payment_status string, is_paid boolean")
    df = df.select("order_id", "company_id", F.to_timestamp_ntz("created_at").alias("created_at"),
                   F.to_timestamp_ntz("updated_at").alias("updated_at"), F.col("amount").cast("decimal(18,2)"),
                   "payment_status", "is_paid", F.lit(None).cast("string").alias("order_status"),
                   F.lit(None).cast("boolean").alias("is_canceled"))
    src = os.path.join(scratch, "move-src")
    df.filter("payment_status is null").coalesce(1).write.parquet(src + "/a")
    df.filter("payment_status is not null").coalesce(1).write.parquet(src + "/b")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(src + "/*")
    got = {(r.company_id, str(r.month)): r for r in
           order_kpis.run_order_kpis_stream(spark, stream, os.path.join(scratch, "move-kpis")).collect()}
    assert set(got) == {("b", "2025-01-01"), ("a", "2025-02-01")}
    assert got[("b", "2025-01-01")].paid_orders == 1 and float(got[("b", "2025-01-01")].amount) == 12.5


def test_a_batch_stopped_between_orders_and_kpis_is_counted_once(spark, scratch):
    columns = "order_id string, version string, company_id string, month string, amount_cents long, paid boolean, cancelled boolean, pending boolean, counted boolean"
    facts = lambda *rows: spark.createDataFrame([(o, v, c, "2025-01-01", cents, False, False, True, True) for o, v, c, cents in rows], columns)
    orders, kpis = (VersionedTable(spark, f"{scratch}/stopped/{name}") for name in ("orders", "kpis"))
    order_kpis.apply_deltas(kpis, order_kpis.advance_orders(orders, facts(("o1", "1", "a", 10), ("o2", "5", "a", 7)), 0), 0)
    batch = facts(("o1", "2", "b", 12), ("o1", "3", "b", 13), ("o2", "4", "b", 9))
    order_kpis.advance_orders(orders, batch, 1)  # stops before the KPIs have the changes
    changes = order_kpis.advance_orders(orders, batch, 1)
    assert sorted((r.company_id, r.sign, r.amount_cents) for r in changes.collect()) == [("a", -1, 10), ("b", 1, 13)]
    for _ in range(2):
        order_kpis.apply_deltas(kpis, changes, 1)
    assert {(r.company_id, r.orders, float(r.amount)) for r in order_kpis.read_kpis(kpis).collect()} == {("a", 1, 0.07), ("b", 1, 0.13)}
