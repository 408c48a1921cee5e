"""Jobs that run again on more or on worse data, and input that breaks naive parsing."""

import datetime as dt

from pyspark.sql import functions as F

from lojista.functions.text import light_key, strong_key
from lojista.plans import  freight, orders, quality, receivables
from lojista.sinks.versioned import VersionedTable


def test_receivables_gain_late_rows(spark, scratch):
    day = dt.datetime
    columns = ("receivable_id string, order_id string, status string, due_at timestamp_ntz, paid_at timestamp_ntz, "
               "net decimal(18,2), gross decimal(18,2), fee decimal(18,2)")
    rows = [("a", "1", "open", day(2025, 1, 5), None, None, None, None), ("b", "2", "open", day(2025, 3, 5), None, None, None, None),
            ("a", "1", "paid", day(2025, 2, 5), None, None, None, None), ("c", "3", "open", day(2025, 1, 9), None, None, None, None),
            ("b", "2", "late", day(2025, 1, 1), None, None, None, None), ("d", "4", "open", None, None, None, None, None)]
    table = VersionedTable(spark, f"{scratch}/late-receivables")
    part, whole = spark.createDataFrame(rows[:2], columns), spark.createDataFrame(rows, columns)
    state = lambda df: {r.receivable_id: r.status for r in receivables.apply_receivable_batches(df, table).collect()}
    assert state(part) == {"a": "open", "b": "open"}
    assert state(whole) == {"a": "paid", "b": "open", "c": "open", "d": "open"}
    version = table.version()
    assert state(whole) == {"a": "paid", "b": "open", "c": "open", "d": "open"} and table.version() == version


def test_collapsed_build_is_not_published(spark, small_dir, scratch):
    good = spark.read.parquet(f"{small_dir}/companies.parquet")
    sold = spark.read.parquet(f"{small_dir}/shop_orders.parquet")
    table = VersionedTable(spark, f"{scratch}/published-companies")
    quality.publish_companies(good, sold, table)
    quality.publish_companies(good, sold.limit(0), table)
    assert table.version() == 1 and table.read().count() == good.count()


def test_search_and_keys_ignore_accents(spark, small_dir):
    sold = spark.read.parquet(f"{small_dir}/shop_orders.parquet").withColumn("buyer_name", F.lit("Casa do Acai"))
    assert not orders.order_search(sold, "Açaí", None, "2024-01-01", "2026-12-31").isEmpty()
    row = spark.createDataFrame([("Škoda Łódź",)], "name string").select(light_key("name"), strong_key("name")).first()
    assert tuple(row) == ("skoda lodz", "skoda lodz")


def test_unreadable_parcel_keys_are_skipped(spark):
    costs = spark.createDataFrame([("7_12", "10,50"), ("712", "3,00"), ("", "1,00")], "parcel_key string, cost_text string")
    assert [(r.account_id, r.order_number) for r in freight.parcel_costs(costs).collect()] == [(7, 12)]
